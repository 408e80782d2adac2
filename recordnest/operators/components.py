"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` to the node with the lowest seeded hash among itself and its neighbours."""

    def hash_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_sort_key("a"), hash_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = df.join(
        labels.select(F.col("node").alias(column), F.col("component").alias("_label")),
        column,
        "left",
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node by ``edges`` (columns ``a`` and ``b``).

    Each component is labelled with one of its nodes. Every iteration contracts nodes into their representatives
    and keeps only edges between different representatives. Representatives are chosen by hash, so a path roughly
    halves per iteration regardless of its node ids, and converged components need no further work. Adjacency
    lists are never collected, and each iteration is materialized to the shared directory to truncate the lineage.
    """
    labels = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    contractions = []
    edges = materialize(_deduplicate_edges(edges), "links")
    while not edges.isEmpty():
        # Use each seed for two iterations so a hub merges with all its neighbours, whichever has the lowest hash.
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions) // 2), "leaders"
        )
        edges = materialize(
            _deduplicate_edges(
                _relabel(_relabel(edges, "a", representatives), "b", representatives)
            ),
            "links",
        )
        contractions.append(representatives)
    for representatives in reversed(contractions):
        labels = _relabel(representatives, "component", labels)
    return labels
