"""Entity resolution: find ids and names that may refer to the same counterparty."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTIES, COUNTERPARTY_LINES
from recordnest.operators.components import connected_components
from recordnest.operators.keyed import lookup_join
from recordnest.operators.similarity import find_similar_pairs


def normalise_name(name: Column | str) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces and trim."""
    return F.trim(
        F.regexp_replace(
            F.translate(name, ascii_uppercase, ascii_lowercase), r"[ \t\r\n]+", " "
        )
    )


def trigrams(text: Column | str) -> Column:
    """Return all code point trigrams by splitting the text into chunks of three at each of three offsets."""
    chunks = [
        F.regexp_extract_all(F.substr(text, F.lit(start)), F.lit("(?s)..."), 0)
        for start in (1, 2, 3)
    ]
    return F.concat(*chunks)


def cluster_ids_by_name(names: DataFrame) -> DataFrame:
    """Cluster ids that are transitively linked by shared names, using the minimum id as the cluster id.

    Each id is linked only to the minimum id with the same name, so the edge count stays linear for common names.
    """
    id_names = names.select(
        F.col("counterparty_id").alias("a"),
        normalise_name("counterparty_name").alias("name"),
    )
    id_names = id_names.filter(F.col("name") != "")
    shared_names = (
        id_names.groupBy("name")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter(F.col("b") != F.col("last"))
    )
    components = connected_components(
        lookup_join(id_names, shared_names, "name", "inner").select("a", "b")
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    assignments = lookup_join(components, clusters, "component").withColumnRenamed(
        "node", "counterparty_id"
    )
    return (
        names.select("counterparty_id")
        .distinct()
        .join(assignments, "counterparty_id", "left")
        .select(
            "counterparty_id",
            F.coalesce("smallest", "counterparty_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def find_similar_names(counterparties: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct normalised names whose trigram Jaccard similarity is at least ``threshold``."""
    names = counterparties.select(
        normalise_name("counterparty_name").alias("name")
    ).distinct()
    pairs = find_similar_pairs(names, "name", trigrams("name"), threshold)
    return pairs.select(
        F.col("item_a").alias("name_a"), F.col("item_b").alias("name_b"), "similarity"
    )


def counterparty_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that have shared a name, directly or through renames and takeovers."""
    return cluster_ids_by_name(
        COUNTERPARTIES.load(spark, data_dir).unionByName(
            COUNTERPARTY_LINES.load(spark, data_dir)
        )
    )


def similar_counterparty_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy-match names in the register to find possible duplicate counterparties."""
    return find_similar_names(COUNTERPARTIES.load(spark, data_dir), threshold)
