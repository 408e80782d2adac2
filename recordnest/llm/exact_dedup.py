"""Exact deduplication with separate handling of hot keys to avoid skew. Runs entirely in the JVM.

A Misra-Gries sketch finds candidate hot digests. These are counted exactly, and the canonical document of each
is broadcast so that its duplicates can be flagged map-side. Every other digest is guaranteed to be infrequent
and goes through a regular shuffle. The sketch affects only the execution path, never the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.llm.verdicts import (
    document_sort_key,
    document_key_columns,
    select_kept_documents,
)
from recordnest.llm.words import WHITE_SPACE

DIGEST_COL = "text_sha256"
DEFAULT_COUNTERS = 12_288


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of a text with ASCII whitespace removed. Null is treated as empty."""
    normalized = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character))
    return F.sha2(normalized, 256)


def find_heavy_hitters(df: DataFrame, value: Column, num_counters: int) -> DataFrame:
    """Return up to ``num_counters`` ``candidate`` values, including all with relative frequency over 6 / ``num_counters``.

    ``approx_top_k`` is Spark's mergeable Misra-Gries sketch. Each task maintains a fixed number of counters;
    when all are in use, it decrements them and evicts those that reach zero. Only the sketches are
    shuffled, and they are merged by the same rule.
    """
    sketch = df.agg(
        F.call_function(
            "approx_top_k", value, F.lit(num_counters), F.lit(num_counters)
        ).alias("counted")
    )
    return sketch.select(F.explode("counted.item").alias("candidate"))


def _dedup_sort_key() -> Column:
    return F.struct(
        (-F.col("length")).alias("shortness"), document_sort_key().alias("document")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    length = F.coalesce(F.length("text"), F.lit(0)).alias("length")
    return materialize(
        docs.select(
            *document_key_columns(), length, text_digest("text").alias(DIGEST_COL)
        ),
        "digests",
    )


def _find_hot_groups(digests: DataFrame, num_counters: int) -> DataFrame:
    """Verify the sketch's candidates and return the ``winner`` and exact ``group_size`` of those with duplicates."""
    short_digest = F.xxhash64(DIGEST_COL)
    candidates = F.broadcast(find_heavy_hitters(digests, short_digest, num_counters))
    groups = (
        digests.join(candidates, short_digest == F.col("candidate"), "left_semi")
        .groupBy(DIGEST_COL)
        .agg(F.min(_dedup_sort_key()).alias("winner"), F.count("*").alias("group_size"))
    )
    return F.broadcast(
        materialize(groups.filter(F.col("group_size") > 1), "heavy-hitters")
    )


def _flag_duplicates(group_members: DataFrame) -> DataFrame:
    return group_members.select(
        "doc_id",
        F.col("winner.document.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner") == _dedup_sort_key()).alias("kept"),
        DIGEST_COL,
        "text_hash",
    )


def _flag_cold_duplicates(digests: DataFrame, hot_groups: DataFrame) -> DataFrame:
    window = Window.partitionBy(DIGEST_COL)
    group_stats = {
        "winner": F.min(_dedup_sort_key()).over(window),
        "group_size": F.count("*").over(window),
    }
    return _flag_duplicates(
        digests.join(hot_groups, DIGEST_COL, "left_anti").withColumns(group_stats)
    )


def find_exact_duplicate_groups(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for each row.

    Texts are compared ignoring ASCII whitespace, and null is treated as empty. The longest text in each group is
    kept, with ties broken by smallest id, nulls last. Identical rows all count towards the group size and get the
    same result. Empty input returns no rows. ``num_counters`` bounds the size of the broadcast.
    """
    digests = _compute_digests(docs)
    hot_groups = _find_hot_groups(digests, num_counters)
    return _flag_duplicates(digests.join(hot_groups, DIGEST_COL)).union(
        _flag_cold_duplicates(digests, hot_groups)
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Keep one row per group from :func:`find_exact_duplicate_groups`, preserving all columns.

    Duplicates of frequent texts are dropped map-side, so they are never shuffled.
    """
    digests = _compute_digests(docs)
    hot_groups = _find_hot_groups(digests, num_counters)
    canonical = hot_groups["winner.document"]
    is_canonical = docs["doc_id"].eqNullSafe(canonical["doc_id"]) & (
        F.xxhash64(docs["text"]) == canonical["text_hash"]
    )
    prefiltered = docs.join(
        hot_groups,
        text_digest(docs["text"]).eqNullSafe(hot_groups[DIGEST_COL]) & ~is_canonical,
        "left_anti",
    )
    hot_canonical_rows = _flag_duplicates(digests.join(hot_groups, DIGEST_COL)).filter(
        "kept"
    )
    return select_kept_documents(
        prefiltered,
        hot_canonical_rows.union(_flag_cold_duplicates(digests, hot_groups)),
    )
