"""Estimate nested list sizes before nesting, to decide whether the lists need pagination."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import DRAWINGS, LOANS, RATINGS
from recordnest.operators.stack import union_with_labels

FOREIGN_KEYS = {
    RATINGS: "counterparty_id",
    LOANS: "counterparty_id",
    DRAWINGS: "loan_id",
}
PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def estimate_size_percentiles(keys: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the number of rows per ``parent_key``, for each ``child_table``."""
    sizes = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        keys.groupBy("child_table", "parent_key")
        .count()
        .groupBy("child_table")
        .agg(
            sizes.alias("sizes"),
            F.count("*").alias("key_count"),
            F.max("count").alias("max_size"),
        )
        .select(
            "child_table",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "sizes")).alias(
                "percentile", "list_size"
            ),
            "key_count",
            "max_size",
        )
    )


def find_hot_keys(keys: DataFrame, share: float) -> DataFrame:
    """Find every ``parent_key`` with at least ``share`` of the rows in its ``child_table``, in a single pass.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled. The frequency error
    is below ``share / 10``, so there are no false negatives and no key below ``share / 2`` is reported.
    """
    share_threshold = 0.75 * share
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(50 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("parent_key"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        keys.groupBy("child_table")
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(
            "child_table",
            F.inline("top").alias("parent_key", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= share_threshold * F.col("total_rows"))
    )


def _load_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keys_by_table = {
        table.name: table.load(spark, data_dir).select(
            F.col(key).cast("string").alias("parent_key")
        )
        for table, key in FOREIGN_KEYS.items()
    }
    return union_with_labels("child_table", keys_by_table).filter(
        F.isnotnull("parent_key")
    )


def approx_list_size_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate list size percentiles and the maximum list size for each stored child table."""
    return estimate_size_percentiles(_load_foreign_keys(spark, data_dir), percentiles)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Detect hot keys that would produce oversized nested records, without counting every key."""
    return find_hot_keys(_load_foreign_keys(spark, data_dir), share)
