"""Approximate distinct counts of the counterparties each agency covers, using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.catalog import RATINGS
from recordnest.functions.values import all_present, utc_date
from recordnest.plans.ratings.history import SERIES_KEY
from recordnest.sinks.files import write_table
from recordnest.storage import require_disjoint_paths, create_scratch_folder

# HyperLogLog sketches of 2 ** 14 registers: at most 16 KB each, with a standard error below 1%.
SKETCH_BITS = 14


def build_coverage_sketches(ratings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of counterparty ids per agency and UTC year of receipt."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("counterparty_id"), SKETCH_BITS)
    year = F.year(utc_date("received_at")).alias("received_year")
    return (
        ratings.filter(all_present(SERIES_KEY))
        .groupBy("rating_type", year)
        .agg(sketch.alias("sketch"))
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct id counts. The sketches may come from multiple runs."""
    merged = sketches.groupBy("rating_type", "received_year").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("rating_type").orderBy("received_year")
    )
    return merged.select(
        "rating_type",
        "received_year",
        F.hll_sketch_estimate("sketch").alias("in_year"),
        F.hll_sketch_estimate(cumulative_sketch).alias("to_date"),
    )


def summarise_coverage(
    spark: SparkSession, ratings_path: str, output: str
) -> DataFrame:
    """Write sketches of the table at ``ratings_path`` to ``output/sketches`` and return their estimates."""
    require_disjoint_paths(spark, output, ratings_path)
    return estimate_coverage(
        write_table(
            build_coverage_sketches(RATINGS.read(spark, ratings_path)),
            f"{output}/sketches",
        )
    )


def approx_rated_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct counterparties each agency rated, per year and cumulatively."""
    return summarise_coverage(
        spark, RATINGS.path(data_dir), create_scratch_folder(spark, "coverage")
    )
