"""Reports on rating validity periods. Start and end dates are both inclusive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.catalog import RATINGS
from recordnest.operators.keyed import max_row_per_key
from recordnest.plans.ratings.history import (
    SERIES_KEY,
    effective_ratings,
    start_date_window,
)

REPORTING_DATE = date(2024, 6, 30)


def _max_previous_end_date(*extra_keys: str) -> Column:
    return F.max("valid_till").over(
        start_date_window(*extra_keys).rowsBetween(Window.unboundedPreceding, -1)
    )


def get_ratings_as_of(ratings: DataFrame, as_of_date: date) -> DataFrame:
    """Return each series' effective rating on ``as_of_date``. If several apply, keep the one that starts last."""
    # Valid ISO dates sort lexicographically, so this filter can be pushed down to the scan. The end date
    # must be filtered after deduplication because a restatement may have shortened the period.
    started = effective_ratings(
        ratings.filter(F.col("valid_from") <= as_of_date.isoformat())
    )
    return max_row_per_key(
        started.filter(F.col("valid_till") >= as_of_date).drop("notch"),
        SERIES_KEY,
        ["valid_from"],
    )


def find_gaps_and_overlaps(ratings: DataFrame) -> DataFrame:
    """Return effective ratings that do not start the day after the latest previous end date in their series."""
    gap_days = F.datediff("valid_from", "covered_till") - 1
    overlap_days = F.datediff(F.least("valid_till", "covered_till"), "valid_from") + 1
    return (
        effective_ratings(ratings)
        .withColumn("covered_till", _max_previous_end_date())
        .filter(gap_days != 0)
        .select(
            *SERIES_KEY,
            "valid_from",
            "covered_till",
            F.when(gap_days > 0, "gap").otherwise("overlap").alias("finding"),
            F.when(gap_days > 0, gap_days).otherwise(overlap_days).alias("days"),
        )
    )


def merge_rating_periods(ratings: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent periods with the same series and grade."""
    is_contiguous = F.datediff("valid_from", _max_previous_end_date("grade")) <= 1
    return (
        effective_ratings(ratings)
        .withColumn(
            "opens_on", F.when(is_contiguous, None).otherwise(F.col("valid_from"))
        )
        .withColumn("spell_from", F.max("opens_on").over(start_date_window("grade")))
        .groupBy(*SERIES_KEY, "grade", "spell_from")
        .agg(
            F.max("valid_till").alias("spell_till"), F.count("*").alias("rating_count")
        )
    )


def ratings_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = REPORTING_DATE
) -> DataFrame:
    """Return the rating in effect for each agency and counterparty on a reporting date."""
    return get_ratings_as_of(RATINGS.load(spark, data_dir), as_of_date)


def rating_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and overlaps in each agency's ratings of a counterparty, with their length in days."""
    return find_gaps_and_overlaps(RATINGS.load(spark, data_dir))


def rating_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rating history by merging renewals of the same grade into continuous periods (spells)."""
    return merge_rating_periods(RATINGS.load(spark, data_dir))
