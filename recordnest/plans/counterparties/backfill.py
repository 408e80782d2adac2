"""Resumable backfill of the monthly counterparty exports."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTY_FEEDS, COUNTERPARTY_LINES, RATING_LINES
from recordnest.functions.values import utc_date
from recordnest.operators.nest import nest_join
from recordnest.plans.counterparties.fragments import (
    COUNTERPARTY_TAGS,
    fragment_columns,
    render_fragment,
    rating_elements,
)
from recordnest.plans.intake import get_archive_paths, intake
from recordnest.storage import (
    list_complete_partitions,
    mark_complete,
    require_safe_overwrite,
    create_scratch_folder,
)

MONTH_COL = "delivery_month"


def render_monthly_fragments(
    counterparties: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Render each counterparty row with the ratings delivered in or before its ``delivery_month``.

    Each rating is shuffled and rendered once, regardless of how many months it appears in.
    """
    base_ratings = rating_elements(ratings)
    ratings_with_month = replace(
        base_ratings,
        fields=[*base_ratings.fields, MONTH_COL],
        item=lambda rating: F.struct(
            rating[MONTH_COL].alias(MONTH_COL), base_ratings.item(rating).alias("xml")
        ),
    )
    nested_df = nest_join(
        counterparties.withColumnsRenamed(COUNTERPARTY_TAGS),
        "id",
        {"ratings": ratings_with_month},
    )
    elements = F.filter(
        "ratings", lambda rating: rating[MONTH_COL] <= F.col(MONTH_COL)
    )["xml"]
    as_of_df = nested_df.withColumn("ratings", F.array_join(elements, ""))
    return as_of_df.select(MONTH_COL, render_fragment(as_of_df))


def _write_months(
    counterparties: DataFrame,
    ratings: DataFrame,
    months: Sequence[str],
    fragments_dir: str,
) -> None:
    spark = counterparties.sparkSession
    month_col = F.col(MONTH_COL)
    partition_dirs = [f"{fragments_dir}/{MONTH_COL}={month}" for month in months]
    for partition_dir in partition_dirs:
        require_safe_overwrite(spark, partition_dir)
    fragments_df = render_monthly_fragments(
        counterparties.filter(month_col.isin(*months)),
        ratings.filter(month_col <= max(months)),
    )
    writer = fragments_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(MONTH_COL).text(fragments_dir)
    for partition_dir in partition_dirs:
        mark_complete(spark, partition_dir)


def read_backfill(spark: SparkSession, backfill: str) -> DataFrame:
    """Read the fragments from the completed month partitions of a backfill's output directory."""
    fragments_dir = f"{backfill}/fragments"
    completed_dirs = [
        f"{fragments_dir}/{MONTH_COL}={month}"
        for month in list_complete_partitions(spark, fragments_dir, MONTH_COL)
    ]
    month_col = F.regexp_extract("_metadata.file_path", "=([^=/]+)/[^/]+$", 1)
    fragments_df = spark.read.text(completed_dirs, lineSep="\n").select(
        month_col.alias(MONTH_COL), F.col("value").alias("xml")
    )
    return fragments_df.select(MONTH_COL, *fragment_columns())


def backfill_counterparty_exports(
    spark: SparkSession,
    counterparties: str,
    ratings: str,
    output: str,
    redo: Sequence[str] = (),
    months_per_pass: int = 6,
) -> DataFrame:
    """Export each month's counterparty lines with their ratings as of that month, and return all completed months.

    Each month is written to ``output/fragments/delivery_month=YYYY-MM`` and then marked complete. A restart skips
    completed months, except those in ``redo``, and overwrites the rest. Months are processed in batches: a larger
    ``months_per_pass`` means fewer input scans, and a smaller one loses less work if the job is interrupted.
    """
    fragments_dir = f"{output}/fragments"
    paths = {COUNTERPARTY_LINES: counterparties, RATING_LINES: ratings}
    month_col = F.substring(utc_date("received_at").cast("string"), 1, len("YYYY-MM"))
    with intake(spark, paths, output, dated=True) as input_dfs:
        counterparties_df, ratings_df = (
            df.withColumn(MONTH_COL, month_col).drop("received_at") for df in input_dfs
        )
        completed = set(
            list_complete_partitions(spark, fragments_dir, MONTH_COL)
        ) - set(redo)
        pending = sorted(
            {
                row[MONTH_COL]
                for row in counterparties_df.select(MONTH_COL).distinct().collect()
            }
            - completed
        )
        for start in range(0, len(pending), months_per_pass):
            _write_months(
                counterparties_df,
                ratings_df,
                pending[start : start + months_per_pass],
                fragments_dir,
            )
    return read_backfill(spark, output)


def counterparty_export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the point-in-time export for every delivery month."""
    input_paths = get_archive_paths(data_dir, *COUNTERPARTY_FEEDS)
    return backfill_counterparty_exports(
        spark, *input_paths, create_scratch_folder(spark, "backfill")
    )
