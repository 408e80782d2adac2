"""Streaming jobs that ingest ratings, track the latest rating per series, and monitor late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordnest.catalog import RATING_LINES, RATINGS
from recordnest.functions.parsing import parse_date
from recordnest.functions.values import all_present, utc_date
from recordnest.operators.keyed import max_row_per_key
from recordnest.plans.ratings.history import SERIES_KEY
from recordnest.sinks.commits import Commits, union_with_previous
from recordnest.sources.streams import AVAILABLE_NOW, Pace, stream_lines, stream_table
from recordnest.storage import require_disjoint_paths
from recordnest.streaming.history import History, TouchedKeys
from recordnest.streaming.keyed_table import KeyedTable
from recordnest.streaming.runner import drain, start

LATEST_RATINGS = KeyedTable("newest_ratings", SERIES_KEY)
COUNTED_RATINGS = History("counted", "received_on")
LATE_AFTER_DAYS = 7


def _update_monthly_counts(
    ratings: DataFrame, previous_counts_df: DataFrame | None
) -> DataFrame:
    delay_days = F.datediff("received_on", "valid_from")
    new_counts_df = ratings.select(
        "rating_type",
        F.trunc("valid_from", "month").alias("month_start"),
        F.lit(1).alias("rating_count"),
        (delay_days > LATE_AFTER_DAYS).cast("int").alias("late_count"),
        delay_days.alias("max_delay_days"),
    )
    return (
        union_with_previous(new_counts_df, previous_counts_df)
        .groupBy("rating_type", "month_start")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("late_count").alias("late_count"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
    )


def _deduplicate_batch(batch_df: DataFrame, commits: Commits) -> DataFrame:
    """Add the UTC received date, then deduplicate within the batch and against previous batches."""
    dated_df = batch_df.withColumn("received_on", utc_date("received_at"))
    if not commits.next_number():
        return dated_df.distinct()
    # Duplicates share a received date, so only the dates in this batch need to be read.
    return dated_df.distinct().subtract(
        COUNTED_RATINGS.read(commits, TouchedKeys.of(dated_df, "received_on"))
    )


def _stream_dated_ratings(spark: SparkSession, ratings: str, pace: Pace) -> DataFrame:
    ratings_df = stream_table(spark, ratings, RATINGS.schema, pace).withColumn(
        "valid_from", parse_date(F.col("valid_from"))
    )
    return ratings_df.filter(all_present(["rating_type", "valid_from"]))


def ingest_ratings(
    spark: SparkSession, ratings: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each line of incoming rating files, exactly once, to the ``ratings`` or ``quarantine`` table.

    Read either table with ``Commits(spark, output).read_all(name)``.
    """
    require_disjoint_paths(spark, output, ratings)

    def write_batch(lines_df: DataFrame, commits: Commits) -> None:
        metadata_columns = ["file_name", "received_at"]
        records_df = RATING_LINES.records(lines_df, metadata_columns).select(
            *metadata_columns, *RATING_LINES.fields
        )
        commits.append(
            {"ratings": records_df, "quarantine": RATING_LINES.rejects(lines_df)}
        )

    return start(stream_lines(spark, ratings, pace), output, write_batch, pace)


def track_newest_ratings(
    spark: SparkSession, ratings: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the rating with the latest ``valid_from`` per counterparty and agency in ``LATEST_RATINGS``.

    Ties are broken by latest ``received_at``, then by maximum ``grade``. Streaming state is one small row per series.
    """
    require_disjoint_paths(spark, output, ratings)
    ratings_df = _stream_dated_ratings(spark, ratings, pace).select(
        *SERIES_KEY, "grade", "valid_from", "received_at"
    )
    latest_df = max_row_per_key(
        ratings_df.filter(all_present(ratings_df.columns)),
        SERIES_KEY,
        ["valid_from", "received_at"],
    )

    def write_batch(updates_df: DataFrame, commits: Commits) -> None:
        commits.append(LATEST_RATINGS.update(commits, updates_df))

    return start(latest_df, output, write_batch, pace, mode="update")


def count_ratings_by_month(
    spark: SparkSession, ratings: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain total and late rating counts per agency and ``valid_from`` month.

    Read the counts with ``Commits(spark, output).read_latest("month_counts")``. Duplicates are dropped no matter
    how late they arrive, so previously counted rows are stored in a table rather than in streaming state.
    """
    require_disjoint_paths(spark, output, ratings)

    def write_batch(batch_df: DataFrame, commits: Commits) -> None:
        with commits.transaction() as write:
            new_ratings_df = write(
                COUNTED_RATINGS.additions(
                    commits, _deduplicate_batch(batch_df, commits)
                )
            )[COUNTED_RATINGS.name]
            write(
                {
                    "month_counts": _update_monthly_counts(
                        new_ratings_df, commits.read_latest("month_counts")
                    )
                }
            )

    return start(_stream_dated_ratings(spark, ratings, pace), output, write_batch, pace)


def stream_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating feed into a table and return that table."""
    return drain(spark, ingest_ratings, RATING_LINES.path(data_dir)).read_all("ratings")


def stream_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored ratings and return each agency's latest rating per counterparty."""
    return LATEST_RATINGS.read(
        drain(spark, track_newest_ratings, RATINGS.path(data_dir))
    )


def stream_rating_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored ratings and return each agency's monthly counts and delays."""
    return drain(spark, count_ratings_by_month, RATINGS.path(data_dir)).read_latest(
        "month_counts"
    )
