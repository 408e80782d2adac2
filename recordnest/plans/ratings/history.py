"""Upsert incoming ratings into the stored history and provide the cleaned view used by reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from recordnest.catalog import RATING_LINES, RATINGS
from recordnest.functions.parsing import parse_date
from recordnest.functions.values import all_present
from recordnest.operators.keyed import max_row_per_key
from recordnest.operators.stack import union_with_labels
from recordnest.plans.intake import intake
from recordnest.sinks.commits import Commits, union_with_previous
from recordnest.storage import require_disjoint_paths, create_scratch_folder

# The rating scale from best to worst; the last grade means the counterparty is in default.
GRADES = ["P1", "P2", "P3", "S1", "S2", "S3", "W1", "W2", "W3", "DF"]
# A series is one agency's ratings of one counterparty.
SERIES_KEY = ["counterparty_id", "rating_type"]
RATING_KEY = [*SERIES_KEY, "valid_from"]


def grade_at(notch: Column) -> Column:
    """Return the grade for a notch on the rating scale, where notch 1 is the best grade."""
    return F.element_at(F.lit(GRADES), notch)


def effective_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one valid rating per series and start date, with parsed dates and its ``notch``.

    A rating is valid if its series key is complete, its grade is on the scale and ``valid_from <= valid_till``.
    Duplicates are resolved by latest ``received_at``, then worst grade, then latest end date.
    """
    parsed_fields = F.struct(
        parse_date(F.col("valid_from")).alias("valid_from"),
        parse_date(F.col("valid_till")).alias("valid_till"),
        F.array_position(F.lit(GRADES), F.col("grade")).cast("int").alias("notch"),
    )
    # A one-row generator keeps the optimizer from parsing every date a second time for the filter.
    parsed = ratings.filter(all_present(SERIES_KEY)).select(
        *SERIES_KEY, "received_at", F.inline(F.array(parsed_fields))
    )
    valid = parsed.filter(
        (F.col("notch") > 0) & (F.col("valid_from") <= F.col("valid_till"))
    )
    effective = max_row_per_key(
        valid, RATING_KEY, ["received_at", "notch", "valid_till"]
    )
    return effective.select(
        *SERIES_KEY,
        grade_at(F.col("notch")).alias("grade"),
        "valid_from",
        "valid_till",
        "notch",
    )


def start_date_window(*extra_keys: str) -> WindowSpec:
    """Return a window over effective ratings, partitioned by series and ``extra_keys`` and ordered by start date.

    A series has at most one effective rating per start date, so the date range bounds the partition size,
    even if the counterparty is a hot key in the stored table.
    """
    return Window.partitionBy(*SERIES_KEY, *extra_keys).orderBy("valid_from")


def upsert_rating_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings, keeping one per series and start date. Keys are compared as unvalidated strings.

    Incoming ratings take precedence over stored ones. Ties are broken by latest ``received_at``, then by
    greatest grade and end date. ``origin`` is ``stored``, ``inserted`` or ``replaced``.
    """
    combined = union_with_labels("is_delivered", {True: incoming, False: stored})
    deduplicated = combined.groupBy(*RATING_KEY).agg(
        F.max(F.struct("is_delivered", "received_at", "grade", "valid_till")).alias(
            "winner"
        ),
        F.bool_and("is_delivered").alias("is_new"),
    )
    origin = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("winner.is_delivered"), "replaced")
        .otherwise("stored")
    )
    return deduplicated.select(
        *RATING_KEY,
        "winner.grade",
        "winner.valid_till",
        origin.alias("origin"),
        "winner.received_at",
    )


def merge_ratings(
    spark: SparkSession, history_path: str, ratings_path: str, output: str
) -> DataFrame:
    """Merge rating files with the table at ``history_path`` and return the merged history.

    The result is a new commit in ``output``, so an interrupted run leaves the previous commit current. Read it
    with ``Commits(spark, output).read_latest("ratings")``. It includes batches from earlier runs, and the
    merge is idempotent and independent of batch order. Invalid lines go to ``output/quarantine``, and stored
    rows with an incomplete key go to the commit's ``quarantined_ratings`` table.
    """
    require_disjoint_paths(spark, output, history_path)
    commit_log = Commits(spark, output)
    stored = RATINGS.read(spark, history_path)
    has_key = all_present(RATING_KEY)
    with intake(spark, {RATING_LINES: ratings_path}, output, dated=True) as (incoming,):
        if (previous := commit_log.read_latest("ratings")) is not None:
            incoming = union_with_previous(
                incoming, previous.filter(F.col("origin") != "stored")
            )
        merged = upsert_rating_history(stored.filter(has_key), incoming)
        return commit_log.append(
            {"ratings": merged, "quarantined_ratings": stored.filter(~has_key)}
        )["ratings"]


def rating_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming ratings and corrections into the stored history."""
    input_paths = RATINGS.path(data_dir), RATING_LINES.path(data_dir)
    return merge_ratings(
        spark, *input_paths, create_scratch_folder(spark, "history")
    ).drop("received_at")
