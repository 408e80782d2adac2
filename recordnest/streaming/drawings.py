"""Join streaming drawings to loans, keeping each unmatched drawing pending until its loan arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordnest.catalog import DRAWINGS, LOANS
from recordnest.operators.keyed import lookup_join, semi_join
from recordnest.operators.stack import union_with_labels
from recordnest.sinks.commits import Commits, union_with_previous
from recordnest.sources.streams import AVAILABLE_NOW, Pace, stream_table
from recordnest.storage import require_disjoint_paths
from recordnest.streaming.history import History, TouchedKeys
from recordnest.streaming.keyed_table import KeyedTable
from recordnest.streaming.runner import drain, start

MATCH_KEY = ["drawing_id", "loan_id"]
MATCHES = KeyedTable("matches", ["loan_id", "drawing_id"])
LOANS_SEEN = History("loans", "loan_id")


def match_drawings_to_loans(drawings: DataFrame, loans: DataFrame) -> DataFrame:
    """Derive each drawing-loan pair's status and release time from its earliest ``first_seen`` and ``loan_seen``."""
    drawing_arrivals = drawings.groupBy(*MATCH_KEY).agg(
        F.min("first_seen").alias("first_seen")
    )
    loan_arrivals = loans.groupBy("loan_id").agg(F.min("loan_seen").alias("loan_seen"))
    has_loan = F.isnotnull("loan_seen")
    status = (
        F.when(~has_loan, "waiting")
        .when(F.col("loan_seen") > F.col("first_seen"), "held")
        .otherwise("direct")
    )
    released_at = F.when(has_loan, F.greatest("first_seen", "loan_seen"))
    return lookup_join(drawing_arrivals, loan_arrivals, "loan_id").withColumns(
        {"status": status, "released_at": released_at}
    )


def _compute_changed_matches(
    drawings: DataFrame, loans: DataFrame, commits: Commits
) -> DataFrame:
    """Match the batch's drawings and recompute existing matches for the batch's loans."""
    if not commits.next_number():
        return match_drawings_to_loans(drawings, loans)
    batch_keys = TouchedKeys.of(
        drawings.select("loan_id").union(loans.select("loan_id")), "loan_id"
    )
    existing = MATCHES.read(commits, batch_keys)
    affected = semi_join(existing, drawings, MATCH_KEY).unionByName(
        semi_join(existing, loans, "loan_id")
    )
    previous_loans = LOANS_SEEN.read(commits, batch_keys)
    return match_drawings_to_loans(
        union_with_previous(drawings, affected),
        union_with_previous(loans, previous_loans),
    )


def _commit_batch(batch: DataFrame, commits: Commits) -> None:
    loans = batch.filter("is_loan").select(
        "loan_id", F.col("received_at").alias("loan_seen")
    )
    drawings = batch.filter(~F.col("is_loan")).drop("is_loan")
    valid_drawings = drawings.filter(F.isnotnull("loan_id")).select(
        *MATCH_KEY, F.col("received_at").alias("first_seen")
    )
    commits.append(
        {
            **MATCHES.update(
                commits, _compute_changed_matches(valid_drawings, loans, commits)
            ),
            **LOANS_SEEN.additions(commits, loans),
            "quarantine": drawings.filter(F.isnull("loan_id")),
        }
    )


def match_drawings(
    spark: SparkSession,
    loans: str,
    drawings: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that upserts each drawing-loan pair into ``MATCHES`` with its ``status`` and release time.

    The status is ``waiting`` if the loan is missing, ``held`` if it arrived after the drawing, and otherwise ``direct``.
    Drawings with a null ``loan_id`` are written to the ``quarantine`` table.
    """
    require_disjoint_paths(spark, output, loans, drawings)
    loan_stream = stream_table(spark, loans, LOANS.schema, pace).select(
        "loan_id", "received_at"
    )
    drawing_stream = stream_table(spark, drawings, DRAWINGS.schema, pace)
    return start(
        union_with_labels("is_loan", {False: drawing_stream, True: loan_stream}),
        output,
        _commit_batch,
        pace,
    )


def stream_waiting_drawings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored loans and drawings and return the match result for each drawing."""
    return MATCHES.read(
        drain(spark, match_drawings, LOANS.path(data_dir), DRAWINGS.path(data_dir))
    )
