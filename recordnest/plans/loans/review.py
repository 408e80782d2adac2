"""Credit review reports: loan consistency checks and borrower ratings at loan start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import DRAWINGS, LOANS, RATINGS
from recordnest.functions.values import zero_if_null
from recordnest.operators.intervals import find_best_covering_period
from recordnest.operators.keyed import lookup_join
from recordnest.plans.loans.book import current_drawings, current_loans
from recordnest.plans.loans.exposure import TOTAL_TYPE
from recordnest.plans.ratings.history import effective_ratings


def check_loan_consistency(loans: DataFrame, drawings: DataFrame) -> DataFrame:
    """Reconcile each current loan with its current drawings.

    Only drawings known to be in the commitment currency are included in ``drawn``; all others count as
    foreign. ``undrawn_gap`` is the commitment minus the drawn and reported undrawn amounts, or null if
    these are not comparable.
    """
    # Apply the join's null filter up front so that both uses of the loans share one shuffle.
    loans = current_loans(loans.filter(F.isnotnull("loan_id")))
    terms = loans.select(
        "loan_id",
        F.struct("start_date", "end_date", "commitment.currency").alias("loan"),
    )
    same_currency = F.col("outstanding.currency") == F.col("loan.currency")
    outside_term = (F.col("start_date") < F.col("loan.start_date")) | (
        F.col("end_date") > F.col("loan.end_date")
    )
    measures = {
        "drawing_count": F.count("*"),
        "foreign_count": F.count("*") - F.count_if(same_currency),
        "drawn": F.sum(F.when(same_currency, F.col("outstanding.amount"))),
        "outside_term_count": F.count_if(outside_term),
    }
    drawing_stats = (
        lookup_join(current_drawings(drawings), terms, "loan_id", "inner")
        .groupBy("loan_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    limit = F.col("commitment.amount")
    drawn = F.col("drawn")
    undrawn_gap = F.when(
        F.col("commitment.currency") == F.col("undrawn.currency"),
        limit - drawn - F.col("undrawn.amount"),
    )
    return (
        loans.join(drawing_stats, "loan_id", "left")
        .withColumns({name: zero_if_null(name) for name in measures})
        .select(
            "loan_id",
            "drawing_count",
            "foreign_count",
            drawn.cast(TOTAL_TYPE),
            undrawn_gap.cast(TOTAL_TYPE).alias("undrawn_gap"),
            (drawn > limit).alias("overdrawn"),
            "outside_term_count",
        )
    )


def get_ratings_at_loan_start(loans: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each current loan to its borrower's effective rating as of the loan start date, if any.

    If several ratings apply, prefer the latest ``valid_from``, then the worst grade, then the first agency by name.
    """
    loan_starts = current_loans(loans).select(
        "loan_id", "counterparty_id", "start_date"
    )
    sort_keys = [
        (-F.unix_date("valid_from")).alias("age"),
        (-F.col("notch")).alias("quality"),
        "rating_type",
    ]
    ratings_at_start = find_best_covering_period(
        loan_starts,
        effective_ratings(ratings),
        key="counterparty_id",
        day="start_date",
        bounds=("valid_from", "valid_till"),
        fields=[*sort_keys, "grade", "valid_from"],
    )
    loans_with_ratings = lookup_join(
        loan_starts, ratings_at_start, ["counterparty_id", "start_date"]
    )
    return loans_with_ratings.select(
        *loan_starts.columns, "period.rating_type", "period.grade", "period.valid_from"
    )


def loan_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loan's undrawn amount, currency and dates for consistency with its drawings."""
    return check_loan_consistency(
        LOANS.load(spark, data_dir), DRAWINGS.load(spark, data_dir)
    )


def loan_rating_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with its borrower's rating as of the loan start date."""
    return get_ratings_at_loan_start(
        LOANS.load(spark, data_dir), RATINGS.load(spark, data_dir)
    )
