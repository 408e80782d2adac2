"""Credit limit monitoring: peak usage and days over the limit for each loan."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import DRAWINGS, LOANS
from recordnest.functions.values import all_present
from recordnest.operators.fold import fold_join
from recordnest.plans.loans.book import current_drawings, current_loans
from recordnest.plans.loans.exposure import TOTAL_TYPE

MONITORING_END_DATE = date(2025, 12, 31)


def _build_balance_change(day: Column, amount: Column) -> Column:
    return F.struct(
        day.cast("long").alias("day"), amount.cast(TOTAL_TYPE).alias("amount")
    )


def compute_daily_balance_changes(drawings: DataFrame) -> DataFrame:
    """Compute the net balance change per loan, currency and day.

    A drawing's amount is added on its start date and subtracted the day after its end date. The row count per
    loan and currency is bounded by the number of calendar days, regardless of the number of drawings.
    """
    amount = F.col("outstanding.amount")
    ends_before_start = F.col("end_date") < F.col("start_date")
    valid_drawings = drawings.filter(
        all_present(["loan_id", "start_date", amount])
        & ~ends_before_start.eqNullSafe(True)
    )
    changes = [
        _build_balance_change(F.unix_date("start_date"), amount),
        _build_balance_change(F.unix_date("end_date").cast("long") + 1, -amount),
    ]
    return (
        valid_drawings.select(
            F.col("loan_id").alias("drawn_on"),
            "outstanding.currency",
            F.inline(F.array(*changes)),
        )
        .filter(F.isnotnull("day"))
        .groupBy("drawn_on", "currency", "day")
        .agg(F.sum("amount").alias("amount"))
    )


def _compute_usage_stats(
    changes_col: str, first_day: Column, last_day: Column, limit: Column
) -> Column:
    """Aggregate sorted balance changes into ``peak`` usage, the first ``peak_day`` and the ``days_over`` the limit."""

    def apply_change(state: Column, change: Column) -> Column:
        elapsed_days = F.greatest(change["day"] - state["day"], F.lit(0))
        is_new_peak = (elapsed_days > 0) & (
            F.isnull(state["peak"]) | (state["use"] > state["peak"])
        )
        return F.struct(
            (state["day"] + elapsed_days).alias("day"),
            (state["use"] + change["amount"]).cast(TOTAL_TYPE).alias("use"),
            F.when(is_new_peak, state["use"]).otherwise(state["peak"]).alias("peak"),
            F.when(is_new_peak, state["day"])
            .otherwise(state["peak_day"])
            .alias("peak_day"),
            (
                state["days_over"]
                + F.when(state["use"] > limit, elapsed_days).otherwise(0)
            ).alias("days_over"),
        )

    initial_state = F.struct(first_day, F.lit(0), F.lit(None), F.lit(None), F.lit(0))
    state_type = f"struct<day: long, use: {TOTAL_TYPE}, peak: {TOTAL_TYPE}, peak_day: long, days_over: long>"
    return F.aggregate(
        F.array_append(changes_col, _build_balance_change(last_day + 1, F.lit(0))),
        initial_state.cast(state_type),
        apply_change,
    )


def compute_limit_usage(
    loans: DataFrame, drawings: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute each current loan's peak usage, the first date of that peak, and its days over the commitment.

    A loan is monitored during its term, through ``cutoff_date`` at the latest. Only active drawings in the commitment
    currency are included. The peak is null if the monitoring period is empty; ``days_over`` is null if the limit is null.
    """
    last_day = F.unix_date(F.least("end_date", F.lit(cutoff_date)))
    limit = F.col("commitment.amount")
    is_in_scope = (F.col("currency") == F.col("parent.currency")) & (
        F.col("day") <= F.col("parent.last_day")
    )
    loans_with_usage = fold_join(
        current_loans(loans),
        compute_daily_balance_changes(current_drawings(drawings)),
        "loan_id",
        {
            "changes": F.sort_array(
                F.collect_list(F.when(is_in_scope, F.struct("day", "amount")))
            )
        },
        foreign_key="drawn_on",
        sees=["commitment.currency", last_day.alias("last_day")],
        finish={
            "usage": _compute_usage_stats(
                "changes", F.unix_date("start_date"), last_day, limit
            )
        },
    )
    return loans_with_usage.select(
        "loan_id",
        F.col("usage.peak").alias("peak_use"),
        F.date_from_unix_date(F.col("usage.peak_day").cast("int")).alias("peak_day"),
        F.when(F.isnotnull(limit), F.col("usage.days_over"))
        .cast("int")
        .alias("days_over"),
    )


def loan_limit_usage(
    spark: SparkSession, data_dir: str, cutoff_date: date = MONITORING_END_DATE
) -> DataFrame:
    """Report each loan's peak usage and the number of days it exceeded its limit."""
    return compute_limit_usage(
        LOANS.load(spark, data_dir), DRAWINGS.load(spark, data_dir), cutoff_date
    )
