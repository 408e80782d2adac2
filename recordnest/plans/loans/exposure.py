"""Borrower exposure reports. Amounts are summed as exact decimals and never across currencies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTIES, DRAWINGS, LOANS
from recordnest.functions.values import all_present
from recordnest.operators.keyed import top_n_per_key
from recordnest.plans.loans.book import current_drawings, current_loans

REPORTING_DATE = date(2024, 12, 31)
FIRST_MONTH = date(2015, 1, 1)
LAST_MONTH = date(2025, 12, 1)
OPEN_MATURITY_YEAR = 9999
MEASURES = ["drawing_count", "outstanding"]
TOTAL_TYPE = "decimal(38,2)"


def _get_drawings_with_amount(drawings: DataFrame) -> DataFrame:
    """Return the current drawings that have an amount, with the columns that :func:`_sum_measures` aggregates."""
    drawing_amounts = current_drawings(drawings).select(
        "loan_id",
        "start_date",
        "end_date",
        "outstanding.currency",
        F.lit(1).alias("drawing_count"),
        F.col("outstanding.amount").alias("outstanding"),
    )
    return drawing_amounts.filter(
        all_present(["start_date", "currency", "outstanding"])
    )


def _get_active_drawings(drawings: DataFrame, as_of_date: date) -> DataFrame:
    not_ended = F.isnull("end_date") | (F.col("end_date") >= as_of_date)
    return _get_drawings_with_amount(drawings).filter(
        (F.col("start_date") <= as_of_date) & not_ended
    )


def _sum_measures() -> list[Column]:
    return [
        F.sum("drawing_count").alias("drawing_count"),
        F.sum("outstanding").cast(TOTAL_TYPE).alias("outstanding"),
    ]


def compute_exposure_totals(
    counterparties: DataFrame, loans: DataFrame, drawings: DataFrame, as_of_date: date
) -> DataFrame:
    """Sum the drawings active on ``as_of_date`` by currency, counterparty type and maturity year, with subtotals.

    ``depth`` is a row's number of grouping columns. Drawings are pre-aggregated before each join, so a skewed
    loan or borrower key contributes only one row per currency and year.
    """
    counterparty_types = counterparties.groupBy("counterparty_id").agg(
        F.min("counterparty_type").alias("counterparty_type")
    )
    group_cols = ["currency", "counterparty_type", "maturity_year"]
    return (
        _get_active_drawings(drawings, as_of_date)
        .withColumn(
            "maturity_year", F.coalesce(F.year("end_date"), F.lit(OPEN_MATURITY_YEAR))
        )
        .groupBy("loan_id", "currency", "maturity_year")
        .agg(*_sum_measures())
        .join(
            current_loans(loans).select("loan_id", "counterparty_id"), "loan_id", "left"
        )
        .groupBy("counterparty_id", "currency", "maturity_year")
        .agg(*_sum_measures())
        .join(counterparty_types, "counterparty_id", "left")
        .fillna("unknown", ["counterparty_type"])
        .groupingSets([group_cols[:depth] for depth in (1, 2, 3)], *group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            *_sum_measures()
        )
        .select("depth", *group_cols, *MEASURES)
    )


def rank_top_borrowers(
    loans: DataFrame, drawings: DataFrame, as_of_date: date, top_n: int
) -> DataFrame:
    """Rank the ``top_n`` borrowers per currency by exposure on ``as_of_date``, breaking ties by lowest id."""
    borrowers = (
        current_loans(loans)
        .filter(F.isnotnull("counterparty_id"))
        .select("loan_id", "counterparty_id")
    )
    exposures = (
        _get_active_drawings(drawings, as_of_date)
        .groupBy("loan_id", "currency")
        .agg(*_sum_measures())
        .join(borrowers, "loan_id")
        .groupBy("currency", "counterparty_id")
        .agg(*_sum_measures(), F.count("*").alias("loan_count"))
    )
    ranked = top_n_per_key(
        exposures, "currency", [F.desc("outstanding"), "counterparty_id"], top_n
    )
    return ranked.select(
        "currency", "place", "counterparty_id", "outstanding", "loan_count"
    )


def compute_month_end_balances(
    drawings: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Sum the active drawings per currency at each month end in the given range.

    To avoid exploding a drawing into one row per active month, each drawing emits a positive delta in its first
    month and a negative delta after its last. The balances are cumulative sums of these deltas.
    """
    range_start = F.lit(first_month.replace(day=1))

    def to_month_index(date_col: Column) -> Column:
        return (
            (F.year(date_col) - first_month.year) * 12
            + F.month(date_col)
            - first_month.month
        )

    def build_delta(month: Column, sign: int) -> Column:
        return F.struct(
            month.alias("month"),
            *[(F.col(name) * sign).alias(name) for name in MEASURES]
        )

    start_index = F.greatest(to_month_index(F.col("start_date")), F.lit(0))
    end_index = F.least(
        to_month_index(F.date_add("end_date", 1)), to_month_index(F.lit(last_month)) + 1
    )
    month_window = Window.partitionBy("currency").orderBy("month")
    return (
        _get_drawings_with_amount(drawings)
        .filter(start_index < end_index)
        .select(
            "currency",
            F.inline(F.array(build_delta(start_index, 1), build_delta(end_index, -1))),
        )
        .groupBy("currency", "month")
        .agg(*_sum_measures())
        .withColumns({name: F.sum(name).over(month_window) for name in MEASURES})
        .withColumn("next_change", F.lead("month").over(month_window))
        .filter(F.col("drawing_count") > 0)
        .withColumn("month", F.explode(F.sequence("month", F.col("next_change") - 1)))
        .select(
            F.last_day(F.add_months(range_start, "month")).alias("month_end"),
            "currency",
            *MEASURES
        )
    )


def exposure_rollup(
    spark: SparkSession, data_dir: str, as_of_date: date = REPORTING_DATE
) -> DataFrame:
    """Roll up exposure on a reporting date by currency, counterparty type and maturity year."""
    return compute_exposure_totals(
        *[table.load(spark, data_dir) for table in (COUNTERPARTIES, LOANS, DRAWINGS)],
        as_of_date
    )


def largest_exposures(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = REPORTING_DATE,
    top_n: int = 10,
) -> DataFrame:
    """Rank the borrowers with the largest exposure in each currency on a reporting date."""
    return rank_top_borrowers(
        LOANS.load(spark, data_dir), DRAWINGS.load(spark, data_dir), as_of_date, top_n
    )


def monthly_outstanding(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return the month-end outstanding balances per currency over the loan book's history."""
    return compute_month_end_balances(
        DRAWINGS.load(spark, data_dir), first_month, last_month
    )
