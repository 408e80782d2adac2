"""Point-in-interval date lookups that scale linearly with the number of periods and days per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.functions.values import all_present
from recordnest.operators.keyed import Key, key_columns, lookup_join

# Bits needed to represent any date up to 9999-12-31 as a day offset from 0001-01-01.
DAY_BITS = 22
FEW_DAYS = 16


def _day_number(day: str) -> Column:
    return F.datediff(day, F.lit("0001-01-01").cast("date"))


def _block_position(day_number: Column, level: Column) -> list[Column]:
    """Locate a day within its block of ``2 ** level`` days. Positions increase towards the sibling block."""
    block = F.call_function("shiftright", day_number, level)
    position = F.when(F.pmod(block, F.lit(2)) == 0, day_number).otherwise(-day_number)
    return [level.alias("_level"), block.alias("_block"), position.alias("_position")]


def _sweep_candidate_periods(
    days: DataFrame, periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each day, return the minimum covering period from each calendar block that contains the day.

    Each period is indexed under the unique pair of sibling blocks whose shared boundary it crosses, as in a relational
    interval tree (Kriegel, Pötke and Seidl, 2000). In each block, the period covers every day from its endpoint
    to that boundary, so a running minimum resolves all days at once. This produces two rows per period and
    ``DAY_BITS`` rows per day, regardless of period length or overlap.
    """
    start_day = _day_number("_first")
    end_day = _day_number("_last")
    highest_differing_bit = F.length(F.bin(start_day.bitwiseXOR(end_day))) - 1
    endpoints = periods.withColumn(
        "_number", F.explode(F.array(start_day, end_day))
    ).select(*keys, *_block_position(F.col("_number"), highest_differing_bit), "period")
    probes = days.withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS - 1)))
    ).select(*keys, *_block_position(_day_number("_day"), F.col("_level")), "_day")
    sweep_window = Window.partitionBy(*keys, "_level", "_block").orderBy("_position")
    return (
        endpoints.unionByName(probes, allowMissingColumns=True)
        .select(*keys, "_day", F.min("period").over(sweep_window).alias("period"))
        .filter(all_present(["_day", "period"]))
    )


def find_best_covering_period(
    days: DataFrame,
    periods: DataFrame,
    key: Key,
    day: str,
    bounds: tuple[str, str],
    fields: Sequence[Column | str],
) -> DataFrame:
    """For each distinct key and ``day``, return the minimum ``fields`` struct among covering periods as ``period``.

    ``bounds`` names the start and end date columns, both inclusive. Days with no covering period are omitted.
    For keys with at most ``FEW_DAYS`` days, each day is checked against every period. That would be
    quadratic for keys with more days, so those use a sorted sweep over their days and periods.
    """
    keys = key_columns(key)
    # The size of each collected set is bounded by the number of calendar dates.
    days_by_key = (
        days.filter(all_present([*keys, day]))
        .groupBy(*keys)
        .agg(F.collect_set(day).alias("_days"))
    )
    has_few_days = F.size("_days") <= FEW_DAYS
    start_date, end_date = map(F.col, bounds)
    covered_days = F.filter(
        "_few_days", lambda lookup_day: lookup_day.between(start_date, end_date)
    )
    few_days = days_by_key.select(
        *keys, F.when(has_few_days, F.col("_days")).alias("_few_days")
    )
    candidate_periods = (
        lookup_join(periods.filter(start_date <= end_date), few_days, keys, "inner")
        .select(*keys, start_date, end_date, F.struct(*fields), covered_days)
        .toDF(*keys, "_first", "_last", "period", "_covered")
        .filter(F.isnull("_covered") | (F.size("_covered") > 0))
    )
    candidate_periods = materialize(candidate_periods, "periods")
    sweep_days = days_by_key.filter(~has_few_days).select(
        *keys, F.explode("_days").alias("_day")
    )
    return (
        candidate_periods.select(*keys, F.explode("_covered").alias("_day"), "period")
        .unionByName(
            _sweep_candidate_periods(
                sweep_days, candidate_periods.filter(F.isnull("_covered")), keys
            )
        )
        .groupBy(*keys, F.col("_day").alias(day))
        .agg(F.min("period").alias("period"))
    )
