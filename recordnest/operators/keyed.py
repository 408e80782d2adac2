"""Skew-resistant aggregations and joins by key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordnest.functions.values import all_present

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Normalize a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def max_row_per_key(df: DataFrame, key: Key, order: Sequence[str] = ()) -> DataFrame:
    """Return the maximum row per key by ``order``, breaking ties on the remaining columns. Nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, regardless of how many it reads.
    """
    keys = key_columns(key)
    sort_cols = [*order, *[name for name in df.columns if name not in (*keys, *order)]]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_greatest"))
    return max_rows.select(
        [name if name in keys else f"_greatest.{name}" for name in df.columns]
    )


def top_n_per_key(
    df: DataFrame, key: Key, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``place``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so rows with a hot key are
    pruned map-side.
    """
    row_num = F.row_number().over(Window.partitionBy(*key_columns(key)).orderBy(*order))
    return df.withColumn("place", row_num).filter(F.col("place") <= n)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` already grouped by the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both join sides come directly from a shuffle,
    which a table grouped by the join key normally does not. Null-safe equality forces a separate shuffle
    of ``lookup_df``. Its null keys are filtered out first, so null keys still never match.
    """
    aliases = {name: f"_lookup_{name}" for name in key_columns(key)}
    lookup_df = lookup_df.filter(all_present(aliases)).withColumnsRenamed(aliases)
    condition = reduce(
        and_, [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()]
    )
    return df.join(lookup_df, condition, how).drop(*aliases.values())


def semi_join(df: DataFrame, right_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``right_df``. Both sides may have hot keys."""
    return lookup_join(
        df, right_df.select(key_columns(key)).distinct(), key, "left_semi"
    )


def anti_join(aggregated_df: DataFrame, right_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``aggregated_df``, already grouped by ``key``, whose key is null or absent from ``right_df``.

    Uses a left outer join because Spark may push an anti join below the aggregation, where keys are still skewed.
    """
    keys = key_columns(key)
    right_keys = right_df.select(keys).distinct().withColumn("_found", F.lit(True))
    return (
        aggregated_df.join(right_keys, keys, "left")
        .filter(F.isnull("_found"))
        .select(aggregated_df.columns)
    )
