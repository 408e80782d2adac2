"""Skew-resistant joins and prefix sums that distribute a hot key, or a whole table, across many tasks.

These operators read ``df`` more than once, so pass a materialized DataFrame rather than an expensive plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordnest.execution import materialize

# Hot keys are split finely enough that each task receives about this many parts.
PARTS_PER_TASK = 8
MIN_ROWS_PER_SALT = 16
MIN_ROWS_PER_BUCKET = 256


def _part_count(df: DataFrame) -> int:
    return PARTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, excluding the current row."""
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def with_prefix_sums(df: DataFrame, order: Column, **values: Column) -> DataFrame:
    """Add one column per keyword argument with the exclusive prefix sum of its integer value, sorted by ``order``.

    Rows are range-partitioned and materialized so that task retries see the same ranges. Each range is sorted
    independently, and only one row per range (one per partition) is used to compute the broadcast offsets.
    """
    ranged = materialize(
        df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    across_ranges = Window.orderBy("_range")
    within_range = Window.partitionBy("_range").orderBy(order)
    offsets = [
        exclusive_prefix_sum(F.sum(value), across_ranges).alias(name)
        for name, value in values.items()
    ]
    with_offsets = ranged.join(
        F.broadcast(ranged.groupBy("_range").agg(*offsets)), "_range"
    )
    prefix_sums = {
        name: F.col(name) + exclusive_prefix_sum(value, within_range)
        for name, value in values.items()
    }
    return with_offsets.withColumns(prefix_sums).drop("_range")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``lookup`` to ``df`` on ``key`` using null-safe equality.

    A key with more rows than the target part size is salted with a hash of ``spread_by``, and its ``lookup``
    row is replicated for each salt. The number of hot keys is bounded by the part count, and only their hashes
    are broadcast, so ``lookup`` can be arbitrarily large and wide.
    """
    target_rows = max(df.count() // _part_count(df), MIN_ROWS_PER_SALT)
    salt_counts = df.groupBy(F.xxhash64(key).alias("_hot")).agg(
        F.ceil(F.count("*") / target_rows).alias("_salts")
    )
    hot_keys = F.broadcast(salt_counts.filter(F.col("_salts") > 1))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    replicated_lookup = replicated_lookup.withColumnsRenamed(
        {key: "_key", "_salt": "_copy"}
    ).hint("merge")
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col("_salt") == F.col("_copy")
    )
    return salted.join(replicated_lookup, join_condition, "left").drop(
        "_salt", "_key", "_copy"
    )


def shuffled_order(
    id_columns: Sequence[Column | str], seed: int = 0
) -> list[Column | str]:
    """Return sort keys that shuffle rows by a seeded hash of ``id_columns``, reproducibly across runs and clusters."""
    return [F.xxhash64(F.lit(seed), *id_columns), *id_columns]


def with_shuffled_offset(
    df: DataFrame,
    key: str,
    id_columns: Sequence[str],
    output_column: str,
    weight: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Shuffle rows within each non-null ``key`` and add the count or total ``weight`` of the preceding rows.

    The leading bits of the :func:`shuffled_order` hash split each key into consecutive buckets; the bucket count does
    not affect the result. Each bucket is sorted independently, and only the bucket totals are summed across a key.
    """
    weight = F.lit(1) if weight is None else weight
    sort_keys = shuffled_order(id_columns, seed)
    num_buckets = min(_part_count(df), df.count() // MIN_ROWS_PER_BUCKET + 1)
    bucketed = df.withColumn(
        "_bucket", F.shiftright(sort_keys[0], 64 - num_buckets.bit_length())
    )
    bucket_offset = exclusive_prefix_sum(
        F.sum(weight), Window.partitionBy(key).orderBy("_bucket")
    )
    offset_in_bucket = exclusive_prefix_sum(
        weight, Window.partitionBy(key, "_bucket").orderBy(*sort_keys)
    )
    offsets = bucketed.groupBy(key, "_bucket").agg(bucket_offset.alias("_start"))
    with_offsets = bucketed.join(offsets.hint("merge"), [key, "_bucket"])
    return with_offsets.select(
        *df.columns, (F.col("_start") + offset_in_bucket).alias(output_column)
    )
