"""Skew-aware operations on ordered groups, some of which may be too large for a single task.

Random salting would break the ordering within a key. Instead, a small sample detects hot keys, and each
hot key's sampled rows become the boundaries that range-partition its group into slices. Tasks sort the
slices independently, and only one summary row per slice has to be combined. Sampling affects only how
work is distributed: results are exact for any choice of boundaries.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from recordnest.execution import cached, materialize
from recordnest.functions.values import all_present, zero_if_null
from recordnest.operators.keyed import Key, key_columns

SLICE_ROWS_CONFIG_KEY = "spark.recordnest.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# A key is hot if its rows would fill at least this many slices, regardless of table size.
MIN_SLICES = 8
# Maximum number of slices per group. Larger groups get larger slices.
MAX_SLICES = 100_000
# Samples below this row count are first checked for hot keys using only their key hashes.
SMALL_SAMPLE_ROWS = 10_000
# Slice boundaries up to this size are broadcast. Larger ones are replicated JOINED_COPIES times for a salted join.
BROADCAST_BYTES = 64 << 20
JOINED_COPIES = 256

SLICE_COL = "_slice"


class WindowCalculation(NamedTuple):
    """A window calculation over an ordered group that can be evaluated slice by slice.

    ``look`` applies the window function to ``value``. ``summarise`` takes the value and sort key and aggregates a
    slice into the summary other slices need. ``combine`` merges a row's within-slice and cross-slice results.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def offset(cls, weight: Column | None = None) -> Self:
        """Build a calculation for the count, or total ``weight``, of the preceding rows."""

        def sum_preceding(value: Column, window: WindowSpec) -> Column:
            return (
                F.sum(value).over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                )
                - value
            )

        weight = F.lit(1) if weight is None else weight
        return cls(
            weight,
            sum_preceding,
            lambda value, _: F.sum(value),
            lambda local_sum, slice_offset: local_sum + zero_if_null(slice_offset),
        )

    @classmethod
    def previous(cls, value: Column) -> Self:
        """Build a ``lag`` calculation for a non-null ``value``. The sort key must be unique within a group."""
        return cls(
            value,
            lambda column, window: F.lag(column).over(window),
            F.max_by,
            F.coalesce,
        )

    @classmethod
    def following(cls, value: Column) -> Self:
        """Build a ``lead`` calculation for a non-null ``value``. The sort key must be unique within a group."""
        return cls(
            value,
            lambda column, window: F.lead(column).over(window),
            F.min_by,
            F.coalesce,
        )


def _collect_sample_head(sample: DataFrame, keys: Sequence[str]) -> list[list[int]]:
    """Collect the key hashes and partition ids of the first sample rows in key order, without shuffling by key."""
    head = (
        sample.withColumn("_partition", F.spark_partition_id())
        .orderBy(*keys)
        .limit(SMALL_SAMPLE_ROWS)
    )
    return [
        column.to_pylist()
        for column in head.select(F.xxhash64(*keys), "_partition").toArrow().columns
    ]


def _is_small_and_unskewed(key_hashes: Sequence[int]) -> bool:
    """Return whether the sample is small and has no hot keys."""
    return (
        len(key_hashes) < SMALL_SAMPLE_ROWS
        and max(Counter(key_hashes).values(), default=0) < MIN_SLICES
    )


def _is_scattered(partition_ids: Sequence[int]) -> bool:
    """Return whether most adjacent rows in key order are in different partitions."""
    return (
        sum(current_id != next_id for current_id, next_id in pairwise(partition_ids))
        > len(partition_ids) / 2
    )


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return sorted boundaries (``_cuts``) per hot key: all its sampled rows, or ``MAX_SLICES`` evenly spaced ones."""
    with_counts = sample.withColumn(
        "_sampled", F.count("*").over(Window.partitionBy(*keys))
    )
    hot_sample = with_counts.filter(F.col("_sampled") >= MIN_SLICES)
    row_num = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*keys, *order))
        .cast("long")
    )
    boundaries = hot_sample.withColumn(
        "_is_cut", row_num * MAX_SLICES % F.col("_sampled") < MAX_SLICES
    ).filter("_is_cut")
    return boundaries.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*(order or keys)))).alias("_cuts")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A partitioning plan for rows grouped by ``keys`` and sorted by ``order``, with slice boundaries for hot keys.

    ``scattered`` means the sampled table is not clustered by key, so a group's rows are read by different tasks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    cut_count: int = 0
    cut_bytes: int = 0
    scattered: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Key,
        order: Sequence[str] = (),
        default_slice_rows: int = DEFAULT_SLICE_ROWS,
    ) -> Self:
        """Build a plan by sampling ``rows`` for hot keys. This triggers one scan of the key and order columns.

        The plan applies to any DataFrame with those columns, so prefer sampling a raw input over
        a DataFrame derived from it through a shuffle. ``default_slice_rows`` is the target slice size
        unless the session config overrides it.
        """
        keys = key_columns(key)
        slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_CONFIG_KEY, str(default_slice_rows))
        )
        sample = (
            rows.filter(all_present(keys))
            .select(*dict.fromkeys([*keys, *order]))
            .sample(1 / slice_rows, seed=1)
        )
        with cached(sample):
            key_hashes, partition_ids = _collect_sample_head(sample, keys)
            unsliced = cls(keys, order, scattered=_is_scattered(partition_ids))
            if _is_small_and_unskewed(key_hashes):
                return unsliced
            boundaries = materialize(
                _compute_slice_boundaries(sample, keys, order), "cuts"
            )
        boundary_count, boundary_bytes = boundaries.agg(
            F.sum(F.size("_cuts")), F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        return (
            replace(
                unsliced,
                cuts=boundaries,
                cut_count=boundary_count,
                cut_bytes=boundary_bytes,
            )
            if boundary_count
            else unsliced
        )

    @property
    def has_hot(self) -> bool:
        """Whether any hot keys were detected."""
        return self.cuts is not None

    def renamed(self, key: Key) -> Self:
        """Return a copy of this plan with the key columns renamed."""
        keys = key_columns(key)
        return replace(
            self,
            keys=keys,
            cuts=self.cuts.toDF(*keys, "_cuts") if self.has_hot else None,
        )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if there are hot keys, since both the hot and cold paths read them."""
        return materialize(rows, "grouped") if self.has_hot else rows

    def join_hot(self, rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join ``lookup_df`` without shuffling all rows of a key to one task.

        ``lookup_df`` must have one row per hot key and be no larger than the slice boundaries.
        """
        keys = list(self.keys)
        if self.cut_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(lookup_df), keys, how)
        replicated = lookup_df.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.lit(JOINED_COPIES - 1)))
        )
        salted = rows.withColumn("_copy", F.spark_partition_id() % JOINED_COPIES)
        return salted.join(replicated.hint("shuffle_hash"), [*keys, "_copy"], how).drop(
            "_copy"
        )

    def hot_rows(self, rows: DataFrame, parents: DataFrame | None = None) -> DataFrame:
        """Return the rows with hot keys, restricted to keys present in ``parents`` if given."""
        keys = list(self.keys)
        hot_keys = (
            self.cuts.select(keys)
            if parents is None
            else self.hot_rows(parents).select(keys).distinct()
        )
        return self.join_hot(rows, hot_keys, "left_semi")

    def cold_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows of groups small enough for a single task."""
        return (
            self.join_hot(rows, self.cuts.select(*self.keys), "left_anti")
            if self.has_hot
            else rows
        )

    def salted_join(self, rows: DataFrame, right_df: DataFrame) -> DataFrame:
        """Left-join ``right_df``, replicating its hot-key rows once per slice to spread each hot key across tasks.

        The salt is derived from the input partition id. This also distributes identical rows and, unlike a
        random salt, is deterministic across task retries. ``right_df`` is never broadcast.
        """
        keys = list(self.keys)
        num_salts = F.coalesce("_salts", F.lit(1))
        if not self.has_hot:
            return rows.join(right_df.hint("merge"), keys, "left")
        salt_counts = self.cuts.select(*keys, F.size("_cuts").alias("_salts"))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                self.join_hot(df, salt_counts, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        replicated = add_salt(
            right_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).hint("merge")
        return (
            add_salt(rows, F.spark_partition_id() % num_salts)
            .join(replicated, [*keys, "_salt"], "left")
            .drop("_salt")
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index, which increases with the sort order and is always 0 for cold groups."""
        sort_key = F.struct(*(self.order or self.keys))
        slice_index = F.col(SLICE_COL)
        rows = self.join_hot(rows, self.cuts, "left").withColumn(SLICE_COL, F.lit(0))
        # Binary search for the number of boundaries at or below the row's sort key, one projection per bit.
        for bit in reversed(range(min(self.cut_count, MAX_SLICES).bit_length())):
            probe = slice_index + (1 << bit)
            rows = rows.withColumn(
                SLICE_COL,
                F.when(F.get("_cuts", probe - 1) <= sort_key, probe).otherwise(
                    slice_index
                ),
            )
        return rows.drop("_cuts")

    def by_slice(self, hot_rows: DataFrame) -> GroupedData:
        """Group hot-key rows by key and slice, with about two slices per partition.

        The partition count is explicit because duplicates stored as counts take few bytes, so adaptive query
        execution (AQE) would otherwise coalesce their slices.
        """
        slice_key = [*self.keys, SLICE_COL]
        num_partitions = min(self.cut_count // 2 + 1, MAX_SLICES)
        return (
            self.with_slice(hot_rows)
            .repartition(num_partitions, *slice_key)
            .groupBy(*slice_key)
        )

    def with_offset(
        self, rows: DataFrame, name: str, weight: Column | None = None
    ) -> DataFrame:
        """Add the count, or total ``weight``, of the preceding rows in each row's group."""
        return self.with_running(rows, {name: WindowCalculation.offset(weight)})

    def with_running(
        self, rows: DataFrame, columns: Mapping[str, WindowCalculation]
    ) -> DataFrame:
        """Add several window calculations in one pass by combining within-slice results with slice summaries."""

        def build_window_columns(partition_cols: Sequence[str]) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return {
                name: calc.look(calc.value, window) for name, calc in columns.items()
            }

        if not self.has_hot:
            return rows.withColumns(build_window_columns(self.keys))
        slice_key = [*self.keys, SLICE_COL]
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        cross_slice_exprs = [
            calc.look(
                calc.summarise(calc.value, F.struct(*self.order)), cross_slice_window
            ).alias(f"_carried_{name}")
            for name, calc in columns.items()
        ]
        cross_slice_df = (
            self.with_slice(self.hot_rows(rows))
            .groupBy(*slice_key)
            .agg(*cross_slice_exprs)
        )
        combined_exprs = {
            name: calc.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, calc in columns.items()
        }
        joined = (
            self.with_slice(rows)
            .withColumns(build_window_columns(slice_key))
            .join(cross_slice_df.hint("merge"), slice_key, "left")
        )
        return joined.withColumns(combined_exprs).select(*rows.columns, *columns)
