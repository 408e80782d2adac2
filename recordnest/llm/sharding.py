"""Partition ordered, indivisible groups into contiguous shards, minimizing the size of the largest shard.

The minimum feasible capacity is found by binary search, with greedy packing as the feasibility check.
The check runs on aggregated key ranges rather than individual groups. It assumes a multi-group range can be
split anywhere, which gives a lower bound on the capacity. Spark then refines the ranges that contain a shard
boundary, and the search repeats until every boundary lies between two groups. The result is the exact optimum,
and the number of ranges collected to the driver depends on the shard count, not the row count.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.llm.spread import shuffled_order, with_shuffled_offset
from recordnest.llm.words import encode_utf8

# Each refinement splits a key range on this many additional bits of the group key.
BITS_PER_LEVEL = 11
SLOT_KEY_COLUMNS = ("doc_id", "text_crc32")


class KeyRange(NamedTuple):
    """An inclusive range of group keys from ``first`` to ``last``, with the total size of its groups."""

    first: int
    last: int
    size: int

    @property
    def is_atomic(self) -> bool:
        """Return whether the range contains a single group."""
        return self.first == self.last


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def _bisect_right_column(sorted_keys: Sequence[int], value: Column) -> Column:
    """Count the keys less than or equal to ``value`` using binary search."""
    key_array = _long_array_literal(sorted_keys)
    steps = _long_array_literal(
        [1 << bit for bit in reversed(range(len(sorted_keys).bit_length()))]
    ).cast("array<int>")

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(key_array, position + step - 1) <= value, position + step
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def _refine_key_ranges(rows: DataFrame, ranges: Sequence[KeyRange]) -> list[KeyRange]:
    """Split sorted key ranges into subranges in a single pass over ``rows``, with map-side aggregation."""
    group_key = F.col("group_key")
    shifts = [max((r.last - r.first).bit_length() - BITS_PER_LEVEL, 0) for r in ranges]
    indexed = rows.withColumn(
        "_block", _bisect_right_column([r.first for r in ranges], group_key) - 1
    )
    rows_in_range = indexed.filter(
        group_key <= F.get(_long_array_literal([r.last for r in ranges]), "_block")
    )
    key_prefix = F.call_function(
        "shiftright",
        group_key,
        F.get(_long_array_literal(shifts), "_block").cast("int"),
    )
    subranges = rows_in_range.groupBy("_block", key_prefix).agg(
        F.min(group_key), F.max(group_key), F.sum("size")
    )
    return [KeyRange(*row[2:]) for row in subranges.collect()]


def _find_greedy_boundaries(
    ranges: Sequence[KeyRange], ends: Sequence[int], capacity: int, shards: int
) -> list[int]:
    """Fill shards greedily and return the cumulative size after each. An oversized group gets its own shard."""
    boundaries, offset = [], 0
    while len(boundaries) < shards and offset < ends[-1]:
        limit = min(offset + capacity, ends[-1])
        index = bisect_left(ends, limit)
        if ends[index] > limit and ranges[index].is_atomic:
            start = ends[index] - ranges[index].size
            limit = start if start > offset else ends[index]
        offset = limit
        boundaries.append(offset)
    return boundaries


def _find_min_capacity(
    ranges: Sequence[KeyRange], ends: Sequence[int], shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return _find_greedy_boundaries(ranges, ends, capacity, shards)[-1] == ends[-1]

    return bisect_left(range(ends[-1]), True, lo=1, key=is_feasible)


def find_minimax_boundaries(rows: DataFrame, shards: int) -> list[int]:
    """Return the starting group key of every shard except the first.

    ``rows`` has a long ``group_key``, which orders the groups, and a positive ``size``. A group larger than the
    capacity needed for the others gets its own shard, and the remaining shards are balanced without it.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ranges = _refine_key_ranges(rows, [KeyRange(-(1 << 63), (1 << 63) - 1, 0)])
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        capacity = _find_min_capacity(ranges, ends, shards)
        boundaries = _find_greedy_boundaries(ranges, ends, capacity, shards)[:-1]
        split_indices = [
            index
            for boundary in boundaries
            if ends[index := bisect_left(ends, boundary)] > boundary
        ]
        # Boundaries shift slightly when aligned to groups, so refine adjacent ranges in the same pass.
        candidates = {
            r for index in split_indices for r in ranges[max(index - 1, 0) : index + 2]
        }
        candidates.update(r for r in ranges if r.size >= capacity)
        ranges_to_refine = {r for r in candidates if not r.is_atomic}
        if not ranges_to_refine:
            return [
                ranges[bisect_right(ends, boundary)].first for boundary in boundaries
            ]
        ranges = sorted(
            [
                *set(ranges) - ranges_to_refine,
                *_refine_key_ranges(rows, sorted(ranges_to_refine)),
            ]
        )
    return []


def _sharding_columns(group_key: Column | None) -> list[Column]:
    text = encode_utf8("text")
    key = (
        F.xxhash64(text)
        if group_key is None
        else F.coalesce(group_key.cast("long"), F.lit(0))
    )
    size = F.length(text).cast("long") + 1
    return [
        F.col("doc_id"),
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        key.alias("group_key"),
    ]


def assign_shards(
    docs: DataFrame, shards: int, group_key: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``group_key``, ``shard`` and ``slot`` for each row.

    A row's size is the UTF-8 length of its text (null counts as empty) plus one for a separator. Rows with the
    same ``group_key`` (a long; null counts as 0) are co-located, and each shard is a key range. The default
    key is a hash of the text, which co-locates duplicates and shuffles everything else. ``slot`` is the row's
    zero-based position in a deterministic shuffle of its shard. Duplicate rows and rows with null ids each get
    their own slot. With few groups, trailing shards may be empty. Empty input returns no rows.
    """
    sizes = materialize(docs.select(_sharding_columns(group_key)), "sizes")
    sharded = sizes.withColumn(
        "shard",
        _bisect_right_column(
            find_minimax_boundaries(sizes, shards), F.col("group_key")
        ),
    )
    return with_shuffled_offset(sharded, "shard", SLOT_KEY_COLUMNS, "slot")


def write_shards(
    docs: DataFrame, path: str, shards: int, group_key: Column | None = None
) -> None:
    """Write full rows to a new table with one ``shard=NUMBER`` partition per shard of :func:`assign_shards`.

    Multiple tasks write each shard; reading its files in filename order yields its rows in slot order.
    Any existing ``shard`` column in ``docs`` is replaced.
    """
    boundaries = find_minimax_boundaries(
        materialize(docs.select(_sharding_columns(group_key)), "sizes"), shards
    )
    rows = docs.select(
        *_sharding_columns(group_key), F.struct("*").dropFields("shard").alias("row")
    )
    rows = rows.withColumn(
        "shard", _bisect_right_column(boundaries, F.col("group_key"))
    )
    sort_keys = ["shard", *shuffled_order(SLOT_KEY_COLUMNS)]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_rows.select("row.*", "shard").write.partitionBy("shard").parquet(path)
