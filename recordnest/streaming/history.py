"""Append-only history tables that let a micro-batch read only the keys it affects.

Each commit appends its own rows. Every ``MERGED_AT_ONCE``-th commit also compacts the preceding commits into one
run, and the same number of runs are in turn compacted into a larger one (tiered compaction). The full history
therefore always consists of O(log n) runs, and each row is rewritten only O(log n) times.
Large runs are hash-bucketed by key, and all files are sorted by key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.operators.keyed import semi_join
from recordnest.sinks.commits import Commits
from recordnest.sinks.files import BUCKET_COLUMN

# Compaction fan-in. The layout of existing history tables depends on this value.
MERGED_AT_ONCE = 4
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKET_BITS = 12
# Maximum number of keys to push down to the Parquet reader as a filter.
FEW_KEYS = 1000


def _bucket(key: str, bits: int) -> Column:
    """Hash ``key`` into 2^``bits`` buckets. IDs start at 2^``bits``, so halving an ID gives its parent bucket."""
    leaf_bucket = F.shiftrightunsigned(F.xxhash64(key), 64 - MAX_BUCKET_BITS) + (
        1 << MAX_BUCKET_BITS
    )
    return F.shiftright(leaf_bucket, MAX_BUCKET_BITS - bits)


def _compaction_start_commit(end_commit: int) -> int:
    """Return the first commit of the run compacted at ``end_commit``, a positive multiple of ``MERGED_AT_ONCE``."""
    run_length = MERGED_AT_ONCE
    while end_commit % (run_length * MERGED_AT_ONCE) == 0:
        run_length *= MERGED_AT_ONCE
    return end_commit - run_length


@dataclass(frozen=True)
class TouchedKeys:
    """The keys of one micro-batch and their bucket IDs at every bucketing level.

    For a small batch, predicate pushdown also skips nearly all pages within these buckets. A large batch hits
    most pages anyway, so its buckets are filtered with a semi join instead.
    """

    key: str
    rows: DataFrame
    buckets: frozenset[int]
    few: list | None

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> Self:
        """Build from ``rows``, collecting only enough keys to tell whether they exceed the pushdown limit."""
        keys_df = rows.select(_bucket(key, MAX_BUCKET_BITS).alias(BUCKET_COLUMN), key)
        key_rows = keys_df.distinct().take(FEW_KEYS + 1)
        pushdown_keys = (
            [row[key] for row in key_rows] if len(key_rows) <= FEW_KEYS else None
        )
        bucket_rows = (
            keys_df.select(BUCKET_COLUMN).distinct().collect()
            if pushdown_keys is None
            else key_rows
        )
        return cls(
            key,
            rows,
            frozenset(
                row[0] >> bits
                for row in bucket_rows
                for bits in range(MAX_BUCKET_BITS + 1)
            ),
            pushdown_keys,
        )

    def select(self, history_df: DataFrame) -> DataFrame:
        """Filter ``history_df`` to the keys in this batch."""
        if self.few is None:
            return semi_join(history_df, self.rows, self.key)
        return history_df.filter(F.col(self.key).isin(self.few))


@dataclass(frozen=True)
class History:
    """A table that every commit appends to, with lookups by ``key``. Compaction applies ``condense``."""

    name: str
    key: str
    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def runs(
        self, commits: Commits, batch_keys: TouchedKeys | None = None, since: int = 0
    ) -> list[DataFrame]:
        """Return the runs from commit ``since`` on, oldest first, pruned to the buckets of ``batch_keys`` if given."""
        next_commit = commits.next_number()
        end_commit = max(next_commit - 1, 0) // MERGED_AT_ONCE * MERGED_AT_ONCE
        runs = [
            commits.read(self.name, [commit_number])
            for commit_number in range(end_commit, next_commit)
        ]
        bucket_glob = (
            "*"
            if batch_keys is None
            else f"{{{','.join(map(str, batch_keys.buckets))}}}"
        )
        while end_commit > since:
            runs.insert(
                0,
                commits.read(
                    f"{self.name}-merged/{BUCKET_COLUMN}={bucket_glob}", [end_commit]
                ),
            )
            end_commit = _compaction_start_commit(end_commit)
        return [run for run in runs if run is not None]

    def read(self, commits: Commits, batch_keys: TouchedKeys) -> DataFrame:
        """Read the rows matching ``batch_keys``. Requires at least one completed commit."""
        return batch_keys.select(
            reduce(DataFrame.unionByName, self.runs(commits, batch_keys))
        )

    def additions(self, commits: Commits, rows: DataFrame) -> dict[str, DataFrame]:
        """Return the tables the next commit must write to append ``rows``, including a compacted run when due."""
        tables = {self.name: rows.sortWithinPartitions(self.key)}
        next_commit = commits.next_number()
        if next_commit and next_commit % MERGED_AT_ONCE == 0:
            history_df = reduce(
                DataFrame.unionByName,
                self.runs(commits, since=_compaction_start_commit(next_commit)),
            )
            num_files = history_df.count() // ROWS_PER_BUCKET + 1
            bucket = _bucket(self.key, min(num_files.bit_length() - 1, MAX_BUCKET_BITS))
            # Include the row hash so that a hot key can be split across several files.
            compacted_df = self.condense(history_df).repartitionByRange(
                num_files, bucket, self.key, F.xxhash64(*history_df.columns)
            )
            tables[f"{self.name}-merged"] = compacted_df.withColumn(
                BUCKET_COLUMN, bucket
            ).sortWithinPartitions(BUCKET_COLUMN, self.key)
        return tables
