"""Atomic multi-table commits on any file system."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recordnest.sinks.files import write_tables
from recordnest.storage import COMPLETE_MARKER, find, mark_complete


@dataclass(frozen=True)
class Commits:
    """A single-writer log of numbered commits, stored as ``commit=NUMBER/ATTEMPT/TABLE``.

    Each attempt writes to a new folder and adds a success marker last. Readers ignore unmarked folders, so
    partial writes are never visible. Commits are immutable and never deleted, so their paths are cached.
    """

    spark: SparkSession
    root: str
    _finished: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def numbers(self) -> list[int]:
        """List all completed commit numbers in ascending order."""
        self._look_for("*")
        return sorted(self._finished)

    def has(self, commit_number: int) -> bool:
        """Check whether a commit is complete without listing the whole log."""
        if commit_number not in self._finished:
            self._look_for(f"{commit_number:06}")
        return commit_number in self._finished

    def next_number(self) -> int:
        """Return the next commit number, scanning forward from the latest known commit."""
        commit_number = max(self._finished or self.numbers(), default=-1) + 1
        while self.has(commit_number):
            commit_number += 1
        return commit_number

    @contextmanager
    def transaction(
        self,
    ) -> Iterator[Callable[[Mapping[str, DataFrame]], dict[str, DataFrame]]]:
        """Yield a function that writes tables to the next commit and reads them back.

        This lets later tables be derived from earlier ones. None is visible until the block exits without error.
        """
        commit_number = self.next_number()
        attempt_dir = f"{self.root}/commit={commit_number:06}/{uuid.uuid4().hex[:12]}"
        yield partial(write_tables, attempt_dir)
        if self.next_number() != commit_number:
            raise RuntimeError(
                f"Another writer has finished commit {commit_number} of {self.root} in the meantime"
            )
        mark_complete(self.spark, attempt_dir)

    def append(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write ``tables`` as the next commit and read them back."""
        with self.transaction() as write:
            return write(tables)

    def read(self, table: str, numbers: Iterable[int]) -> DataFrame | None:
        """Read a table, by name or glob pattern, from the given commits. Return ``None`` if nothing matches."""
        commit_dirs = [self._finished[number] for number in numbers if self.has(number)]
        paths = [
            entry.path
            for commit_dir in commit_dirs
            for entry in find(self.spark, f"{commit_dir}/{table}")
        ]
        return (
            self.spark.read.option("recursiveFileLookup", True).parquet(*paths)
            if paths
            else None
        )

    def read_latest(self, table: str) -> DataFrame | None:
        """Read a snapshot table from the latest commit."""
        return self.read(table, [self.next_number() - 1])

    def read_all(self, table: str) -> DataFrame | None:
        """Read an append-only table across all commits."""
        return self.read(table, self.numbers())

    def _look_for(self, commit_pattern: str) -> None:
        for marker in find(
            self.spark, f"{self.root}/commit={commit_pattern}/*/{COMPLETE_MARKER}"
        ):
            *_, commit, attempt, _ = marker.path.split("/")
            self._finished[int(commit.removeprefix("commit="))] = (
                f"{self.root}/{commit}/{attempt}"
            )


def union_with_previous(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Union ``rows`` with the same columns of the previously committed rows, if any."""
    return rows if earlier is None else rows.unionByName(earlier.select(rows.columns))
