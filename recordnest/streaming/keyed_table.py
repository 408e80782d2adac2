"""A table with one row per key that supports micro-batch upserts without a full rewrite."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordnest.operators.keyed import Key, max_row_per_key, key_columns
from recordnest.sinks.commits import Commits
from recordnest.streaming.history import History, TouchedKeys

COMMIT_COLUMN = "_commit"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores changed rows and resolves each key to its most recently committed row."""

    name: str
    key: Key

    def read(
        self, commits: Commits, batch_keys: TouchedKeys | None = None
    ) -> DataFrame | None:
        """Read the current rows, filtering the first key column by ``batch_keys`` if given; ``None`` before any commit."""
        if not commits.next_number():
            return None
        if batch_keys is not None:
            return self._latest(self._history().read(commits, batch_keys)).drop(
                COMMIT_COLUMN
            )
        snapshot_df, *newer_runs = self._history().runs(commits)
        if newer_runs:
            updates_df = self._latest(reduce(DataFrame.unionByName, newer_runs))
            snapshot_df = updates_df.unionByName(
                snapshot_df.join(updates_df, key_columns(self.key), "left_anti")
            )
        return snapshot_df.drop(COMMIT_COLUMN)

    def update(self, commits: Commits, updates_df: DataFrame) -> dict[str, DataFrame]:
        """Return the tables the next commit must write to upsert ``updates_df``."""
        return self._history().additions(
            commits, updates_df.withColumn(COMMIT_COLUMN, F.lit(commits.next_number()))
        )

    def _history(self) -> History:
        return History(self.name, key_columns(self.key)[0], self._latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        return max_row_per_key(df, self.key, [COMMIT_COLUMN])
