"""Incrementally maintain nested records as parent and child files arrive independently.

The number of children per parent is unbounded, so they are stored in tables rather than in streaming state. Each
micro-batch appends its records to these tables and rebuilds only the affected parents, reusing the batch job logic.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordnest.catalog import COUNTERPARTY_FEEDS, STAFF_FEEDS
from recordnest.execution import cached
from recordnest.operators.keyed import max_row_per_key
from recordnest.operators.stack import union_with_labels
from recordnest.plans.counterparties.fragments import counterparty_fragments
from recordnest.plans.intake import get_archive_paths
from recordnest.plans.staff.profiles import typed_profiles
from recordnest.sinks.commits import Commits, union_with_previous
from recordnest.sources.delimited import Feed, validate_feeds
from recordnest.sources.streams import AVAILABLE_NOW, Pace, stream_lines
from recordnest.storage import require_disjoint_paths
from recordnest.streaming.history import History, TouchedKeys
from recordnest.streaming.keyed_table import KeyedTable
from recordnest.streaming.runner import drain, start

FRAGMENTS = KeyedTable("fragments", "id")
PROFILES = KeyedTable("profiles", "id")


@contextmanager
def _with_history(
    arrived: Mapping[str, DataFrame], commits: Commits, key: str
) -> Iterator[list[DataFrame]]:
    """Yield each feed's new records, unioned with its history for every key that has new records in any feed."""
    if not commits.next_number():
        yield list(arrived.values())
        return
    batch_keys = TouchedKeys.of(union_with_labels("feed", arrived), key)
    with cached(
        union_with_labels(
            "feed",
            {name: History(name, key).read(commits, batch_keys) for name in arrived},
        )
    ) as history_df:
        yield [
            union_with_previous(new_df, history_df.filter(F.col("feed") == name))
            for name, new_df in arrived.items()
        ]


def _start_upsert_stream(
    spark: SparkSession,
    feed_paths: Mapping[Feed, str],
    output: str,
    target_table: KeyedTable,
    build_records: Callable[..., DataFrame],
    pace: Pace,
) -> StreamingQuery:
    """Upsert ``build_records(latest parents, *children)`` into ``target_table``. The parent feed must be listed first."""
    require_disjoint_paths(spark, output, *feed_paths.values())
    key = next(iter(feed_paths)).fields[0]

    def write_batch(batch_df: DataFrame, commits: Commits) -> None:
        lines_by_feed = {
            feed: batch_df.filter(F.col("feed") == feed.name) for feed in feed_paths
        }
        tables = {}
        for feed, lines_df in lines_by_feed.items():
            tables |= History(feed.name, key).additions(
                commits, feed.records(lines_df, ["received_at"])
            )
        with commits.transaction() as write:
            written_tables = write(tables)
            new_records = {feed.name: written_tables[feed.name] for feed in feed_paths}
            with _with_history(new_records, commits, key) as (parent_df, *child_dfs):
                updates_df = build_records(
                    max_row_per_key(parent_df, key, ["received_at"]), *child_dfs
                )
                write(
                    {
                        **target_table.update(commits, updates_df),
                        "quarantine": validate_feeds(lines_by_feed),
                    }
                )

    lines_df = union_with_labels(
        "feed",
        {
            feed.name: stream_lines(spark, path, pace)
            for feed, path in feed_paths.items()
        },
    )
    return start(lines_df, output, write_batch, pace)


def maintain_counterparty_fragments(
    spark: SparkSession,
    counterparties: str,
    ratings: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain one XML fragment per ID in ``FRAGMENTS``: the latest counterparty record with all its ratings.

    Early-arriving ratings are retained until their counterparty arrives. Invalid lines go to the ``quarantine`` table.
    """
    feed_paths = dict(zip(COUNTERPARTY_FEEDS, [counterparties, ratings]))
    return _start_upsert_stream(
        spark,
        feed_paths,
        output,
        FRAGMENTS,
        partial(counterparty_fragments, unique_ids=True),
        pace,
    )


def maintain_profiles(
    spark: SparkSession,
    persons: str,
    knowledge: str,
    interests: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain one profile per ID in ``PROFILES``: the latest person record with all its knowledge and interests.

    Early-arriving child records are retained until their person arrives. Invalid lines go to the ``quarantine`` table.
    """
    feed_paths = dict(zip(STAFF_FEEDS, [persons, knowledge, interests]))
    return _start_upsert_stream(
        spark,
        feed_paths,
        output,
        PROFILES,
        partial(typed_profiles, unique_ids=True),
        pace,
    )


def stream_counterparty_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the counterparty and rating feeds and return the current fragment of each counterparty."""
    input_paths = get_archive_paths(data_dir, *COUNTERPARTY_FEEDS)
    return FRAGMENTS.read(drain(spark, maintain_counterparty_fragments, *input_paths))


def stream_person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three staff feeds and return the current profile of each person."""
    input_paths = get_archive_paths(data_dir, *STAFF_FEEDS)
    return PROFILES.read(drain(spark, maintain_profiles, *input_paths))
