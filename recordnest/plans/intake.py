"""Shared ingestion setup for all jobs that read delivered files."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from recordnest.execution import alongside
from recordnest.sinks.files import write_table
from recordnest.sources.delimited import Feed, validate_feeds
from recordnest.sources.files import read_lines, read_raw_lines, unpack_lines
from recordnest.storage import require_disjoint_paths


@contextmanager
def intake(
    spark: SparkSession,
    paths: Mapping[Feed, str],
    output: str,
    strict: bool = False,
    keep: Sequence[Column | str] = (),
    dated: bool = False,
) -> Iterator[list[DataFrame]]:
    """Yield each feed's valid records while concurrently writing invalid lines to ``output/quarantine``.

    Fails before writing anything if ``output`` overlaps an input or, with ``strict``, if any line is invalid.
    ``keep`` adds columns derived from ``raw_line`` to the records, and ``dated`` adds ``received_at``.
    """
    require_disjoint_paths(spark, output, *paths.values())
    rejects = validate_feeds(
        {feed: read_lines(spark, path) for feed, path in paths.items()}, strict
    )
    reader, keep = (
        (read_lines, [*keep, "received_at"]) if dated else (read_raw_lines, keep)
    )
    with alongside(spark, partial(write_table, rejects, f"{output}/quarantine")):
        yield [feed.records(reader(spark, path), keep) for feed, path in paths.items()]


def get_archive_paths(data_dir: str, *feeds: Feed) -> list[str]:
    """Return the archive path of each feed under ``data_dir``."""
    return [feed.path(data_dir) for feed in feeds]


def text_files(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[str]:
    """Unpack the feed archives under ``data_dir`` into text files and return one directory per feed."""
    return unpack_lines(spark, *get_archive_paths(data_dir, *feeds))
