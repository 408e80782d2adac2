"""Validate feed files before loading, and reject files that contain invalid lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import FEEDS
from recordnest.execution import materialize
from recordnest.sinks.commits import Commits
from recordnest.sinks.files import write_table
from recordnest.sources.delimited import Feed, validate_feeds
from recordnest.sources.files import read_lines
from recordnest.storage import require_disjoint_paths, create_scratch_folder


def validate_files(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return a validation result for each file of a feed. A file is accepted only if all its lines are valid."""
    line = F.col("raw_line")
    is_invalid = F.isnotnull(feed.problem(line))
    is_accepted = F.col("bad_count") == 0
    # Pre-aggregate so that the slower string aggregation only processes distinct invalid lines.
    line_counts = lines.groupBy(
        "file_name", F.when(is_invalid, line).alias("bad_line")
    ).count()
    return (
        line_counts.groupBy("file_name")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(F.when(F.isnull("bad_line"), 0).otherwise(F.col("count"))).alias(
                "bad_count"
            ),
            F.min("bad_line").alias("example_line"),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "file_name",
            "line_count",
            "bad_count",
            is_accepted.alias("accepted"),
            "example_line",
            F.when(is_accepted, F.col("line_count")).otherwise(0).alias("loaded_count"),
        )
    )


def _accepted_files(results: DataFrame, feed: Feed) -> DataFrame:
    return results.filter(F.col("accepted") & (F.col("feed") == feed.name)).select(
        "file_name"
    )


def quarantine_lines(
    spark: SparkSession, paths: Mapping[Feed, str], output: str
) -> DataFrame:
    """Write every line that would fail a strict load to ``output/quarantine``, with its file and reason."""
    require_disjoint_paths(spark, output, *paths.values())
    invalid_lines = validate_feeds(
        {feed: read_lines(spark, path) for feed, path in paths.items()}
    )
    return write_table(invalid_lines, f"{output}/quarantine")


def gate_files(
    spark: SparkSession, paths: Mapping[Feed, str], output: str
) -> DataFrame:
    """Incrementally load files with no invalid lines, and return validation results for all files seen so far.

    Each run writes one commit to ``output`` with all validation results and the newly accepted records; read the
    records with ``Commits(spark, output).read_all(feed.name)``. Accepted files are never reloaded. Rejected
    files are revalidated, so senders can fix them in place. A standalone file is identified by its path.
    """
    require_disjoint_paths(spark, output, *paths.values())
    commit_log = Commits(spark, output)
    previous_results = commit_log.read_latest("verdicts")
    pending = {feed: read_lines(spark, path) for feed, path in paths.items()}
    if previous_results is not None:
        pending = {
            feed: lines.join(
                _accepted_files(previous_results, feed), "file_name", "left_anti"
            )
            for feed, lines in pending.items()
        }
    results = reduce(
        DataFrame.unionByName,
        [validate_files(feed, lines) for feed, lines in pending.items()],
    )
    results = materialize(results, "verdicts")
    records = {
        feed.name: feed.records(
            lines.join(_accepted_files(results, feed), "file_name", "left_semi"),
            ["file_name", "received_at"],
        )
        for feed, lines in pending.items()
    }
    if previous_results is not None:
        results = results.unionByName(
            previous_results.join(results, ["feed", "file_name"], "left_anti")
        )
    return commit_log.append({**records, "verdicts": results})["verdicts"]


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines of all five feeds, so that senders can fix them in one pass."""
    paths = {feed: feed.path(data_dir) for feed in FEEDS}
    return quarantine_lines(spark, paths, create_scratch_folder(spark, "screened"))


def strict_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each file of the five feeds as a whole, so that an invalid line does not block other files."""
    return gate_files(
        spark,
        {feed: feed.path(data_dir) for feed in FEEDS},
        create_scratch_folder(spark, "gate"),
    )
