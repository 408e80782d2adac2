"""Load delivered text files into tables, preserving every value as received."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from recordnest.catalog import (
    COUNTERPARTY_LINES,
    INTEREST_LINES,
    KNOWLEDGE_LINES,
    PERSON_LINES,
    RATING_LINES,
    STAFF_FEEDS,
)
from recordnest.operators.stack import union_with_labels
from recordnest.plans.intake import intake, text_files
from recordnest.sinks.files import write_tables
from recordnest.sources.delimited import Feed
from recordnest.storage import create_scratch_folder


def load_feeds(
    spark: SparkSession, paths: Mapping[Feed, str], output: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Load each feed's files into the typed table ``output/FEED`` and return the tables by name.

    Invalid lines go to ``output/quarantine``; with ``strict`` the first one fails the job instead.
    A rerun overwrites the tables.
    """
    with intake(spark, paths, output, strict) as records:
        return write_tables(output, {feed.name: df for feed, df in zip(paths, records)})


def _load(spark: SparkSession, data_dir: str, *feeds: Feed) -> dict[str, DataFrame]:
    paths = dict(zip(feeds, text_files(spark, data_dir, *feeds)))
    return load_feeds(spark, paths, create_scratch_folder(spark, "loaded"))


def load_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counterparty files. Ids remain strings and counterparty types are not validated."""
    return _load(spark, data_dir, COUNTERPARTY_LINES)[COUNTERPARTY_LINES.name]


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files. Grades and validity dates remain unvalidated strings."""
    return _load(spark, data_dir, RATING_LINES)[RATING_LINES.name]


def load_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the person files."""
    return _load(spark, data_dir, PERSON_LINES)[PERSON_LINES.name]


def load_knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the knowledge files."""
    return _load(spark, data_dir, KNOWLEDGE_LINES)[KNOWLEDGE_LINES.name]


def load_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the interest files."""
    return _load(spark, data_dir, INTEREST_LINES)[INTEREST_LINES.name]


def load_person_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three staff feeds and union their tables, labelling each row with its ``feed``."""
    return union_with_labels("feed", _load(spark, data_dir, *STAFF_FEEDS))
