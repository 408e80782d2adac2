"""Reconciliation reports for nesting, which silently drops orphans and duplicates the children of duplicate parents.

Every report aggregates to row counts per key before comparing, so a skewed key contributes only one row.
"""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import (
    COUNTERPARTIES,
    COUNTERPARTY_FEEDS,
    COUNTERPARTY_LINES,
    DRAWINGS,
    INTEREST_LINES,
    KNOWLEDGE_LINES,
    LOANS,
    PERSON_LINES,
    RATING_LINES,
    RATINGS,
    STAFF_FEEDS,
)
from recordnest.functions.values import zero_if_null
from recordnest.operators.keyed import anti_join
from recordnest.operators.stack import union_with_labels
from recordnest.sources.delimited import Feed

# The feeds of each export, parent feed first. The first field of every feed is the parent key.
EXPORTS = (COUNTERPARTY_FEEDS, STAFF_FEEDS)
# Foreign key relationships as (child, parent, join key).
RELATIONS = (
    (RATING_LINES, COUNTERPARTY_LINES, "counterparty_id"),
    (KNOWLEDGE_LINES, PERSON_LINES, "person_id"),
    (INTEREST_LINES, PERSON_LINES, "person_id"),
    (RATINGS, COUNTERPARTIES, "counterparty_id"),
    (LOANS, COUNTERPARTIES, "counterparty_id"),
    (DRAWINGS, LOANS, "loan_id"),
)


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, join_key: str
) -> DataFrame:
    """Count the child rows for each key with no matching parent. Null keys are grouped into one row."""
    counts = children.groupBy(join_key).agg(F.count("*").alias("row_count"))
    orphans = anti_join(counts, parents, join_key)
    return orphans.select(
        F.col(join_key).cast("string").alias("parent_key"), "row_count"
    )


def find_duplicate_keys(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    """Return duplicate parent keys with the number of extra child rows caused by join fan-out."""
    duplicates = (
        parents.groupBy(join_key)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(F.struct(*parents.columns)).alias("variant_count"),
        )
        .filter(F.col("line_count") > 1)
    )
    return duplicates.join(children.groupBy(join_key).count(), join_key, "left").select(
        F.col(join_key).cast("string").alias("parent_key"),
        "line_count",
        "variant_count",
        zero_if_null("count").alias("child_count"),
        ((F.col("line_count") - 1) * zero_if_null("count")).alias("extra_children"),
    )


def compute_control_totals(lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count one export's delivered, invalid, unmatched and exported lines per feed. The parent feed must be first."""
    raw_line = F.col("raw_line")
    keys_by_feed = {
        feed.name: lines.select(
            F.when(F.isnull(feed.problem(raw_line)), feed.values(raw_line)[0]).alias(
                "key"
            )
        )
        for feed, lines in lines_by_feed.items()
    }
    feed_names = list(keys_by_feed)
    parent_name, *child_names = feed_names
    line_counts = [F.count_if(F.col("feed") == name).alias(name) for name in feed_names]
    counts_by_key = (
        union_with_labels("feed", keys_by_feed).groupBy("key").agg(*line_counts)
    )
    is_valid, totals = F.isnotnull("key"), []
    for name in feed_names:
        line_count = F.col(name)
        match_count = (
            reduce(add, map(F.col, child_names))
            if name == parent_name
            else F.col(parent_name)
        )
        measures = {
            "line_count": line_count,
            "bad_count": F.when(~is_valid, line_count),
            "unmatched_count": F.when(is_valid & (match_count == 0), line_count),
            "exported_count": F.when(
                is_valid,
                line_count if name == parent_name else line_count * match_count,
            ),
        }
        sums = [
            zero_if_null(F.sum(value)).alias(measure)
            for measure, value in measures.items()
        ]
        totals.append(F.struct(F.lit(name).alias("feed"), *sums))
    return counts_by_key.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys of child rows that nesting would drop because they have no parent."""
    reports = {
        child.name: find_orphan_keys(
            child.load(spark, data_dir), parent.load(spark, data_dir), join_key
        )
        for child, parent, join_key in RELATIONS
    }
    return union_with_labels("child_table", reports)


def duplicate_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate parent ids and the number of extra child rows they add to an export."""
    reports = {}
    for parent, *child_feeds in EXPORTS:
        children = union_with_labels(
            "feed", {feed.name: feed.load(spark, data_dir) for feed in child_feeds}
        )
        reports[parent.name] = find_duplicate_keys(
            parent.load(spark, data_dir), children, parent.fields[0]
        )
    return union_with_labels("feed", reports)


def export_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals that reconcile all delivered lines with the counterparty and profile exports."""
    reports = [
        compute_control_totals({feed: feed.lines(spark, data_dir) for feed in feeds})
        for feeds in EXPORTS
    ]
    return reduce(DataFrame.unionByName, reports)
