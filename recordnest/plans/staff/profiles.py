"""Build person profiles with two independent nested lists: knowledge and interests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import STAFF_FEEDS
from recordnest.functions.rendering import (
    BRACKETS,
    PARENTHESES,
    RecordStyle,
    render_record,
    render_tuple,
)
from recordnest.operators.nest import Children, nest_join
from recordnest.plans.intake import get_archive_paths, intake, text_files
from recordnest.sinks.files import write_lines, write_table
from recordnest.storage import create_scratch_folder

KNOWLEDGE_FIELDS = {"person_id": "personId", "topic": "name", "skill_level": "level"}


def interest_items(interests: DataFrame) -> Children:
    """Define a person's nested interests as a sorted list with one topic string per input line."""
    return Children(interests, "person_id", ["topic"]).only("topic")


def _nest_profiles(
    persons: DataFrame,
    knowledge: Children,
    interests: Children,
    unique_ids: bool = False,
) -> DataFrame:
    parents = persons.select(F.col("person_id").alias("id"), "forename", "surname")
    return nest_join(
        parents,
        "id",
        {"knowledge": knowledge, "interests": interests},
        unique_parents=unique_ids,
    )


def typed_profiles(
    persons: DataFrame,
    knowledge: DataFrame,
    interests: DataFrame,
    unique_ids: bool = False,
) -> DataFrame:
    """Nest ``knowledge`` (structs of name and level) and ``interests`` (strings) under each person row."""
    items = Children(
        knowledge.withColumnsRenamed(KNOWLEDGE_FIELDS), "personId", ["name", "level"]
    )
    return _nest_profiles(persons, items, interest_items(interests), unique_ids)


def render_profiles(
    persons: DataFrame,
    knowledge: DataFrame,
    interests: DataFrame,
    style: RecordStyle,
    label_prefix: str = "",
) -> DataFrame:
    """Return each person row's ``id`` and its full profile rendered as one ``line`` of text.

    ``label_prefix`` is prepended to the ``Person`` and ``KnowledgeItem`` labels, for consumers that expect
    qualified names.
    """
    items = Children(
        knowledge.withColumnsRenamed(KNOWLEDGE_FIELDS),
        "personId",
        list(KNOWLEDGE_FIELDS.values()),
    )
    rendered_items = items.rendered(
        render_record, f"{label_prefix}KnowledgeItem", style
    )
    nested = _nest_profiles(
        persons, rendered_items.listed(), interest_items(interests).listed()
    )
    line = render_record(
        F.struct(*nested.columns), nested.schema, f"{label_prefix}Person", style
    )
    return nested.select("id", line.alias("line"))


def export_profiles(
    spark: SparkSession,
    persons: str,
    knowledge: str,
    interests: str,
    output: str,
    strict: bool = False,
    files: int | None = None,
    label_prefix: str = "",
) -> DataFrame:
    """Write one ``Person(id=1, ...)`` line per person row to ``output/profiles`` and return the ids and lines.

    Invalid lines go to ``output/quarantine``; with ``strict`` the first one fails the job instead.
    ``files`` sets the number of text files, and ``label_prefix`` qualifies the labels. A rerun overwrites the export.
    """
    with intake(
        spark, dict(zip(STAFF_FEEDS, [persons, knowledge, interests])), output, strict
    ) as input_dfs:
        profiles = render_profiles(*input_dfs, PARENTHESES, label_prefix)
        stored = write_lines(profiles, "line", f"{output}/profiles", files)
    return stored.select(
        F.regexp_extract("line", "id=(-?[0-9]+)", 1).cast("int").alias("id"), "line"
    )


def list_profiles(
    spark: SparkSession,
    persons: str,
    knowledge: str,
    interests: str,
    output: str,
    strict: bool = False,
    label_prefix: str = "",
) -> DataFrame:
    """Return one key-value pair ``(1,Person[id=1,...])`` per person row. ``label_prefix`` qualifies the labels.

    Only invalid lines are written, to ``output/quarantine``; with ``strict`` the first one fails the job.
    """
    with intake(
        spark, dict(zip(STAFF_FEEDS, [persons, knowledge, interests])), output, strict
    ) as input_dfs:
        profiles = render_profiles(*input_dfs, BRACKETS, label_prefix)
    return profiles.withColumn("line", render_tuple(F.col("id"), F.col("line")))


def store_profiles(
    spark: SparkSession,
    persons: str,
    knowledge: str,
    interests: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Write the profiles to the nested table ``output/profiles`` and return it.

    Invalid lines go to ``output/quarantine``; with ``strict`` the first one fails the job instead.
    """
    with intake(
        spark, dict(zip(STAFF_FEEDS, [persons, knowledge, interests])), output, strict
    ) as input_dfs:
        return write_table(typed_profiles(*input_dfs), f"{output}/profiles")


def person_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every input person, with their knowledge and interests, as a text record."""
    return export_profiles(
        spark,
        *text_files(spark, data_dir, *STAFF_FEEDS),
        create_scratch_folder(spark, "profiles"),
    )


def person_profile_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every input person, with their knowledge and interests, as a key-value pair in bracket style."""
    return list_profiles(
        spark,
        *text_files(spark, data_dir, *STAFF_FEEDS),
        create_scratch_folder(spark, "profiles"),
    )


def person_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the profiles as a typed table with two independent lists, ready for querying."""
    return store_profiles(
        spark,
        *get_archive_paths(data_dir, *STAFF_FEEDS),
        create_scratch_folder(spark, "profiles"),
    )
