"""Partial and alternative views of staff profiles, for callers that do not need a full export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import (
    INTEREST_LINES,
    KNOWLEDGE_LINES,
    PERSON_LINES,
    STAFF_FEEDS,
)
from recordnest.functions.rendering import (
    BRACKETS,
    render_list,
    render_optional,
    render_tuple,
)
from recordnest.functions.xml_writing import has_forbidden_character, xml_fragment
from recordnest.operators.nest import Children, group_lists, nest_join
from recordnest.plans.staff.profiles import (
    interest_items,
    render_profiles,
    typed_profiles,
)

LIST_TYPES = {
    "knowledge": "array<struct<name: string, level: string>>",
    "interests": "array<string>",
}
ITEM_TAGS = {"knowledge": "skill", "interests": "interest"}


def _load_staff_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [feed.load(spark, data_dir) for feed in STAFF_FEEDS]


def blank_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles with empty arrays, for use when only the person files have arrived."""
    persons = PERSON_LINES.load(spark, data_dir).withColumnRenamed("person_id", "id")
    return persons.withColumns(
        {name: F.array().cast(list_type) for name, list_type in LIST_TYPES.items()}
    )


def knowledge_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group full knowledge records by person id, including ids with no matching person."""
    records = Children(
        KNOWLEDGE_LINES.load(spark, data_dir), "person_id", KNOWLEDGE_LINES.fields
    )
    return group_lists(records, "knowledge")


def interests_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group interests by person id, including ids with no matching person."""
    return group_lists(
        interest_items(INTEREST_LINES.load(spark, data_dir)), "interests"
    )


def persons_with_interests(
    spark: SparkSession, data_dir: str, keep_absent: bool = False
) -> DataFrame:
    """Join persons to their interests. Unmatched persons get an empty array, or null with ``keep_absent``."""
    children = {"interests": interest_items(INTEREST_LINES.load(spark, data_dir))}
    return nest_join(
        PERSON_LINES.load(spark, data_dir),
        "person_id",
        children,
        keep_absent=keep_absent,
    )


def persons_with_optional_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join persons to their interests, using null for persons who have none."""
    return persons_with_interests(spark, data_dir, keep_absent=True)


def interest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each person's interests as a string, e.g. ``[Chess, Go]``, for tools without array support."""
    return persons_with_interests(spark, data_dir).withColumn(
        "interests", render_list("interests")
    )


def interest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each person's id and interests as a pair, e.g. ``(1,Optional[[Go]])`` or ``(2,Optional.empty)``."""
    line = render_tuple(F.col("person_id"), render_optional(render_list("interests")))
    return persons_with_optional_interests(spark, data_dir).select(
        "person_id", line.alias("line")
    )


def keyed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed profiles as ``key`` and ``value`` columns for key-value stores."""
    return typed_profiles(*_load_staff_feeds(spark, data_dir)).select(
        F.col("id").alias("key"), F.struct("*").alias("value")
    )


def unkeyed_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render profiles in bracket style, without their keys, for a text sink."""
    return render_profiles(*_load_staff_feeds(spark, data_dir), BRACKETS).select("line")


def profile_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each profile as one line of XML, with a wrapper element around each array.

    ``well_formed`` is false if any value contains a character that is illegal in XML 1.0.
    """
    profiles = typed_profiles(*_load_staff_feeds(spark, data_dir))
    xml = xml_fragment(
        F.struct(*profiles.columns), profiles.schema, "person", ITEM_TAGS
    )
    return profiles.select("id", xml.alias("xml")).withColumn(
        "well_formed", ~has_forbidden_character(F.col("xml"))
    )
