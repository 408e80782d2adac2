"""Skill directory, skill search and mentor matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import KNOWLEDGE_LINES, PERSON_LINES, STAFF_FEEDS
from recordnest.execution import materialize
from recordnest.operators.groups import OrderedGroups
from recordnest.operators.keyed import lookup_join, semi_join
from recordnest.operators.nest import Children, group_lists

REQUIRED_SKILLS = ("Ledgerix", "Quorvel", "Tabulorn")
SUFFICIENT_LEVELS = ("Working", "Advanced", "Master")
MENTOR_LEVEL = "Master"


def build_skill_directory(persons: DataFrame, knowledge: DataFrame) -> DataFrame:
    """List the person ids for each skill and level in ascending order, excluding ids not in ``persons``."""
    ids = Children(
        semi_join(knowledge, persons, "person_id").distinct(),
        key=["topic", "skill_level"],
        fields=["person_id"],
        item=lambda row: row["person_id"].cast("string"),
        sample_from=knowledge,
    )
    return group_lists(
        ids.listed(), "person_ids", count="person_count"
    ).withColumnRenamed("topic", "skill")


def find_persons_with_skills(
    persons: DataFrame, knowledge: DataFrame, skills: Sequence[str], min_matches: int
) -> DataFrame:
    """Find persons with at least ``min_matches`` of ``skills`` at a sufficient level, and list their missing skills."""
    relevant = knowledge.filter(
        F.col("topic").isin(*skills) & F.col("skill_level").isin(*SUFFICIENT_LEVELS)
    )
    missing = F.array_except(F.lit(list(skills)), "covered")
    coverage = (
        relevant.groupBy("person_id")
        .agg(F.collect_set("topic").alias("covered"))
        .filter(F.size("covered") >= min_matches)
        .select(
            "person_id",
            F.size("covered").alias("covered_count"),
            F.when(F.size(missing) > 0, F.array_join(missing, ", ")).alias(
                "missing_skill"
            ),
        )
    )
    return lookup_join(persons, coverage, "person_id", "inner").distinct()


def assign_mentors(
    persons: DataFrame, knowledge: DataFrame, interests: DataFrame
) -> DataFrame:
    """Assign each topic's learners to its mentors round-robin, with both ordered by id.

    A learner is interested in a topic and has no knowledge of it; a mentor knows it at ``MENTOR_LEVEL``.
    """
    roles = (
        semi_join(
            knowledge.unionByName(interests, allowMissingColumns=True),
            persons,
            "person_id",
        )
        .groupBy("topic", "person_id")
        .agg(F.bool_or(F.col("skill_level") == MENTOR_LEVEL).alias("has_mastered"))
        .filter(F.isnull("has_mastered") | F.col("has_mastered"))
        .select("topic", "person_id", F.isnotnull("has_mastered").alias("is_mentor"))
    )
    roles = materialize(roles, "roles")
    role_groups = OrderedGroups.of(roles, ["topic", "is_mentor"], ["person_id"])
    mentors = roles.filter(F.col("is_mentor"))
    learners = roles.filter(~F.col("is_mentor"))
    indexed_mentors = role_groups.with_offset(mentors, "turn").select(
        "topic", "turn", F.col("person_id").alias("mentor_id")
    )
    mentor_counts = mentors.groupBy("topic").agg(F.count("*").alias("mentor_count"))
    return (
        lookup_join(role_groups.with_offset(learners, "number"), mentor_counts, "topic")
        .withColumn("turn", F.col("number") % F.col("mentor_count"))
        .join(indexed_mentors, ["topic", "turn"], "left")
        .fillna(0, ["mentor_count"])
        .select("topic", "person_id", "mentor_count", "mentor_id")
    )


def skill_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from skill and level to person ids."""
    return build_skill_directory(
        PERSON_LINES.load(spark, data_dir), KNOWLEDGE_LINES.load(spark, data_dir)
    )


def profile_search(
    spark: SparkSession,
    data_dir: str,
    skills: Sequence[str] = REQUIRED_SKILLS,
    min_matches: int = 2,
) -> DataFrame:
    """Find persons with at least ``min_matches`` of the required skills, and list their missing skills."""
    return find_persons_with_skills(
        PERSON_LINES.load(spark, data_dir),
        KNOWLEDGE_LINES.load(spark, data_dir),
        skills,
        min_matches,
    )


def mentor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each topic's learners evenly among its mentors."""
    return assign_mentors(*[feed.load(spark, data_dir) for feed in STAFF_FEEDS])
