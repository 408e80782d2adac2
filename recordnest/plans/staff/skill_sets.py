"""Frequent itemset mining and similarity search over persons' skill sets."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import KNOWLEDGE_LINES
from recordnest.execution import materialize
from recordnest.operators.itemsets import frequent_itemsets
from recordnest.operators.similarity import find_similar_pairs

# Minimum support for a frequent set: at least MIN_HOLDERS persons and at least 1 / ONE_IN of those with skills.
MIN_HOLDERS, ONE_IN = 3, 500


def get_distinct_topics(df: DataFrame) -> DataFrame:
    """Return each person's distinct non-empty topics, from knowledge at any level or from interests."""
    return df.filter(F.col("topic") != "").select("person_id", "topic").distinct()


def find_frequent_skill_sets(knowledge: DataFrame, max_size: int) -> DataFrame:
    """Find the frequent sets of two to ``max_size`` skills, with the number of persons who have each."""
    person_skills = materialize(get_distinct_topics(knowledge), "skills")
    min_support = max(
        MIN_HOLDERS,
        math.ceil(person_skills.select("person_id").distinct().count() / ONE_IN),
    )
    return frequent_itemsets(
        person_skills, "person_id", "topic", min_support, max_size
    ).select(
        F.array_join("members", ",").alias("skills"),
        F.size("members").alias("set_size"),
        F.col("count").alias("person_count"),
    )


def find_similar_person_pairs(
    knowledge: DataFrame, threshold: float, min_skills: int
) -> DataFrame:
    """Find pairs of persons with at least ``min_skills`` skills each and Jaccard similarity >= ``threshold``."""
    skill_sets = (
        knowledge.filter(F.col("topic") != "")
        .groupBy("person_id")
        .agg(F.collect_set("topic").alias("skills"))
    )
    pairs = find_similar_pairs(
        skill_sets.filter(F.size("skills") >= min_skills),
        "person_id",
        "skills",
        threshold,
    )
    return pairs.withColumnsRenamed({"item_a": "person_a", "item_b": "person_b"})


def frequent_skill_sets(
    spark: SparkSession, data_dir: str, max_size: int = 4
) -> DataFrame:
    """Find combinations of skills that frequently occur together."""
    return find_frequent_skill_sets(KNOWLEDGE_LINES.load(spark, data_dir), max_size)


def similar_person_profiles(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_skills: int = 5
) -> DataFrame:
    """Find pairs of persons with nearly identical skills, who could substitute for each other."""
    return find_similar_person_pairs(
        KNOWLEDGE_LINES.load(spark, data_dir), threshold, min_skills
    )
