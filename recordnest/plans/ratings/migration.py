"""Rating migration matrices and the cumulative default probabilities derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.catalog import RATINGS
from recordnest.plans.ratings.history import (
    GRADES,
    effective_ratings,
    grade_at,
    start_date_window,
)

DEFAULT_NOTCH = len(GRADES)


def build_migration_matrix(ratings: DataFrame) -> DataFrame:
    """Count transitions from ``notch`` to ``next_notch`` per agency, with their probability as ``share``."""
    notch_window = Window.partitionBy("rating_type", "notch")
    return (
        effective_ratings(ratings)
        .withColumn("next_notch", F.lead("notch").over(start_date_window()))
        .filter(F.isnotnull("next_notch"))
        .groupBy("rating_type", "notch", "next_notch")
        .agg(F.count("*").alias("transition_count"))
        .withColumn(
            "share",
            F.col("transition_count") / F.sum("transition_count").over(notch_window),
        )
    )


def compute_default_probabilities(matrix: DataFrame, num_reviews: int) -> DataFrame:
    """Compute the default probability per agency and grade after 1 to ``num_reviews`` Markov chain steps.

    Default is an absorbing state. An agency's matrix has at most 100 cells, so it is iterated within one row.
    """
    notches = F.sequence(F.lit(1), F.lit(DEFAULT_NOTCH))

    def default_indicator(notch: Column) -> Column:
        return (notch == DEFAULT_NOTCH).cast("double")

    def append_next_step(curves: Column, _: Column) -> Column:
        previous_probs = F.element_at(curves, -1)

        def compute_probability(notch: Column) -> Column:
            transitions = F.filter(
                "moves", lambda transition: transition["notch"] == notch
            )
            return F.aggregate(
                transitions,
                default_indicator(notch),
                lambda acc, x: acc
                + x["share"] * F.element_at(previous_probs, x["next_notch"]),
            )

        return F.array_append(curves, F.transform(notches, compute_probability))

    initial_curves = F.array(F.transform(notches, default_indicator)).cast(
        "array<array<double>>"
    )
    return (
        matrix.filter(F.col("notch") != DEFAULT_NOTCH)
        .groupBy("rating_type")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("notch", "next_notch", "share"))
            ).alias("moves")
        )
        .withColumn(
            "curves",
            F.aggregate(
                F.array_repeat(F.lit(0), num_reviews), initial_curves, append_next_step
            ),
        )
        .select(
            "rating_type", "moves", F.posexplode("curves").alias("reviews", "chances")
        )
        .filter(F.col("reviews") > 0)
        .withColumn("notch", F.explode(F.array_distinct("moves.notch")))
        .select(
            "rating_type",
            grade_at(F.col("notch")).alias("grade"),
            "reviews",
            F.least(F.element_at("chances", F.col("notch")), F.lit(1.0)).alias(
                "probability"
            ),
        )
    )


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each agency's migration matrix of grade-to-grade transition counts and probabilities."""
    return build_migration_matrix(RATINGS.load(spark, data_dir)).select(
        "rating_type",
        grade_at(F.col("notch")).alias("from_grade"),
        grade_at(F.col("next_notch")).alias("to_grade"),
        "transition_count",
        "share",
    )


def default_horizon(
    spark: SparkSession, data_dir: str, num_reviews: int = 20
) -> DataFrame:
    """Project cumulative default probabilities per agency and grade from the observed migrations."""
    return compute_default_probabilities(
        build_migration_matrix(RATINGS.load(spark, data_dir)), num_reviews
    )
