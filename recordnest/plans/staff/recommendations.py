"""Recommend topics based on the interests of similar colleagues.

Staff interests are modelled as a multinomial mixture, where each cluster has its own topic distribution. The
model is fitted by expectation maximisation (EM) on all interests, weighted equally. Each person is recommended
the top topics of their most likely cluster, excluding those they already have. There are no pairwise
comparisons between persons or between a person's topics, so the cost is linear in the number of interests.
"""

import math
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import INTEREST_LINES
from recordnest.execution import materialize
from recordnest.operators.groups import OrderedGroups
from recordnest.operators.keyed import lookup_join, top_n_per_key
from recordnest.plans.staff.skill_sets import get_distinct_topics

TRAINING_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
# Both hyperparameters were tuned by training on H1 2025 and validating on Q3 2025. Each cluster's topic
# distribution is smoothed towards overall popularity, with a prior weight of PRIOR_INTERESTS interests.
NUM_CLUSTERS = 32
PRIOR_INTERESTS = 750
# Convergence tolerance: training stops once the log-likelihood per interest improves by less than this.
MIN_GAIN = 0.01
# Fixed-point scale. Values are summed as integers so that results do not depend on summation order.
SCALE = 10**6


class MixtureModel(NamedTuple):
    """Each ``topic``'s scaled log-probabilities per cluster (``log_shares``), and the log mixture weights."""

    topics: DataFrame
    log_sizes: list[float]


def _sum_elementwise(array_col: str) -> Column:
    return F.array(
        *[F.sum(F.get(array_col, cluster)) for cluster in range(NUM_CLUSTERS)]
    )


def _initialize_scores(person_topics: DataFrame) -> DataFrame:
    """Assign topics to clusters round-robin by popularity, and score persons by their topic count per cluster."""
    popularity = materialize(
        person_topics.groupBy(F.lit(0).alias("all"), "topic").agg(
            (-F.count("*")).alias("rarity")
        ),
        "holders",
    )
    ranked_topics = OrderedGroups.of(
        popularity, "all", ["rarity", "topic"]
    ).with_offset(popularity, "rank")
    counts = [
        F.count_if(F.col("rank") % NUM_CLUSTERS == cluster)
        for cluster in range(NUM_CLUSTERS)
    ]
    scores = F.transform(
        F.array(*counts), lambda count: F.log(count + 1 / SCALE)
    ).alias("scores")
    return (
        lookup_join(person_topics, ranked_topics, "topic")
        .groupBy("person_id")
        .agg(scores, F.count("*").alias("held_count"))
    )


def compute_cluster_scores(person_topics: DataFrame, model: MixtureModel) -> DataFrame:
    """Return each person's topic count (``held_count``) and joint log-likelihood per cluster (``scores``)."""
    scores = F.zip_with(
        _sum_elementwise("log_shares"),
        F.lit(model.log_sizes),
        lambda log_lik, log_prior: log_lik / SCALE + log_prior,
    )
    by_person = lookup_join(person_topics, model.topics, "topic").groupBy("person_id")
    return by_person.agg(scores.alias("scores"), F.count("*").alias("held_count"))


def _run_em_step(
    person_topics: DataFrame, scores: DataFrame
) -> tuple[MixtureModel, float]:
    """Soft-assign persons to clusters; return the updated model and the input scores' log-likelihood per interest."""
    max_score, total = F.col("best"), F.col("total")
    responsibilities = (
        scores.withColumn("best", F.array_max("scores"))
        .withColumn(
            "odds", F.transform("scores", lambda score: F.exp(score - max_score))
        )
        .withColumn(
            "total", F.aggregate("odds", F.lit(0.0), lambda acc, odds: acc + odds)
        )
        .select(
            "person_id",
            F.transform("odds", lambda odds: (odds / total * SCALE).cast("long")).alias(
                "weights"
            ),
            ((max_score + F.log(total)) / F.col("held_count") * SCALE)
            .cast("long")
            .alias("fit"),
        )
    )
    sum_exprs = [
        _sum_elementwise("weights").alias("weights"),
        F.sum("fit").alias("fit"),
    ]
    topic_stats = (
        lookup_join(person_topics, responsibilities, "person_id")
        .groupBy("topic")
        .agg(*sum_exprs, F.count("*").alias("holders"))
    )
    topic_stats = materialize(topic_stats, "tastes")
    weights, log_lik, num_interests = topic_stats.agg(
        *sum_exprs, F.sum("holders")
    ).first()
    sizes = [weight / SCALE + PRIOR_INTERESTS for weight in weights]

    def compute_log_prob(weight: Column, size: Column) -> Column:
        return (
            F.log(
                (weight / SCALE + PRIOR_INTERESTS * F.col("holders") / num_interests)
                / size
            )
            * SCALE
        ).cast("long")

    log_probs = topic_stats.select(
        "topic",
        F.zip_with("weights", F.lit(sizes), compute_log_prob).alias("log_shares"),
    )
    return (
        MixtureModel(log_probs, [math.log(size / sum(sizes)) for size in sizes]),
        log_lik / SCALE / num_interests,
    )


def fit_mixture_model(person_topics: DataFrame) -> MixtureModel:
    """Fit the mixture model by running EM until convergence. ``person_topics`` must not be empty."""
    model = _run_em_step(person_topics, _initialize_scores(person_topics))[0]
    log_lik = -math.inf
    gain = math.inf
    while gain >= MIN_GAIN:
        model, new_log_lik = _run_em_step(
            person_topics, compute_cluster_scores(person_topics, model)
        )
        log_lik, gain = new_log_lik, new_log_lik - log_lik
    return model


def recommend_topics(interests: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` top-ranked topics for each person, excluding their existing interests."""
    person_topics = materialize(get_distinct_topics(interests), "interests")
    if person_topics.isEmpty():
        return person_topics.select("person_id", F.lit(1).alias("place"), "topic")
    model = fit_mixture_model(person_topics)
    log_probs = model.topics.select(
        "topic", F.posexplode("log_shares").alias("audience", "log_share")
    )
    log_probs = log_probs.withColumn("surprise", -F.col("log_share"))
    rankings = OrderedGroups.of(
        log_probs, "audience", ["surprise", "topic"]
    ).with_offset(log_probs, "rank")
    best_cluster = (
        (F.array_position("scores", F.array_max("scores")) - 1)
        .cast("int")
        .alias("audience")
    )
    # The top held_count + count ranks leave enough candidates even if they include all of a person's interests.
    ranks = F.explode(F.sequence(F.lit(0), F.col("held_count") + count - 1))
    candidates = (
        compute_cluster_scores(person_topics, model)
        .select("person_id", "held_count", best_cluster)
        .select("person_id", "audience", ranks.alias("rank"))
        .join(rankings.select("audience", "rank", "topic"), ["audience", "rank"])
        .join(person_topics, ["person_id", "topic"], "left_anti")
    )
    return top_n_per_key(candidates, "person_id", ["rank"], count).select(
        "person_id", "place", "topic"
    )


def interest_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend topics to every person, training only on interests received before ``cutoff``."""
    lines = INTEREST_LINES.lines(spark, data_dir).filter(F.col("received_at") < cutoff)
    return recommend_topics(INTEREST_LINES.records(lines), count)
