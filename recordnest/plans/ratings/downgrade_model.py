"""Model the probability that a rating is downgraded at its next review.

The model is a small lookup table of downgrade rates with hierarchical smoothing. It starts from the overall
rate and conditions on one feature at a time, shrinking cells with few examples towards their parent's rate.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import RATINGS
from recordnest.execution import materialize
from recordnest.functions.values import zero_if_null
from recordnest.plans.ratings.history import (
    GRADES,
    RATING_KEY,
    effective_ratings,
    start_date_window,
)

TRAINING_CUTOFF = date(2023, 1, 1)
# Cardinality of each feature, ordered from most to least predictive.
FEATURES = {
    "grade": len(GRADES),
    "last_move": 4,
    "reviewed_early": 2,
    "earlier_move": 4,
}
EARLY_REVIEW_DAYS = 30
# Smoothing strength: the parent rate is weighted as this many examples.
PRIOR_EXAMPLES = 30


def _encode_feature_cell() -> Column:
    """Encode a rating's features as a single cell index. Features use only the current and earlier ratings."""
    window = start_date_window()
    notch = F.col("notch")
    notch_lag1 = F.lag(notch).over(window)
    notch_lag2 = F.lag(notch, 2).over(window)

    def encode_direction(before: Column, after: Column) -> Column:
        return (
            F.when(after < before, 1)
            .when(after == before, 2)
            .when(after > before, 3)
            .otherwise(0)
        )

    days_since_review = F.datediff("valid_from", F.lag("valid_from").over(window))
    feature_values = {
        "grade": notch - 1,
        "last_move": encode_direction(notch_lag1, notch),
        "reviewed_early": zero_if_null(
            (days_since_review < EARLY_REVIEW_DAYS).cast("int")
        ),
        "earlier_move": encode_direction(notch_lag2, notch_lag1),
    }
    cell = F.lit(0)
    for feature, cardinality in FEATURES.items():
        cell = cell * cardinality + feature_values[feature]
    return cell


def build_review_examples(ratings: DataFrame) -> DataFrame:
    """Return the feature ``cell`` and ``downgraded`` label for each effective rating that has a next review."""
    examples = effective_ratings(ratings).select(
        *RATING_KEY,
        "grade",
        _encode_feature_cell().alias("cell"),
        F.lead("valid_from").over(start_date_window()).alias("reviewed_on"),
        (F.lead("notch").over(start_date_window()) > F.col("notch")).alias(
            "downgraded"
        ),
    )
    return examples.filter(F.isnotnull("downgraded"))


def fit_downgrade_rates(train_df: DataFrame) -> np.ndarray:
    """Return the smoothed downgrade rate of every cell. Only two counts per cell are collected to the driver."""
    counts = np.zeros((2, math.prod(FEATURES.values())))
    for cell, downgraded, count in (
        train_df.groupBy("cell", "downgraded").count().collect()
    ):
        counts[int(downgraded), cell] = count
    negatives, positives = counts.reshape(2, *FEATURES.values())
    rates = (positives.sum() + 1) / (counts.sum() + 2)
    for depth in range(1, len(FEATURES) + 1):
        sum_axes = tuple(range(depth, len(FEATURES)))
        totals = (negatives + positives).sum(sum_axes, keepdims=True)
        rates = (positives.sum(sum_axes, keepdims=True) + PRIOR_EXAMPLES * rates) / (
            totals + PRIOR_EXAMPLES
        )
    return rates.ravel()


def backtest_downgrade_model(ratings: DataFrame, cutoff: date) -> DataFrame:
    """Train on the reviews before ``cutoff`` and score the ratings that start on or after it."""
    examples = materialize(build_review_examples(ratings), "examples")
    rates = fit_downgrade_rates(examples.filter(F.col("reviewed_on") < cutoff))
    probability = F.get(F.lit(rates), "cell").alias("probability")
    return examples.filter(F.col("valid_from") >= cutoff).select(
        *RATING_KEY, "grade", "downgraded", probability
    )


def rating_downgrade_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return each recent rating's predicted downgrade probability and the actual outcome of its next review."""
    return backtest_downgrade_model(RATINGS.load(spark, data_dir), cutoff)
