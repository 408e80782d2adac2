"""Predict counterparty types from names, for rows whose stored type is missing or not in the code list.

The model is naive Bayes over every word of every name. It is stored as a DataFrame and names are scored with a
join, so neither the vocabulary size nor the number of names is limited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import CODE_LISTS, COUNTERPARTIES
from recordnest.execution import materialize
from recordnest.operators.groups import OrderedGroups
from recordnest.operators.keyed import lookup_join
from recordnest.sources.code_lists import check_codes, extract_codes

# Pseudo-count that smooths each word towards the class priors, so rare words such as proper names carry little weight.
PRIOR_STRENGTH = 10
HOLDOUT_ID_SUFFIXES = ("0", "5")


def _tokenize_name() -> Column:
    """Explode ``name`` into its distinct lowercase words, plus an empty token that carries the class prior."""
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}]+"), 0)
    return F.explode(F.array_union(words, F.array(F.lit("")))).alias("word")


def fit_type_model(train_df: DataFrame) -> DataFrame:
    """Compute the log-odds ``evidence`` for each observed pair of ``word`` and ``counterparty_type``.

    A word has the same weight for all types it never occurs with, so those pairs need no rows.
    """
    counts = (
        train_df.select(_tokenize_name(), "counterparty_type")
        .groupBy("word", "counterparty_type")
        .count()
    )
    priors = train_df.groupBy("counterparty_type").agg(
        (F.count("*") / train_df.count()).alias("share")
    )
    lift = F.log1p(F.col("count") / (PRIOR_STRENGTH * F.col("share")))
    # Decimal sums are order-independent, so tie-breaking is deterministic across runs.
    evidence = (
        F.when(F.col("word") == "", F.log("share"))
        .otherwise(lift)
        .cast("decimal(8,5)")
        .alias("evidence")
    )
    return lookup_join(counts, priors, "counterparty_type").select(
        "word", "counterparty_type", evidence
    )


def predict_types_by_name(names: DataFrame, model: DataFrame) -> DataFrame:
    """Return the highest-scoring ``predicted_type`` for each distinct ``name``."""
    words = materialize(
        names.select("name").distinct().select("name", _tokenize_name()), "words"
    )
    word_scores = OrderedGroups.of(words, "word").salted_join(words, model)
    type_scores = word_scores.groupBy("name", "counterparty_type").agg(
        F.sum("evidence").alias("evidence")
    )
    best_type = F.max(F.struct("evidence", "counterparty_type"))["counterparty_type"]
    return type_scores.groupBy("name").agg(best_type.alias("predicted_type"))


def predict_counterparty_types(
    counterparties: DataFrame, codes: DataFrame
) -> DataFrame:
    """Predict a type from the code list for every distinct row, using only its name.

    ``split`` marks training rows (``train``), rows held out for evaluation (``test``) and rows that need a
    prediction (``unlabelled``). If there are no training rows, no type is predicted.
    """
    split = (
        F.when(~F.col("is_known"), "unlabelled")
        .when(F.substring("counterparty_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    checked = check_codes(
        counterparties.distinct(), "counterparty_type", codes, "counterparty_type"
    )
    dataset = checked.withColumns(
        {"split": split, "name": F.coalesce("counterparty_name", F.lit(""))}
    )
    dataset = materialize(dataset, "names")
    model = fit_type_model(dataset.filter(F.col("split") == "train"))
    predictions = OrderedGroups.of(dataset, "name").salted_join(
        dataset, predict_types_by_name(dataset, model)
    )
    return predictions.select(*counterparties.columns, "split", "predicted_type")


def counterparty_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type from the code list for every distinct register row."""
    return predict_counterparty_types(
        COUNTERPARTIES.load(spark, data_dir),
        extract_codes(CODE_LISTS.load(spark, data_dir)),
    )
