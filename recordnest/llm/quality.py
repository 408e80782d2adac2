"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

A classifier scores each text. The rate of good documents is then estimated at the corpus, host and path
levels. Host rates are shrunk towards the corpus rate and path rates towards their host rate, with stronger
shrinkage for smaller sites and lower between-site variance. The path's leave-one-out posterior replaces the
classifier's base rate as the document's prior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.llm.batches import materialize_in_small_batches
from recordnest.llm.classifier import QualityClassifier, extract_text_features
from recordnest.llm.spread import salted_left_join
from recordnest.llm.verdicts import DOCUMENT_KEY, drop_rejected, document_key_columns

# Prior strength is a pseudo-count of documents, from 1 up to this cap when there is no between-site variance.
MAX_PRIOR_STRENGTH = 1e6
# Clamp the prior so that site statistics alone cannot force a score to 0 or 1.
PRIOR_RANGE = (0.01, 0.99)


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host and first path directory. Both are null for an invalid URL."""
    first_directory = F.regexp_extract(
        F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1
    )
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), first_directory


def _fit_classifier(
    features: DataFrame, labels: DataFrame, max_examples: int
) -> QualityClassifier:
    targets = (
        labels.select("doc_id", (F.col("quality") > 0).cast("double").alias("is_good"))
        .dropna()
        .distinct()
    )
    examples = materialize(
        features.filter(F.isnotnull("measures")).join(targets, "doc_id"), "examples"
    )
    # Prefilter by hash so that only about twice the sample size is sorted, regardless of input size.
    hash_bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(max(examples.count(), 1)))
    ranked = examples.filter(hash_bucket < 2 * max_examples).orderBy(
        hash_bucket, *DOCUMENT_KEY, "is_good"
    )
    sample = ranked.limit(max_examples).select("measures", "is_good").toArrow()
    return QualityClassifier.fit(
        sample["measures"].combine_chunks(), sample["is_good"].to_numpy()
    )


def _estimate_prior_strength(
    sites: DataFrame, level: str, parent_rate: Column
) -> float:
    """Estimate the strength of the parent-rate prior, as a pseudo-count, by the method of moments.

    Under a beta prior of strength s, the variance of a site's rate around its parent's is the binomial variance
    times 1 + (n - 1) / (s + 1). Sites with multiple documents are weighted equally, so a large one cannot dominate.
    """
    size = F.col(f"{level}_size")
    variance = parent_rate * (1 - parent_rate)
    excess_variance = (
        F.col(f"{level}_good") / size - parent_rate
    ) ** 2 - variance / size
    correlation = F.try_divide(
        F.sum(excess_variance), F.sum(variance * (size - 1) / size)
    )
    estimated_correlation = sites.filter(size > 1).agg(correlation).first()[0] or 0.0
    return max(1 / max(estimated_correlation, 1 / MAX_PRIOR_STRENGTH) - 1, 1.0)


def _posterior_rate(
    level: str, parent_rate: Column, strength: float, without: Column | None = None
) -> Column:
    """Return a site's posterior rate of good documents, optionally excluding one with probability ``without``."""
    good_count = F.col(f"{level}_good")
    size = F.col(f"{level}_size")
    if without is not None:
        good_count, size = good_count - without, size - 1
    return F.try_divide(good_count + strength * parent_rate, size + strength)


def with_site_rates(scored: DataFrame) -> DataFrame:
    """Add ``host_rate`` and ``path_rate``, the leave-one-out posterior rates for each document's site.

    ``scored`` is a materialized DataFrame with ``doc_id``, the keys ``host`` and ``path`` (unique across hosts), and
    ``chance``, the probability that the text is good. Rows with a null ``chance`` are not counted and get null rates.
    """
    paths = scored.groupBy("host", "path").agg(
        F.sum("chance").alias("path_good"), F.count("chance").alias("path_size")
    )
    paths = materialize(paths, "paths")
    hosts = paths.groupBy("host").agg(
        F.sum("path_good").alias("host_good"), F.sum("path_size").alias("host_size")
    )
    corpus_rate = F.lit(
        paths.agg(F.try_divide(F.sum("path_good"), F.sum("path_size"))).first()[0]
    ).cast("double")
    host_strength = _estimate_prior_strength(hosts, "host", corpus_rate)
    sites = materialize(
        salted_left_join(paths, hosts, "host", spread_by="path").drop("host"), "sites"
    )
    path_strength = _estimate_prior_strength(
        sites, "path", _posterior_rate("host", corpus_rate, host_strength)
    )
    return (
        salted_left_join(scored, sites, "path", spread_by="doc_id")
        .withColumn(
            "host_rate",
            _posterior_rate(
                "host", corpus_rate, host_strength, without=F.col("chance")
            ),
        )
        .withColumn(
            "path_rate",
            _posterior_rate(
                "path", F.col("host_rate"), path_strength, without=F.col("chance")
            ),
        )
        .select(*scored.columns, "host_rate", "path_rate")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``text_score``, ``host_rate``, ``path_rate``, ``score`` and ``kept`` per row.

    ``text_score`` is the probability that a document is good given only its text; ``score`` adds the site prior.
    Documents scoring at least ``threshold`` are kept. The classifier is fitted on at most ``max_examples`` documents,
    sampled by hash from those with a ``quality`` of 0 or 1 in ``labels``. Site statistics cover all documents.

    Null or blank texts score 0, have null rates and are excluded from site statistics. A null host or path is
    treated as a regular site, and null labels are ignored. Without labels, all non-blank texts score 0.5.
    Duplicate rows and rows with null ids are preserved, and empty input returns no rows.
    """
    site_keys = [
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.xxhash64(host), path).alias("path"),
    ]
    features = docs.select(
        *document_key_columns(),
        *site_keys,
        extract_text_features("text").alias("measures"),
    )
    features = materialize_in_small_batches(features, "measures")
    classifier = _fit_classifier(features, labels, max_examples)
    scored = features.withColumn("log_odds", classifier.log_odds("measures")).drop(
        "measures"
    )
    scored = materialize(scored, "evidence").withColumn(
        "chance", _sigmoid(F.col("log_odds"))
    )

    prior = F.least(
        F.greatest("path_rate", F.lit(PRIOR_RANGE[0])), F.lit(PRIOR_RANGE[1])
    )
    log_likelihood_ratio = F.col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    score = F.coalesce(
        _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))), F.lit(0.0)
    )
    return with_site_rates(scored).select(
        "doc_id",
        "text_hash",
        F.coalesce("chance", F.lit(0.0)).alias("text_score"),
        "host_rate",
        "path_rate",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks as kept, with all their columns.

    Rows with the same id and text are all retained if any of them passes; deduplication is a separate step.
    """
    return drop_rejected(docs, score_quality(docs, labels, host, path, threshold))
