"""Check approximate queries against exact counts and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTIES, LOANS, RATINGS
from recordnest.equivalent_sql import load_named_sql
from recordnest.plans.counterparties.extract import (
    extract_counterparties,
    sample_parents_with_children,
)
from recordnest.plans.counterparties.type_model import (
    counterparty_type_prediction,
    predict_counterparty_types,
)
from recordnest.plans.quality.list_sizes import (
    FOREIGN_KEYS,
    approx_hot_keys,
    approx_list_size_quantiles,
)
from recordnest.plans.ratings.coverage import (
    approx_rated_counterparties,
    estimate_coverage,
    build_coverage_sketches,
)
from recordnest.plans.ratings.downgrade_model import (
    TRAINING_CUTOFF,
    backtest_downgrade_model,
    rating_downgrade_model,
)
from recordnest.plans.staff.recommendations import interest_recommendations
from recordnest.plans.staff.segments import person_segments
from recordnest.plans.staff.skill_sets import find_frequent_skill_sets
from tests.support import assert_same_rows, collect_rows, sql_rows


def list_sizes(data_dir):
    for table, key in FOREIGN_KEYS.items():
        sql = f"SELECT {key}::VARCHAR, count(*) FROM {table.name} WHERE {key} IS NOT NULL GROUP BY ALL"
        yield table.name, dict(sql_rows(data_dir, sql))


def topic_sets(data_dir, feed, condition="true"):
    sql = f"""SELECT tokens[1]::INTEGER, list(tokens[2]) FROM ({load_named_sql("split_lines")})
              WHERE feed = '{feed}' AND reason IS NULL AND tokens[2] <> '' AND {condition} GROUP BY ALL"""
    return {
        person_id: frozenset(topics) for person_id, topics in sql_rows(data_dir, sql)
    }


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (
        (ranks[list(labels)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_coverage_estimates_are_within_tolerance(spark, any_data):
    exact_counts = sql_rows(
        any_data,
        """WITH rated AS (SELECT DISTINCT rating_type, year(received_at) AS year, counterparty_id FROM ratings
                          WHERE counterparty_id IS NOT NULL)
           SELECT rating_type, y.year, count(*) FILTER (r.year = y.year), count(DISTINCT counterparty_id)
           FROM (SELECT DISTINCT rating_type, year FROM rated) y JOIN rated r USING (rating_type)
           WHERE r.year <= y.year GROUP BY ALL""",
    )
    estimates = sorted(collect_rows(approx_rated_counterparties(spark, any_data)))
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_overlapping_coverage_sketches_merge_without_double_counting(spark, odd_data):
    ratings_df = RATINGS.load(spark, odd_data)
    sketches_df = build_coverage_sketches(
        ratings_df.where(F.col("counterparty_id") <= "a")
    ).union(build_coverage_sketches(ratings_df.where(F.col("counterparty_id") >= "A")))
    assert_same_rows(
        estimate_coverage(sketches_df),
        collect_rows(estimate_coverage(build_coverage_sketches(ratings_df))),
    )


@pytest.mark.parametrize("folder", ["odd_data", "large_data"])
def test_list_size_percentiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sizes = {table: sorted(counts.values()) for table, counts in list_sizes(data_dir)}
    rows = collect_rows(approx_list_size_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(product(sizes, (50, 90, 99)))
    for table, percentile, size, key_count, max_size in rows:
        assert (key_count, max_size) == (len(sizes[table]), sizes[table][-1])
        ranks = [
            rank
            for rank, exact_size in enumerate(sizes[table], 1)
            if exact_size == size
        ]
        assert (
            min(abs(rank - key_count * percentile / 100) for rank in ranks)
            <= key_count / 1000 + 1
        )


@pytest.mark.parametrize("folder", ["odd_data", "sample_data", "large_data"])
def test_hot_keys_include_all_frequent_keys_and_exclude_infrequent_keys(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(approx_hot_keys(spark, data_dir))
    for table, counts in list_sizes(data_dir):
        total = sum(counts.values())
        hot_keys = {key: rest for name, key, *rest in rows if name == table}
        assert {
            key for key, count in counts.items() if count >= total / 200
        } <= hot_keys.keys()
        for key, (estimate, total_rows) in hot_keys.items():
            assert total_rows == total
            assert counts[key] >= total / 400
            assert abs(estimate - counts[key]) <= total / 2000


def test_extract_contains_all_rows_for_sampled_counterparties(spark, odd_data, output):
    counts = collect_rows(extract_counterparties(spark, odd_data, output, fraction=0.6))
    sampled_ids = {key for key, *_ in counts}
    assert sampled_ids < {key for key, *_ in sql_rows(odd_data, "FROM counterparties")}
    for index, table in enumerate([COUNTERPARTIES, RATINGS, LOANS], 1):
        sql = f"SELECT counterparty_id, t FROM {table.name} t"
        expected = [row for row in sql_rows(odd_data, sql) if row[0] in sampled_ids]
        assert_same_rows(
            spark.read.parquet(table.path(output)), [row for _, row in expected]
        )
        assert Counter({row[0]: row[index] for row in counts}) == Counter(
            key for key, _ in expected
        )


def test_sample_is_deterministic_and_about_ten_percent(spark, large_data):
    ((id_count,),) = sql_rows(
        large_data, "SELECT count(DISTINCT counterparty_id) FROM counterparties"
    )
    sample = collect_rows(sample_parents_with_children(spark, large_data))
    assert abs(len(sample) - id_count / 10) <= math.sqrt(id_count)
    assert_same_rows(sample_parents_with_children(spark, large_data), sample)


def test_type_model_beats_majority_class_baseline_on_test_split(spark, sample_data):
    predictions = counterparty_type_prediction(spark, sample_data).toPandas()
    train = predictions[predictions["split"] == "train"]
    test = predictions[predictions["split"] == "test"]
    baseline_accuracy = (
        test.counterparty_type == train.counterparty_type.mode()[0]
    ).mean()
    assert (
        test.counterparty_type == test.predicted_type
    ).mean() > baseline_accuracy + 0.3


def test_type_model_predicts_rare_class_from_distinctive_token(spark):
    is_rare = F.col("id") < 90
    base_name = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    name = F.concat(base_name, F.when(is_rare, " Guild Ltd").otherwise(" Ltd"))
    parties_df = spark.range(100_000).select(
        F.col("id").cast("string"), name, F.when(is_rare, "Rare").otherwise("Usual")
    )
    codes_df = spark.createDataFrame(
        [("counterparty_type", "Rare"), ("counterparty_type", "Usual")],
        ["domain", "code"],
    )
    predictions_df = predict_counterparty_types(
        parties_df.toDF("counterparty_id", "counterparty_name", "counterparty_type"),
        codes_df,
    )
    confusion_df = predictions_df.groupBy("counterparty_type", "predicted_type").count()
    assert_same_rows(confusion_df, [("Rare", "Rare", 90), ("Usual", "Usual", 99_910)])


def test_predicted_types_depend_only_on_name(spark, odd_data):
    rows = collect_rows(counterparty_type_prediction(spark, odd_data))
    assert_same_rows(
        [row[:3] for row in rows],
        sql_rows(odd_data, "SELECT DISTINCT * FROM counterparties"),
    )
    prediction_by_name = {}
    for key, name, party_type, split, predicted_type in rows:
        is_valid_type = party_type in ("Bank", "Farm & Craft", "none")
        assert split == (
            ("test" if key.endswith(("0", "5")) else "train")
            if is_valid_type
            else "unlabelled"
        )
        assert predicted_type in {row[2] for row in rows if row[3] == "train"}
        assert (
            prediction_by_name.setdefault(name or "", predicted_type) == predicted_type
        )


def test_downgrade_model_beats_base_rates_after_training_cutoff(spark, sample_data):
    examples = sql_rows(
        sample_data,
        f"""SELECT counterparty_id, rating_type, valid_from, grade,
                   lead(notch) OVER w > notch, lead(valid_from) OVER w AS next
            FROM ({load_named_sql("effective_ratings")})
            WINDOW w AS (PARTITION BY counterparty_id, rating_type ORDER BY valid_from) QUALIFY next IS NOT NULL""",
    )
    train = pd.DataFrame(
        [row[3:5] for row in examples if row[5] < TRAINING_CUTOFF],
        columns=["grade", "downgraded"],
    )
    predictions = collect_rows(rating_downgrade_model(spark, sample_data))
    assert_same_rows(
        [row[:5] for row in predictions],
        [row[:5] for row in examples if row[2] >= TRAINING_CUTOFF],
    )
    *_, grades, labels, probabilities = map(pd.Series, zip(*predictions))
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < 0.9 * (
        (train.downgraded.mean() - labels) ** 2
    ).mean()
    rates_per_grade = grades.map(train.groupby("grade").downgraded.mean())
    assert roc_auc(labels, probabilities) > roc_auc(labels, rates_per_grade) + 0.05


def test_downgrade_model_does_not_leak_future_data(spark, sample_data):
    ratings_df = RATINGS.load(spark, sample_data)
    horizon = date(2024, 1, 1)
    is_future_s1 = (F.col("valid_from") >= horizon.isoformat()) & (
        F.col("grade") == "S1"
    )
    modified_df = ratings_df.withColumn(
        "grade", F.when(is_future_s1, "DF").otherwise(F.col("grade"))
    )
    before_df, after_df = (
        backtest_downgrade_model(df, TRAINING_CUTOFF)
        .where(F.col("valid_from") < horizon)
        .drop("downgraded")
        for df in (ratings_df, modified_df)
    )
    assert_same_rows(after_df, collect_rows(before_df))


@pytest.mark.parametrize("folder", ["odd_data", "large_data"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train_topics = topic_sets(data_dir, "interest_lines", "received_at < '2025-10-01'")
    topic_counts = Counter(
        topic for topics in train_topics.values() for topic in topics
    )
    recommendations = defaultdict(dict)
    for person_id, rank, topic in collect_rows(
        interest_recommendations(spark, data_dir)
    ):
        recommendations[person_id][topic] = rank
    assert recommendations.keys() <= train_topics.keys()
    for person_id, topics in train_topics.items():
        assert sorted(recommendations[person_id].values()) == list(
            range(1, min(10, len(topic_counts) - len(topics)) + 1)
        )
        assert all(
            topic in topic_counts and topic not in topics
            for topic in recommendations[person_id]
        )
    if folder == "large_data":
        popular = sorted(topic_counts, key=lambda topic: (-topic_counts[topic], topic))
        all_topics = topic_sets(data_dir, "interest_lines")
        test_topics = {
            person_id: all_topics[person_id] - topics
            for person_id, topics in train_topics.items()
        }
        hits = sum(
            not held_out.isdisjoint(recommendations[person_id])
            for person_id, held_out in test_topics.items()
        )
        baseline_hits = sum(
            not held_out.isdisjoint(
                [
                    topic
                    for topic in popular[: len(train_topics[person_id]) + 10]
                    if topic not in train_topics[person_id]
                ][:10]
            )
            for person_id, held_out in test_topics.items()
        )
        assert hits > 1.2 * baseline_hits


def test_segments_explain_skill_variance(spark, any_data):
    def compute_inertia(skill_sets):
        vector_sum = Counter()
        for skill_set in skill_sets:
            vector_sum.update(dict.fromkeys(skill_set, len(skill_set) ** -0.5))
        return len(skill_sets) - sum(value**2 for value in vector_sum.values()) / len(
            skill_sets
        )

    skills = topic_sets(any_data, "knowledge_lines")
    rows = collect_rows(person_segments(spark, any_data))
    assert_same_rows(
        [row[:2] for row in rows],
        [(person_id, len(skill_set)) for person_id, skill_set in skills.items()],
    )
    segments = defaultdict(list)
    segment_by_skill_set = {}
    for person_id, _, segment in rows:
        segments[segment].append(skills[person_id])
        assert segment_by_skill_set.setdefault(skills[person_id], segment) == segment
    assert segments.keys() <= set(range(12))
    assert len(segments) == 12 or len(rows) < 1000
    assert sum(map(compute_inertia, segments.values())) < 0.9 * compute_inertia(
        skills.values()
    )


def test_frequent_skill_sets_are_limited_to_max_size(spark):
    rows = [
        (person_id, f"skill {number}") for person_id in range(3) for number in range(30)
    ]
    skill_sets_df = find_frequent_skill_sets(
        spark.createDataFrame(rows, "person_id int, topic string"), max_size=4
    )
    expected = [(size, 3, math.comb(30, size)) for size in (2, 3, 4)]
    assert_same_rows(
        skill_sets_df.groupBy("set_size", "person_count").count(), expected
    )


@pytest.mark.parametrize(
    "query",
    [
        approx_hot_keys,
        counterparty_type_prediction,
        interest_recommendations,
        person_segments,
        rating_downgrade_model,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_data, query):
    assert collect_rows(query(spark, empty_data)) == []
