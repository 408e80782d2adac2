"""Tests for the interval, connected components and similarity operators against brute-force results."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import pytest

from recordnest.equivalent_sql import load_named_sql
from recordnest.operators import similarity
from recordnest.operators.components import connected_components
from recordnest.operators.intervals import find_best_covering_period
from recordnest.plans.counterparties.identity import (
    similar_counterparty_names,
    trigrams,
)
from recordnest.plans.staff.skill_sets import similar_person_profiles
from tests.support import assert_same_rows, evaluate, collect_rows, sql_rows


def brute_force_similar_pairs(token_sets, threshold=0.8):
    pairs = (
        (a, b, len(token_sets[a] & token_sets[b]))
        for a, b in combinations(sorted(token_sets), 2)
    )
    scored = (
        (a, b, overlap, overlap / (len(token_sets[a]) + len(token_sets[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return {pair for pair in scored if pair[3] >= threshold}


def assert_precision_and_recall(actual, expected):
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_finds_best_covering_period_for_each_day(spark):
    rng = random.Random(2)
    calendar = [date(2024, 1, 1) + timedelta(days) for days in range(200)] + [
        date.min,
        date(1970, 1, 1),
        date.max,
    ]
    starts = [rng.choice(calendar[:200]) for _ in range(150)]
    intervals = [
        (start, start + timedelta(rng.choice([-1, 0, 0, 1, 2, 7, 33])))
        for start in starts
    ]
    periods = [
        (rng.choice("abd"), *interval, rng.randrange(1000)) for interval in intervals
    ]
    periods += [
        ("a", date.min, date.max, 5000),
        ("b", date(2024, 6, 1), date.max, 300),
        (None, date.min, date.max, 0),
    ]
    days = [
        (key, day) for key in ("a", "a", "b", "c", None) for day in [*calendar, None]
    ]
    days += [("d", day) for day in calendar[::15]]
    expected = set()
    for key, day in days:
        if (
            key
            and day
            and (
                ranks := [
                    rank
                    for k, first, last, rank in periods
                    if k == key and first <= day <= last
                ]
            )
        ):
            expected.add((key, day, (min(ranks),)))
    result_df = find_best_covering_period(
        spark.createDataFrame(days, "key string, day date"),
        spark.createDataFrame(periods, "key string, first date, last date, rank int"),
        key="key",
        day="day",
        bounds=("first", "last"),
        fields=["rank"],
    )
    assert_same_rows(result_df, expected)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    groups = [range(400), range(1000, 1300), range(2000, 2003), range(3000, 3002)]
    edges = [
        *pairwise(groups[0]),
        *[(1150, leaf) for leaf in groups[1]],
        *combinations(groups[2], 2),
    ]
    edges += [(3000, 3001), (3001, 3000), (4000, 4000), (5000, None)]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, groups))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("crowded", [False, True])
def test_similar_pairs_with_duplicates_and_oversized_buckets(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(similarity, "CROWDED_BUCKET", 3)
        monkeypatch.setattr(similarity, "TILE_ROWS", 4)
    rng = random.Random(3)
    token_sets = {
        item: {*range(rng.randrange(9, 14)), *rng.sample(range(20, 50), 2)}
        for item in range(150)
    }
    token_sets |= {item: {1, 2, 3, 4} for item in range(200, 215)} | {
        300: {1, 2, 3, 4, 5},
        301: set(),
        302: set(),
    }
    rows = [(item, [*tokens, *tokens]) for item, tokens in token_sets.items()] + [
        (303, None)
    ]
    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(rows, "item int, tokens array<int>"),
        "item",
        "tokens",
        0.8,
    )
    assert_precision_and_recall(
        collect_rows(pairs_df), brute_force_similar_pairs(token_sets)
    )


def test_trigrams_use_unicode_code_points(spark):
    actual = evaluate(spark, trigrams, "a𝔘b c", "abc", "ab")
    assert list(map(set, actual)) == [{"a𝔘b", "𝔘b ", "b c"}, {"abc"}, set()]


def test_similar_counterparty_names(spark, any_data):
    def normalise(name):
        return b" ".join(name.encode().lower().split()).decode()

    names = {
        normalise(name)
        for _, name, _ in sql_rows(any_data, "FROM counterparties")
        if name
    }
    trigram_sets = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
    }
    expected = {
        (a, b, score) for a, b, _, score in brute_force_similar_pairs(trigram_sets)
    }
    assert_precision_and_recall(
        collect_rows(similar_counterparty_names(spark, any_data)), expected
    )


def test_similar_person_profiles(spark, any_data):
    sql = f"SELECT person_id, list(DISTINCT topic) FROM ({load_named_sql('load_knowledge')}) WHERE topic <> '' GROUP BY ALL"
    skill_sets = {
        person_id: set(skills)
        for person_id, skills in sql_rows(any_data, sql)
        if len(skills) >= 5
    }
    expected = brute_force_similar_pairs(skill_sets)
    assert expected
    assert_precision_and_recall(
        collect_rows(similar_person_profiles(spark, any_data)), expected
    )
