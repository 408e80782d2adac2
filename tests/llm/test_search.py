import math
import random

import numpy as np
import pyarrow as pa
import pytest

from recordnest.equivalent_sql import get_equivalent_sql
from recordnest.llm.queries import nearest_embeddings
from recordnest.llm.search import NO_SCORE, BlockIndex, quantize, top_inner_products
from tests.llm.corpus import make_df, records, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows

EMBEDDING_SCHEMA = pa.struct(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def reference_search(rows, k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in rows
    }
    results = []
    for query_id, query in vectors.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vec)), key)
            for key, vec in vectors.items()
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("k", [3, 500])
def test_edge_case_vectors_match_brute_force_across_tiles(spark, k):
    rng = random.Random(1)
    valid = [
        (vec_id, [rng.randint(-300, 300) / 256 for _ in range(4)])
        for vec_id in range(60)
    ]
    valid += [(100 + i, [1.0, 1.0, -1.0, 0.5]) for i in range(30)]
    valid += [
        (-1, []),
        (-2, [0.0] * 4),
        (-3, [2.0]),
        (-4, [0.25] * 9),
        (-5, [300.0] * 4),
        (-6, [2.0**24 - 1] * 4),
    ]
    valid += [(-7, [2.0**24 - 1, 1 / 64]), valid[0]]
    invalid = [
        (200, None),
        (201, [1.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
        (204, [1e30]),
        (None, [1.0]),
    ]
    vectors = quantize(
        with_clashing_columns(make_df(spark, valid + invalid, EMBEDDING_SCHEMA)), 64
    )
    actual = top_inner_products(
        vectors,
        vectors,
        k,
        exclude_own=True,
        block_rows=4,
        segment_rows=20,
        batch_rows=30,
    )
    assert_same_rows(actual, reference_search(valid, k))


def test_search_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(1)
    vectors = (
        np.eye(16)[rng.integers(16, size=4000)] * 50 + rng.integers(-3, 4, (4000, 16))
    ).astype(np.float32)
    index = BlockIndex.build(np.arange(4000), vectors, 16)
    ids, scores, blocks_visited = index.search(vectors[0], 10, None)
    assert (
        list(zip(-scores, ids)) == sorted(zip(-vectors @ vectors[0], range(4000)))[:10]
    )
    assert blocks_visited < len(index.ids) / 8


def test_batched_queries_share_block_scans_and_prune_remaining_blocks():
    rng = np.random.default_rng(1)
    vectors = (
        np.eye(16)[np.arange(4000) % 16] * 50 + rng.integers(-3, 4, (4000, 16))
    ).astype(np.float32)
    index = BlockIndex.build(np.arange(4000), vectors, 16)
    query_ids = np.arange(0, 256, 8)
    ids, scores, blocks_visited = index.search(vectors[query_ids], 10, query_ids)
    for query_id, hit_ids, hit_scores in zip(query_ids, ids, scores, strict=True):
        ranking = sorted(zip(-vectors @ vectors[query_id], range(4000)))
        assert (
            list(zip(-hit_scores, hit_ids))
            == [hit for hit in ranking if hit[1] != query_id][:10]
        )
    assert blocks_visited < len(index.ids) / 4


def test_batch_results_with_fewer_than_k_hits_are_padded_with_no_score():
    vectors = np.array([[1], [-2], [-2]], np.float32)
    index = BlockIndex.build(np.array([0, 7, -7]), vectors, 2)
    ids, scores, _ = index.search(vectors[:2], 3, np.array([0, 7]))
    assert scores.tolist() == [[-2, -2, NO_SCORE], [4, -2, NO_SCORE]]
    assert ids[:, :2].tolist() == [[-7, 7], [-7, 0]]
    assert index.search(vectors[0], 3, 0)[0].tolist() == [-7, 7]


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df, one_row_df = (
        quantize(make_df(spark, rows, EMBEDDING_SCHEMA), 64)
        for rows in ([], [(1, [1.0])])
    )
    assert (
        records(top_inner_products(empty_df, one_row_df, 5))
        == records(top_inner_products(one_row_df, empty_df, 5))
        == []
    )
    assert_same_rows(top_inner_products(one_row_df, one_row_df, 5), [(1, 1, 1, 4096)])


def test_nearest_embeddings_matches_equivalent_sql(spark, sample_data):
    assert_matches_sql(
        nearest_embeddings(spark, sample_data),
        sample_data,
        get_equivalent_sql(nearest_embeddings),
    )
