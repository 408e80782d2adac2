import random
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from recordnest.llm.queries import simhash_components
from recordnest.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import make_df, odd_documents, records
from tests.support import assert_same_rows, collect_rows, sql_rows

MASK = 2**64 - 1


@cache
def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & MASK).bit_count() <= max_distance
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text, *_ in rows]
    distinct = {fp for _, fp in fingerprints}
    components = find_components(distinct, find_pairs_within_distance(distinct, 2))
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    min_ids = {
        fp: min(
            (doc_id for doc_id, doc_fp in with_ids if doc_fp in components[fp]),
            default=None,
        )
        for fp in distinct
    }
    return [(doc_id, fp, min_ids[fp]) for doc_id, fp in fingerprints]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, configure, distance
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(distance)
    centres = [
        0,
        MASK,
        0x5555555555555555,
        0xAAAAAAAAAAAAAAAA,
        *[rng.getrandbits(64) for _ in range(40)],
    ]
    perturbed = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 5
    ]
    dense_cluster = [centres[-1] ^ rng.getrandbits(12) << 52 for _ in range(120)]
    segment_pairs = [
        (centre := rng.getrandbits(64), centre ^ 3 << 2 * segment)
        for segment in range(32)
    ]
    fingerprints = [
        fp - (fp >> 63 << 64)
        for fp in (*perturbed, *dense_cluster, *sum(segment_pairs, ()))
    ]
    edges = collect_rows(
        find_near_duplicate_edges(
            make_df(spark, zip(fingerprints), pa.struct({"fingerprint": "int64"})),
            distance,
        )
    )
    assert find_components(fingerprints, edges) == find_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    rows = records(find_near_duplicate_groups(odd_docs))
    actual = [
        (row["doc_id"], row["fingerprint"] & MASK, row["component_id"]) for row in rows
    ]
    assert_same_rows(actual, reference_groups(odd_documents()))
    assert {row["component_id"] for row in rows if row["doc_id"] in (60, 61, 62)} == {
        60
    }
    assert {row["component_id"] for row in rows if row["doc_id"] in (59, 67, 68)} == {
        40
    }


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = {
        (doc_id, fp)
        for doc_id, fp, min_id in reference_groups(odd_documents())
        if doc_id == min_id
    }
    assert_same_rows(
        [
            (row["doc_id"], plain_fingerprint(row["text"]))
            for row in records(deduped_df)
        ],
        expected,
    )


def test_empty_input_returns_no_groups(no_docs):
    assert records(find_near_duplicate_groups(no_docs)) == []


def test_corpus_components_match_brute_force(spark, sample_data):
    groups = reference_groups(
        sql_rows(sample_data, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (doc_id, f"{fp:016x}", min_id, doc_id == min_id)
        for doc_id, fp, min_id in groups
    ]
    assert_same_rows(simhash_components(spark, sample_data), expected)
