import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordnest.llm import sharding
from recordnest.llm.queries import document_shards
from recordnest.llm.sharding import assign_shards, find_minimax_boundaries
from tests.llm.corpus import make_df, odd_documents, records, make_text_df
from tests.support import assert_same_rows


def optimal_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard, using dynamic programming over all split points."""
    dp = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    for _ in range(num_shards - 1):
        dp = [
            min(max(dp[split], sum(sizes[split:end])) for split in range(end + 1))
            for end in range(len(sizes) + 1)
        ]
    return dp[-1]


def compute_loads(rows: list[dict], key: str) -> list[int]:
    loads = Counter()
    for row in rows:
        loads[row[key]] += row["size"]
    return [loads[value] for value in sorted(loads)]


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 4), (3, 7)])
def test_boundaries_minimize_largest_shard(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "BITS_PER_LEVEL", 2)
    rng = random.Random(seed)
    groups = sorted(
        (rng.getrandbits(64) - 2**63, int(rng.paretovariate(1.2) * 10))
        for _ in range(120)
    )
    boundaries = find_minimax_boundaries(
        make_df(spark, groups, pa.struct({"group_key": "int64", "size": "int64"})),
        shards,
    )
    assignments = [
        {"shard": bisect_right(boundaries, key), "size": size} for key, size in groups
    ]
    assert len(boundaries) < shards
    assert max(compute_loads(assignments, "shard")) == optimal_shard_capacity(
        [size for _, size in groups], shards
    )


def test_assigns_all_edge_case_rows_and_colocates_duplicates(odd_docs):
    rows = records(assign_shards(odd_docs, 5))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in odd_documents()]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows], expected
    )
    assert len({(row["text_crc32"], row["shard"]) for row in rows}) == len(
        {row["text_crc32"] for row in rows}
    )
    shards_in_key_order = [
        row["shard"] for row in sorted(rows, key=lambda row: row["group_key"])
    ]
    assert shards_in_key_order == sorted(shards_in_key_order)
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_oversized_group_leaves_other_shards_balanced(spark):
    docs = make_text_df(spark, *["abc"] * 150)
    rows = records(
        assign_shards(
            docs, 4, group_key=F.when(F.col("doc_id") >= 120, F.col("doc_id"))
        )
    )
    assert compute_loads(rows, "shard") == [480, 40, 40, 40]


def test_empty_input_returns_no_shards(no_docs):
    assert records(assign_shards(no_docs, 4)) == []


def test_corpus_is_partitioned_into_sixteen_optimal_shards(spark, sample_data):
    rows = records(document_shards(spark, sample_data))
    shard_sizes = compute_loads(rows, "shard")
    group_sizes = compute_loads(rows, "group_key")
    assert len(shard_sizes) == 16
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
    num_shards, load = 1, 0
    for size in group_sizes:
        num_shards, load = (
            (num_shards + 1, size)
            if load + size >= max(shard_sizes)
            else (num_shards, load + size)
        )
    assert num_shards > 16
