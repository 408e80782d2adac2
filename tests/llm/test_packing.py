import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordnest.llm import tokens
from recordnest.llm.packing import assemble_sequences, pack_documents
from recordnest.llm.patterns import (
    best_fit_decreasing,
    plan_patterns,
    reduce_by_dominance,
)
from recordnest.llm.queries import default_tokenizer_file, packed_sequences
from recordnest.llm.tokens import load_encoder
from tests.llm.corpus import odd_documents, generate_text, records
from tests.support import assert_same_rows, sql_rows


@cache
def encoders(name: str):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), load_encoder(tokenizer_json)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer, _ = encoders("word_bpe_49k.json")
    pieces = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(pack_ids(piece)))
            )
    return pieces


def check_layout(rows: list[dict], expected_pieces: list[tuple], capacity: int) -> int:
    assert_same_rows([list(row.values())[:5] for row in rows], expected_pieces)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, count in pattern.runs for _ in range(count)]
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum sequence count, solving bin packing exactly by dynamic programming over subsets."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (*dp[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in candidates
            )
        )
    return dp[-1][0]


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, set_sizes = random.Random(1), set()
    for _ in range(600):
        min_length = rng.randint(1, 8)
        lengths = [
            rng.randint(min_length, rng.choice([12, 24]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed_patterns, remainder = reduce_by_dominance(Counter(lengths), 24)
        sequences, remaining_lengths = expand_patterns(fixed_patterns), list(
            Counter(remainder).elements()
        )
        assert sorted(sum(sequences, remaining_lengths)) == sorted(lengths)
        assert all(sum(sequence) <= 24 for sequence in sequences)
        assert len(sequences) + optimal_sequence_count(
            remaining_lengths, 24
        ) == optimal_sequence_count(lengths, 24)
        set_sizes.update(map(len, sequences))
    assert set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths, loads = [
            rng.randint(1, rng.choice([9, 30])) for _ in range(rng.randint(0, 200))
        ], []
        for length in sorted(lengths, reverse=True):
            candidates = [load for load in loads if load + length <= 30]
            loads.append(
                length + (loads.pop(loads.index(max(candidates))) if candidates else 0)
            )
        sequences = expand_patterns(best_fit_decreasing(Counter(lengths), 30))
        assert sorted(map(sum, sequences)) == sorted(loads)
        assert sorted(sum(sequences, [])) == sorted(lengths)


def test_pattern_count_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    patterns = plan_patterns(histogram, 2048)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert packed_counts == histogram
    assert len(patterns) < 3 * 2048


FRAGMENTS = [
    *"aZéßÿİΣς'’.,!?#(<|>-_7 \t\n\x0b\x1c\x85\xa0 ̸́東😀",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=255), max_size=12
    ).map("".join)
)
def test_cached_encoder_matches_tokenizer_ids(name, text):
    tokenizer, encode = encoders(name)
    assert encode(text.encode()) == pack_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    tokenizer = encoders("word_bpe_49k.json")[0]
    text = generate_text(1, 500)
    word_cache = tokens.WordTokenCache(tokenizer)
    assert word_cache.encode(text.encode()) == pack_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert len(word_cache) <= 20


def test_edge_case_rows_are_packed_and_assembled_losslessly(odd_docs):
    packed_df = pack_documents(odd_docs, default_tokenizer_file(), capacity=256)
    rows = records(packed_df)
    check_layout(rows, reference_pieces(odd_documents(), 256), 256)
    expected = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
        expected[row["sequence_id"]] += row["ids"]
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected.items()
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert records(pack_documents(no_docs, default_tokenizer_file())) == []


def test_corpus_packing_is_near_optimal(spark, sample_data):
    pieces = reference_pieces(
        sql_rows(sample_data, "SELECT doc_id, text FROM documents"), 2048
    )
    num_sequences = check_layout(
        records(packed_sequences(spark, sample_data)), pieces, 2048
    )
    assert num_sequences <= sum(piece[3] for piece in pieces) / 2048 * 1.005 + 1
