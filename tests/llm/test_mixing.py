import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from recordnest.llm.mixing import (
    mix_sources,
    resample_documents,
    extract_mixed_spans,
    build_source_schedule,
)
from recordnest.llm.queries import assign_cyclic_weights, source_mix
from tests.llm.corpus import make_df, odd_documents, generate_text, records, split_words
from tests.support import assert_same_rows, get_plan, collect_rows, sql_rows


def reference_targets(rows) -> dict:
    """Compute per-source word targets for cyclic weights 1, 2, 3 by iteratively capping and redistributing."""
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_usage_matches_targets(usage: list[dict], targets: dict) -> None:
    sampled_words = Counter()
    for row in usage:
        sampled_words[row["source"]] += row["taken"]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def odd_mix(odd_docs):
    return mix_sources(odd_docs, assign_cyclic_weights(odd_docs), block_words=100)


def test_schedule_follows_van_der_corput_sequence_ranked_per_source(spark):
    block_counts = [700, 0, 33, 1, 466]
    point_sources = [
        source for source, count in enumerate(block_counts) for _ in range(count)
    ]
    points = [int(f"{step:011b}"[::-1], 2) for step in range(2048)]
    slot_sources = [
        point_sources[point] for point in points if point < len(point_sources)
    ]
    expected = [
        (slot, source, slot_sources[:slot].count(source))
        for slot, source in enumerate(slot_sources)
    ]
    rows = list(zip(range(5), block_counts, accumulate(block_counts, initial=0)))
    schedule = build_source_schedule(
        spark.createDataFrame(rows, "source_number int, blocks long, first_point long")
    )
    assert_same_rows(schedule, expected)
    assert all(
        abs(rank - slot * block_counts[source] / len(point_sources)) < 5
        for slot, source, rank in expected
    )


def test_edge_case_rows_meet_source_targets(odd_mix):
    usage = records(odd_mix.usage())
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in odd_documents()]
    assert_same_rows([(row["doc_id"], row["size"]) for row in usage], sizes)
    assert_usage_matches_targets(
        usage,
        reference_targets((text, source) for _, text, _, source in odd_documents()),
    )


def test_slots_are_contiguous_single_source_blocks(odd_docs, odd_mix):
    slots = defaultdict(list)
    for span in records(odd_mix.spans.orderBy("slot", "offset")):
        assert span["offset"] == sum(
            previous["length"] for previous in slots[span["slot"]]
        )
        slots[span["slot"]].append(span)
    assert list(slots) == list(range(len(slots)))
    assert all(len({span["source"] for span in spans}) == 1 for spans in slots.values())
    partial_blocks = Counter(
        spans[0]["source"]
        for spans in slots.values()
        if sum(s["length"] for s in spans) != 100
    )
    assert max(partial_blocks.values()) == 1
    lengths = [
        (span["slot"], span["offset"], span["length"])
        for spans in slots.values()
        for span in spans
    ]
    text_spans = records(extract_mixed_spans(odd_docs, odd_mix))
    assert_same_rows(
        [
            (span["slot"], span["offset"], len(split_words(span["text"])))
            for span in text_spans
        ],
        lengths,
    )


def test_resampling_repeats_whole_documents_and_preserves_columns(odd_docs, odd_mix):
    resampled_df = resample_documents(odd_docs, odd_mix)
    assert resampled_df.columns == odd_docs.columns
    row_counts = Counter(collect_rows(resampled_df.select(resampled_df.columns[:4])))
    assert set(row_counts) <= set(odd_documents())
    assert (
        row_counts[(63, "One", "aa", None)]
        == row_counts[(None, "a row without an id", "aa", "s3")]
        == 3
    )
    assert row_counts[(70, "said twice over", "aa", "s1")] == 6
    assert not any(doc_id in (60, 61, 62) for doc_id, *_ in row_counts)


def test_skips_sources_without_positive_weight_and_caps_repeats(spark):
    docs = make_df(
        spark,
        [(i, generate_text(i, 10), None, source) for i, source in enumerate("aabcd")],
    )
    weights = [("a", 1.0), ("a", 5.0), ("b", None), ("c", -1.0), ("e", 9.0)]
    usage = mix_sources(
        docs, spark.createDataFrame(weights, ["source", "weight"]), max_repeats=2
    ).usage()
    assert_same_rows(
        usage.select("doc_id", "taken"), [(0, 20), (1, 20), (2, 0), (3, 0), (4, 0)]
    )


def test_thousands_of_sources_are_capped_over_multiple_iterations(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(i, "word " * (20_000 // i), None, f"host{i}") for i in range(1, 3000)]
    docs = make_df(spark, rows)
    usage = records(mix_sources(docs, assign_cyclic_weights(docs)).usage())
    assert len(usage) == len(rows)
    assert_usage_matches_targets(
        usage, reference_targets((text, source) for _, text, _, source in rows)
    )


def test_empty_input_returns_empty_mix(no_docs):
    mix = mix_sources(no_docs, assign_cyclic_weights(no_docs))
    assert records(mix.usage()) == records(mix.spans) == []


def test_source_mix_is_deterministic_and_uses_no_python_udfs(
    spark, sample_data, configure
):
    result = source_mix(spark, sample_data)
    usage = records(result)
    assert not re.search("Python|Arrow|Pandas", get_plan(result))
    assert_usage_matches_targets(
        usage,
        reference_targets(sql_rows(sample_data, "SELECT text, source FROM documents")),
    )
    configure("spark.sql.shuffle.partitions", 7)
    assert_same_rows(source_mix(spark, sample_data), usage)


def test_span_extraction_shuffles_text_once(spark, capsys):
    docs = make_df(
        spark, [(1, "one two three", None, "a"), (2, "four five", None, "b")]
    )
    extract_mixed_spans(docs, mix_sources(docs, assign_cyclic_weights(docs))).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )
