import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordnest.equivalent_sql import get_equivalent_sql
from recordnest.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    find_heavy_hitters,
)
from recordnest.llm.queries import exact_duplicates
from tests.llm.corpus import odd_documents, records, make_text_df, split_words
from tests.support import assert_matches_sql, assert_same_rows, get_plan, collect_rows


def reference_groups() -> dict[str, list[tuple]]:
    """Group the edge-case documents by digest, with the document to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        odd_documents(),
        key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0),
    ):
        groups[hashlib.sha256(b"".join(split_words(row[1]))).hexdigest()].append(row)
    return groups


@pytest.mark.parametrize("counters", [6, 1000])
def test_edge_cases_match_brute_force_regardless_of_sketch_size(odd_docs, counters):
    groups = reference_groups().items()
    expected = [
        (row[0], rows[0][0], len(rows), row == rows[0], digest)
        for digest, rows in groups
        for row in rows
    ]
    assert_same_rows(
        find_exact_duplicate_groups(odd_docs, counters).drop("text_hash"), expected
    )
    deduplicated_df = drop_exact_duplicates(odd_docs, counters)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select(deduplicated_df.columns[:4]),
        [rows[0] for rows in reference_groups().values()],
    )


def test_ignores_only_ascii_whitespace(spark):
    groups_df = find_exact_duplicate_groups(
        make_text_df(spark, "ab", "a b", "a b", "a\x0bb", "Ab")
    )
    assert_same_rows(
        groups_df.select("doc_id", "keep_id"), [(0, 1), (1, 1), (2, 2), (3, 1), (4, 4)]
    )


def test_heavy_hitter_sketch_is_bounded_and_includes_all_frequent_values(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 30 == 1, -2)
        .when(row_id > 95_000, -3)
        .otherwise(row_id)
    )
    candidates = {
        candidate
        for (candidate,) in collect_rows(
            find_heavy_hitters(spark.range(0, 100_000, 1, 7), value, 192)
        )
    }
    assert {-1, -2, -3} <= candidates
    assert len(candidates) <= 192


def test_empty_input_produces_no_groups(no_docs):
    assert records(find_exact_duplicate_groups(no_docs)) == []


def test_matches_equivalent_sql_without_python_udfs(spark, sample_data):
    result_df = exact_duplicates(spark, sample_data)
    assert not re.search("Python|Arrow|Pandas", get_plan(result_df))
    assert_matches_sql(result_df, sample_data, get_equivalent_sql(exact_duplicates))
