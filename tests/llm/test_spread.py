from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from recordnest.llm import verdicts
from recordnest.llm.spread import (
    salted_left_join,
    with_prefix_sums,
    with_shuffled_offset,
)
from recordnest.llm.verdicts import (
    drop_rejected,
    document_key_columns,
    select_kept_documents,
)
from tests.llm.corpus import odd_documents
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark, configure):
    """Return 6,000 rows, half with key 0, and disable AQE so Spark does not mitigate the skew."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    return spark.range(6000).withColumn("key", F.col("id") % 2 * F.col("id"))


def max_partition_size(df) -> int:
    return max(
        count
        for _, count in collect_rows(
            df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]))
        )
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(6000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    joined_df = salted_left_join(skewed, lookup_df, "key", spread_by="id")
    assert_same_rows(joined_df, [(i, i % 2 * i, i % 2 * i + 1) for i in range(6000)])
    assert max_partition_size(joined_df) < 1000


def test_salted_join_is_null_safe_and_keeps_unmatched_rows(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, key string")
    lookup_df = spark.createDataFrame(
        [(None, 10), ("a", 20), ("c", 30)], "key string, value int"
    )
    assert_same_rows(
        salted_left_join(df, lookup_df, "key", "id"),
        [(1, None, 10), (2, "a", 20), (3, "b", None)],
    )


def test_prefix_sums_span_multiple_range_partitions(skewed):
    prefix_sums_df = with_prefix_sums(
        skewed, F.desc("id"), place=F.lit(1), before=F.col("key")
    )
    ids = range(5999, -1, -1)
    keys = [i % 2 * i for i in ids]
    assert_same_rows(
        prefix_sums_df, list(zip(ids, keys, range(6000), accumulate(keys, initial=0)))
    )
    assert max_partition_size(prefix_sums_df) < 3000


def test_offsets_are_contiguous_distributed_and_independent_of_partitioning(
    skewed, configure
):
    ranked_df = with_shuffled_offset(skewed, "key", ["id"], "offset")
    baseline_rows = collect_rows(ranked_df)
    assert sorted(offset for _, key, offset in baseline_rows if key == 0) == list(
        range(3000)
    )
    assert max_partition_size(ranked_df) < 1000
    configure("spark.sql.shuffle.partitions", 2)
    assert_same_rows(
        with_shuffled_offset(skewed.repartition(5), "key", ["id"], "offset"),
        baseline_rows,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_select_kept_documents_returns_full_rows_with_or_without_broadcast(
    odd_docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(verdicts, "BROADCAST_ROWS", broadcast_rows)
    is_short = F.coalesce(F.length("text") < 18, F.lit(True))
    result = select_kept_documents(
        odd_docs, odd_docs.select(*document_key_columns(), is_short.alias("kept"))
    )
    assert result.columns == odd_docs.columns
    assert_same_rows(
        result.select(result.columns[:4]),
        {row for row in odd_documents() if len(row[1] or "") < 18},
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_drop_rejected_preserves_duplicates_with_or_without_broadcast(
    odd_docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(verdicts, "BROADCAST_ROWS", broadcast_rows)
    is_short = F.coalesce(F.length("text") < 18, F.lit(True))
    result = drop_rejected(
        odd_docs, odd_docs.select(*document_key_columns(), is_short.alias("kept"))
    )
    assert result.columns == odd_docs.columns
    assert_same_rows(
        result.select(result.columns[:4]),
        [row for row in odd_documents() if len(row[1] or "") < 18],
    )
