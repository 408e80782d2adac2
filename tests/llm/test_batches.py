import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordnest.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    TEXT_BATCH_BYTES,
    materialize_in_small_batches,
)
from tests.support import collect_rows


def batch_sizes(spark, num_rows: int, text_bytes: int) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch([[sum(map(len, batch[0].to_pylist()))]], ["size"])

    text_df = spark.range(num_rows, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), text_bytes, "x")
    )
    return [
        size
        for (size,) in collect_rows(
            materialize_in_small_batches(
                text_df.mapInArrow(measure_batches, "size long"), "sizes"
            )
        )
    ]


@pytest.mark.parametrize(
    ("rows", "text_bytes"), [(1000, 10_000), (2, 3 * TEXT_BATCH_BYTES)]
)
def test_limits_batch_size_without_truncating_text(spark, rows, text_bytes):
    sizes = batch_sizes(spark, rows, text_bytes)
    assert sum(sizes) == rows * text_bytes
    assert max(sizes) <= TEXT_BATCH_BYTES + text_bytes
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_respects_session_batch_size(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, 50_000_000)
    assert batch_sizes(spark, 1000, 10_000) == [10_000_000]
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "50000000"
