"""Limit the Arrow batch size when sending full documents to Python workers."""

from pyspark.sql import DataFrame

from recordnest.execution import materialize

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 1 << 20


def materialize_in_small_batches(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the output of a Python text transformation using Arrow batches of about ``TEXT_BATCH_BYTES``.

    Spark's default batch holds tens of megabytes of documents, and the executor and its Python worker each keep
    several off-heap copies. A document larger than the limit is not split. A batch size already set on the session
    takes precedence, and the session config is restored afterwards.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None:
        return materialize(rows, purpose)
    conf.set(BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)
    try:
        return materialize(rows, purpose)
    finally:
        conf.unset(BATCH_BYTES_CONFIG_KEY)
