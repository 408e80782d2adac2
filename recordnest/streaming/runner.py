"""Run streaming queries that commit each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordnest.sinks.commits import Commits
from recordnest.sources.streams import Pace
from recordnest.storage import create_scratch_folder

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def start(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, Commits], object],
    trigger_config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query in which ``write_batch(batch_df, commits)`` adds one commit to ``output`` per micro-batch.

    On restart, Spark replays the last batch with the same batch ID. The write is skipped if its commit
    completed and retried otherwise, so no input is lost or duplicated.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commits = Commits(batch_df.sparkSession, output)
        next_commit = (
            batch_id
            if commits.has(batch_id - 1) and not commits.has(batch_id)
            else commits.next_number()
        )
        if batch_id == next_commit:
            write_batch(batch_df, commits)
        elif batch_id == next_commit - 1:
            # Already committed, but a stateful query saves its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint of {output} is at batch {batch_id}, but its commits are at {next_commit}"
            )

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger_options)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def drain(
    spark: SparkSession, job: Callable[..., StreamingQuery], *input_paths: str
) -> Commits:
    """Run ``job`` on all available data in ``input_paths``, writing to a scratch directory, and return its commit log."""
    output = create_scratch_folder(spark, "stream")
    job(spark, *input_paths, output).awaitTermination()
    return Commits(spark, output)
