"""File sources for Structured Streaming."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from recordnest.sources.files import LINES_SCHEMA, with_file_metadata
from recordnest.sources.tables import is_table_path
from recordnest.storage import find


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    With an ``interval`` such as ``"5 minutes"``, the query keeps polling for new files. Without one, it
    processes all available files and stops; the next run resumes from the checkpoint.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def _create_stream_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )


def _to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob pattern, since Spark only streams from folders and globs."""
    parent_dir, _, name = path.rpartition("/")
    is_file = [
        (entry.path.rpartition("/")[2], entry.is_folder) for entry in find(spark, path)
    ] == [(name, False)]
    return f"{parent_dir or '.'}/{{{name}}}" if is_file else path


def stream_table(
    spark: SparkSession, path: str, schema: str, trigger: Pace
) -> DataFrame:
    """Stream rows from existing and new Parquet files at ``path``."""
    return (
        _create_stream_reader(spark, trigger)
        .schema(schema)
        .parquet(_to_streaming_path(spark, path))
    )


def stream_lines(spark: SparkSession, path: str, trigger: Pace) -> DataFrame:
    """Stream text files or an archive table as ``file_name``, ``received_at`` and ``raw_line``."""
    if is_table_path(path):
        return stream_table(spark, path, LINES_SCHEMA, trigger)
    return with_file_metadata(
        _create_stream_reader(spark, trigger).text(_to_streaming_path(spark, path)),
        "raw_line",
    )
