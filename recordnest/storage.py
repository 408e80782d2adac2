"""Path helpers for any Hadoop-compatible file system."""

import os
import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETE_MARKER = "_SUCCESS"
# Marks an XML document folder that contains Parquet bundles, each holding many documents.
BUNDLE_MARKER = "_BUNDLED"
# Matches names that do not start with "_", "." or "part-".
UNMANAGED_FILES_GLOB = "{[^_.p]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


class FileEntry(NamedTuple):
    """A file or folder, with its fully qualified path."""

    path: str
    size: int
    is_folder: bool


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders that match a path or glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return [
        FileEntry(status.getPath().toString(), status.getLen(), status.isDirectory())
        for status in file_system.globStatus(path) or []
    ]


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, such as a marker."""
    file_system, target = _resolve_path(spark, path)
    stream = file_system.create(target)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the success marker that tells readers and restarted jobs that ``folder`` is complete."""
    write_small_file(spark, f"{folder}/{COMPLETE_MARKER}", "")


def list_complete_partitions(spark: SparkSession, root: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions under ``root`` that have a success marker."""
    markers = find(spark, f"{root}/{column}=*/{COMPLETE_MARKER}")
    return sorted(
        marker.path.split("/")[-2].removeprefix(f"{column}=") for marker in markers
    )


def _as_prefix(spark: SparkSession, path: str) -> str:
    qualified_path = _resolve_path(spark, path)[1].toString()
    if qualified_path.startswith("file:"):
        qualified_path = os.path.realpath(qualified_path.removeprefix("file:"))
    return qualified_path.rstrip("/") + "/"


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if the output path overlaps any input path.

    An input inside the output would be destroyed on overwrite; an output inside an input would be ingested on rerun.
    """
    output_prefix = _as_prefix(spark, output_path)
    for input_path in input_paths:
        is_glob = any(char in input_path for char in "*?[{")
        for path in (
            [entry.path for entry in find(spark, input_path)]
            if is_glob
            else [input_path]
        ):
            input_prefix = _as_prefix(spark, path)
            if input_prefix.startswith(output_prefix) or output_prefix.startswith(
                input_prefix
            ):
                raise ValueError(
                    f"The output {output_path} overlaps the input {input_path}"
                )


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` is a file or contains anything but part files and markers."""
    unmanaged_files = [entry for entry in find(spark, folder) if not entry.is_folder]
    if unmanaged_files := unmanaged_files or find(
        spark, f"{folder}/{UNMANAGED_FILES_GLOB}"
    ):
        raise FileExistsError(
            f"Cannot replace {folder}: no job wrote {unmanaged_files[0].path}"
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on a single machine may have none; that machine's temporary folder then serves.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
