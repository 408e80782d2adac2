"""File sinks for text, XML and Parquet.

Each writer uses Spark's overwrite mode on a dedicated folder, so a rerun replaces any previous or
partial output. A ``_SUCCESS`` marker is added once all files are written.
Writers refuse to overwrite a folder that contains anything other than job output.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from recordnest.execution import run_concurrently
from recordnest.storage import (
    BUNDLE_MARKER,
    find,
    mark_complete,
    require_safe_overwrite,
    write_small_file,
)

BUCKET_COLUMN = "_bucket"
XML_PROPERTIES = 'version="1.0" encoding="UTF-8"'
XML_DECLARATION = f"<?xml {XML_PROPERTIES}?>"
# Suppresses Spark's success marker when more files still have to be written to the folder.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def _create_overwrite_writer(
    rows: DataFrame, path: str, num_files: int | None = None
) -> DataFrameWriter:
    require_safe_overwrite(rows.sparkSession, path)
    return (rows if num_files is None else rows.repartition(num_files)).write.mode(
        "overwrite"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, partitioned by ``BUCKET_COLUMN`` if present, and read it back."""
    _create_overwrite_writer(rows, path).parquet(
        path, partitionBy=BUCKET_COLUMN if BUCKET_COLUMN in rows.columns else None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables concurrently, each to ``folder/NAME``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def read_written_lines(spark: SparkSession, path: str, line_column: str) -> DataFrame:
    """Read text output back into a single column named ``line_column``."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", line_column)


def write_lines(
    rows: DataFrame, line_column: str, path: str, num_files: int | None = None
) -> DataFrame:
    """Write ``line_column`` as UTF-8 text, one row per line, and read the lines back.

    Setting ``num_files`` adds a shuffle; by default each task writes its own file.
    """
    _create_overwrite_writer(rows.select(line_column), path, num_files).text(path)
    return read_written_lines(rows.sparkSession, path, line_column)


def build_document_lines(
    parts: DataFrame, header: Column, content_column: str, footer: str
) -> DataFrame:
    """Build one document per partition from the output of :func:`recordnest.operators.nest.nest_in_parts`."""
    prefix = F.when(F.col("is_first"), F.concat(F.lit(f"{XML_DECLARATION}\n"), header))
    return parts.select(
        F.concat_ws("", prefix, content_column, F.when(F.col("is_last"), footer))
    )


def _finish_documents(
    spark: SparkSession, path: str, large_docs: DataFrame | None
) -> None:
    if large_docs is not None:
        large_docs.write.options(**NO_SUCCESS_MARKER_OPTIONS).mode("append").text(path)
    mark_complete(spark, path)


def write_xml_documents(
    rows: DataFrame,
    path: str,
    root_tag: str,
    row_tag: str,
    num_files: int | None = None,
    large_docs: DataFrame | None = None,
) -> None:
    """Write one complete XML document per file, each with a declaration and whole ``row_tag`` elements.

    ``large_docs`` holds extra documents from :func:`build_document_lines`, each written to its own file
    in addition to ``num_files``.
    """
    writer = (
        _create_overwrite_writer(rows, path, num_files)
        .format("xml")
        .options(**NO_SUCCESS_MARKER_OPTIONS)
    )
    writer.options(
        rootTag=root_tag, rowTag=row_tag, declaration=XML_PROPERTIES, indent=""
    ).save(path)
    # The first task always writes a file. Without rows that file is empty, which is not valid XML.
    for entry in find(rows.sparkSession, f"{path}/part-00000-*"):
        if entry.size == 0:
            write_small_file(
                rows.sparkSession, entry.path, f"{XML_DECLARATION}\n<{root_tag}/>"
            )
    _finish_documents(rows.sparkSession, path, large_docs)


def write_bundled_documents(
    documents: DataFrame, path: str, large_docs: DataFrame | None = None
) -> None:
    """Write ``file_name``, ``received_at`` and ``xml_text`` rows as Parquet bundles, and ``large_docs`` as text files.

    :func:`recordnest.sources.files.read_documents` reads both formats from the folder.
    """
    _create_overwrite_writer(documents, path).options(
        **NO_SUCCESS_MARKER_OPTIONS
    ).parquet(path)
    write_small_file(documents.sparkSession, f"{path}/{BUNDLE_MARKER}", "")
    _finish_documents(documents.sparkSession, path, large_docs)
