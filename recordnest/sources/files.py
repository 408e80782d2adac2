"""Read input data from raw files or from an archive table.

A path ending in ``.parquet`` is an archive: a table with one row per line or document, which avoids
listing and opening millions of small files. Any other path is a file, folder or glob of UTF-8 files.
For raw files, ``file_name`` is the full path, since base names may repeat across folders, and
``received_at`` is the file's modification time.
"""

from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.execution import run_concurrently
from recordnest.sources.tables import PARQUET_SUFFIX, is_table_path
from recordnest.storage import BUNDLE_MARKER, find, create_scratch_folder

LINES_SCHEMA = "file_name string, received_at timestamp, raw_line string"
DOCUMENTS_SCHEMA = "file_name string, received_at timestamp, xml_text string"
BYTE_ORDER_MARK = "\ufeff"


class UnpackedArchive(str):
    """A path to unpacked text files. Only the source ``archive`` has each line's original file and arrival time."""

    archive: str

    def __new__(cls, folder: str, archive: str) -> Self:
        path = super().__new__(cls, folder)
        path.archive = archive
        return path


def _decode_file_uri(uri_column: str) -> Column:
    """URL-decode a file URI, preserving literal plus signs and stripping the scheme from local paths."""
    normalized_uri = F.regexp_replace(
        F.regexp_replace(uri_column, ":///", ":/"), "^file:", ""
    )
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def with_file_metadata(
    scan: DataFrame, output_column: str, input_column: str = "value"
) -> DataFrame:
    """Project a file scan onto the archive schema, selecting ``input_column`` as ``output_column``."""
    return scan.select(
        _decode_file_uri("_metadata.file_path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col(input_column).cast("string").alias(output_column),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line: ``file_name``, ``received_at`` and ``raw_line``."""
    path = path.archive if isinstance(path, UnpackedArchive) else path
    if is_table_path(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return with_file_metadata(spark.read.text(path), "raw_line")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read only ``raw_line``. Once file metadata is requested, a text scan copies it into every row."""
    if is_table_path(path):
        return read_lines(spark, path).select("raw_line")
    return spark.read.text(path).select(F.col("value").alias("raw_line"))


def _list_empty_documents(scan: DataFrame) -> DataFrame:
    """List zero-byte files. Spark discovers but never scans them, so they would not otherwise be quarantined.

    Reuses the scan's file listing and converts it to a DataFrame entirely within the JVM.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    file_uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toIndexedSeq()
    all_files = DataFrame(
        spark._jsparkSession.createDataset(
            file_uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ),
        spark,
    )
    scanned_files = scan.select(_decode_file_uri("_metadata.file_path"))
    return (
        all_files.select(_decode_file_uri("value"))
        .subtract(scanned_files)
        .withColumn("xml_text", F.lit(""))
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read raw or bundled XML files as one row per document: ``file_name``, ``received_at`` and ``xml_text``."""
    if is_table_path(path):
        return spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
    scan = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    extra_docs = _list_empty_documents(scan)
    if find(spark, f"{path}/{BUNDLE_MARKER}"):
        bundled_docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            path, pathGlobFilter=f"*{PARQUET_SUFFIX}"
        )
        extra_docs = bundled_docs.unionByName(extra_docs, allowMissingColumns=True)
        scan = scan.filter(~F.col("_metadata.file_name").endswith(PARQUET_SUFFIX))
    return with_file_metadata(scan, "xml_text", "content").unionByName(
        extra_docs, allowMissingColumns=True
    )


def _write_lines_preserving_bom(lines: DataFrame, output_dir: str) -> None:
    """Write lines to text files, preserving any leading byte order mark (BOM).

    Readers strip a BOM at the start of a file, so lines that begin with one are written to separate files
    prefixed with an extra BOM.
    """
    line = F.col("raw_line")
    observation = Observation()
    has_bom = line.startswith(BYTE_ORDER_MARK)
    num_files = lines.sparkSession.sparkContext.defaultParallelism
    lines.observe(observation, F.count_if(has_bom).alias("marked")).filter(
        ~has_bom
    ).write.text(output_dir)
    if observation.get["marked"]:
        bom_lines = lines.filter(has_bom).withColumn(
            "_file", F.spark_partition_id() % num_files
        )
        is_first_line = (
            F.row_number().over(Window.partitionBy("_file").orderBy("_file")) == 1
        )
        output_line = F.when(
            is_first_line, F.concat(F.lit(BYTE_ORDER_MARK), line)
        ).otherwise(line)
        bom_lines.repartitionById(num_files, "_file").select(output_line).write.mode(
            "append"
        ).text(output_dir)


def unpack_lines(spark: SparkSession, *archives: str) -> list[UnpackedArchive]:
    """Unpack each archive into a scratch folder of text files whose lines round-trip exactly."""

    def unpack_archive(archive: str) -> UnpackedArchive:
        output_dir = f"{create_scratch_folder(spark, 'unpacked')}/lines"
        _write_lines_preserving_bom(read_raw_lines(spark, archive), output_dir)
        return UnpackedArchive(output_dir, archive)

    return run_concurrently(
        spark, [partial(unpack_archive, archive) for archive in archives]
    )


def unpack_documents(spark: SparkSession, archive: str) -> str:
    """Unpack an archive into a scratch folder with one file per document, and return the folder path."""
    output_dir = f"{create_scratch_folder(spark, 'unpacked')}/documents"
    read_documents(spark, archive).select("xml_text").write.option(
        "maxRecordsPerFile", 1
    ).text(output_dir)
    return output_dir
