"""Validate and profile incoming XML files before loading. Invalid documents never fail these jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordnest.catalog import COUNTERPARTY_DOCUMENTS, LOAN_DOCUMENTS
from recordnest.functions.parsing import parse_date
from recordnest.functions.xml_parsing import element_paths, parse_xml
from recordnest.operators.stack import union_with_labels

# Record path for each format, relative to the root element. A loan document is a single record.
RECORD_PATHS = {COUNTERPARTY_DOCUMENTS: "counterparty", LOAN_DOCUMENTS: "."}
DATE_TAGS = ("validFrom", "validTo", "startDate", "endDate")


def validate_documents(documents: DataFrame, root: str, record_path: str) -> DataFrame:
    """Return each file's validation result and, if it can be parsed, its record count.

    ``verdict`` is the first that applies of ``malformed``, ``wrong_root``, ``missing_id``, ``bad_date`` and ``ok``.
    """
    date_paths = [f".//{tag}" for tag in DATE_TAGS]
    fields = [
        f"`{record_path}` array<struct<id: string>>",
        *[f"`{path}` array<string>" for path in date_paths],
    ]
    parse_error = F.col("parsed.problem")
    content = F.col("parsed.content")
    records = content[record_path]
    dates = F.concat(*[content[path] for path in date_paths])
    verdict = (
        F.when(F.isnotnull(parse_error), parse_error)
        .when(
            F.exists(records, lambda record: F.coalesce(record["id"], F.lit("")) == ""),
            "missing_id",
        )
        .when(
            F.exists(dates, lambda date_str: F.isnull(parse_date(date_str))), "bad_date"
        )
        .otherwise("ok")
    )
    parsed = documents.withColumn(
        "parsed", parse_xml("xml_text", root, StructType.fromDDL(", ".join(fields)))
    )
    return parsed.select(
        "file_name",
        verdict.alias("verdict"),
        F.array_size(records).alias("record_count"),
    )


def build_path_inventory(documents: DataFrame) -> DataFrame:
    """Count element paths across all well-formed documents. A ``max_per_parent`` above 1 indicates a list."""
    return (
        documents.select(F.inline(element_paths("xml_text")))
        .groupBy("path")
        .agg(
            F.count("*").alias("document_count"),
            F.sum("elements").alias("element_count"),
            F.max("per_parent").alias("max_per_parent"),
        )
    )


def xml_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation result for each incoming counterparty and loan file."""
    reports = {
        source.name: validate_documents(
            source.documents(spark, data_dir), source.root, record_path
        )
        for source, record_path in RECORD_PATHS.items()
    }
    return union_with_labels("source", reports)


def xml_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure of the incoming XML: which paths occur, how often, and which repeat."""
    return union_with_labels(
        "source",
        {
            source.name: build_path_inventory(source.documents(spark, data_dir))
            for source in RECORD_PATHS
        },
    )
