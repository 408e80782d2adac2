"""Parse XML documents using an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from recordnest.functions.parsing import parse_as
from recordnest.functions.xml_parsing import parse_xml
from recordnest.sources.files import read_documents
from recordnest.sources.tables import table_path


def _to_string_schema(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_string_schema(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType(elementType=element_type):
            return ArrayType(_to_string_schema(element_type))
    return StringType()


def _cast_to_schema(value: Column, data_type: DataType) -> Column:
    if data_type == _to_string_schema(data_type):
        return value
    match data_type:
        case StructType():
            fields = [
                _cast_to_schema(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(F.isnotnull(value), F.struct(*fields))
        case ArrayType(elementType=element_type):
            return F.transform(
                value, lambda element: _cast_to_schema(element, element_type)
            )
    return parse_as(value, data_type)


@dataclass(frozen=True)
class DocumentFormat:
    """An XML document format, defined by its root element and the schema of that element's content."""

    name: str
    root: str
    schema: str
    allow_doctype: bool = False

    def parse(self, documents: DataFrame, required: str | None = None) -> DataFrame:
        """Parse ``xml_text`` into a typed ``content`` column, recording any failure in ``reason``.

        Values that cannot be cast to their declared type become null. This invalidates the document only
        if it affects the ``required`` field. ``xml_text`` is retained only for invalid documents,
        so they can be quarantined in full.
        """
        schema = StructType.fromDDL(self.schema)
        reason = F.col("parsed.problem")
        if required is not None:
            reason = F.coalesce(
                reason,
                F.when(F.isnull(F.col("content")[required]), f"missing_{required}"),
            )
        return (
            documents.withColumn(
                "parsed",
                parse_xml(
                    "xml_text", self.root, _to_string_schema(schema), self.allow_doctype
                ),
            )
            .withColumn("content", _cast_to_schema(F.col("parsed.content"), schema))
            .withColumn("reason", reason)
            .withColumn("xml_text", F.when(F.isnotnull("reason"), F.col("xml_text")))
            .drop("parsed")
        )

    def path(self, data_dir: str) -> str:
        """Return the format's archive path under ``data_dir``."""
        return table_path(data_dir, self.name)

    def documents(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw documents from ``data_dir``."""
        return read_documents(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read and parse the documents at ``path``."""
        return self.parse(read_documents(spark, path))

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and parse the documents from ``data_dir``."""
        return self.read(spark, self.path(data_dir))


def filter_readable(parsed_docs: DataFrame) -> DataFrame:
    """Return the successfully parsed documents."""
    return parsed_docs.filter(F.isnull("reason")).drop("xml_text", "reason")


def filter_unreadable(parsed_docs: DataFrame) -> DataFrame:
    """Return the documents to quarantine, with their raw XML and rejection reason."""
    return parsed_docs.filter(F.isnotnull("reason")).drop("content")
