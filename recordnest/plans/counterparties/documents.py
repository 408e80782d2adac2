"""Import and export counterparties as complete XML documents with the root element ``counterparties``."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.catalog import (
    COUNTERPARTY_DOCUMENTS,
    COUNTERPARTY_FEEDS,
    COUNTERPARTY_LINES,
    RATING_LINES,
)
from recordnest.execution import cached, materialize, run_concurrently
from recordnest.functions.parsing import parse_date
from recordnest.functions.rendering import render_delimited, render_fields, render_list
from recordnest.functions.values import empty_if_null
from recordnest.functions.xml_writing import (
    split_elements,
    extract_first_text,
    render_xml_elements,
    xml_fragment,
)
from recordnest.operators.nest import Children, nest_in_parts, nest_join, unnest
from recordnest.plans.counterparties.fragments import COUNTERPARTY_TAGS
from recordnest.plans.intake import get_archive_paths, intake
from recordnest.sinks.files import (
    build_document_lines,
    read_written_lines,
    write_lines,
    write_tables,
    write_xml_documents,
)
from recordnest.sources.documents import filter_readable, filter_unreadable
from recordnest.storage import require_disjoint_paths, create_scratch_folder

# A rating's elements have different names and ordering in documents than in the single-line export.
RATING_TAGS = {
    "grade": "grade",
    "rating_type": "type",
    "valid_from": "validFrom",
    "valid_till": "validTo",
}


def extract_counterparty_elements(parsed_df: DataFrame) -> DataFrame:
    """Return one row per counterparty in the readable documents, with its ``position`` in the file."""
    elements_df = filter_readable(parsed_df).select(
        "*", F.posexplode("content.counterparty").alias("index", "element")
    )
    return elements_df.select(
        "file_name",
        "received_at",
        (F.col("index") + 1).alias("position"),
        "element.id",
        "element.name",
        "element.type",
        empty_if_null("element.ratings.rating").alias("ratings"),
    )


def to_typed_counterparties(parsed_df: DataFrame) -> DataFrame:
    """Extract counterparty elements and parse their rating validity dates. Invalid dates become null."""

    def parse_rating(rating: Column) -> Column:
        return F.struct(
            rating["grade"].alias("grade"),
            rating["type"].alias("rating_type"),
            parse_date(rating["validFrom"]).alias("valid_from"),
            parse_date(rating["validTo"]).alias("valid_to"),
        )

    return extract_counterparty_elements(parsed_df).withColumn(
        "ratings", F.transform("ratings", parse_rating)
    )


def _render_delimited_record(
    target: str, values: list[Column], parent_reason: Column
) -> Column:
    """Render a record as a delimited line, with a rejection reason if it would not round-trip."""
    separator = COUNTERPARTY_LINES.separator
    reason = (
        F.when(F.isnotnull(parent_reason), "counterparty_quarantined")
        .when(F.isnull(values[0]), "missing_id")
        .when(F.coalesce(values[-1], F.lit("")) == "", "empty_last_field")
        .when(
            F.concat_ws("", *values).rlike(rf"[{separator}\r\n]"), "separator_in_value"
        )
    )
    line = render_delimited(values, separator, null="")
    return F.struct(
        F.lit(target).alias("target"), line.alias("line"), reason.alias("reason")
    )


def to_delimited_records(elements_df: DataFrame) -> DataFrame:
    """Flatten counterparty elements to ``target`` and ``line``. Rejected records have a non-null ``reason``."""

    def render_rating_line(rating: Column) -> Column:
        values = [
            F.col("id"),
            *[rating[RATING_TAGS[field]] for field in RATING_LINES.fields[1:]],
        ]
        return _render_delimited_record("rating", values, F.col("own.reason"))

    parent_line = _render_delimited_record(
        "counterparty", [F.col(tag) for tag in COUNTERPARTY_TAGS.values()], F.lit(None)
    )
    lines = F.concat(F.array("own"), F.transform("ratings", render_rating_line))
    return elements_df.withColumn("own", parent_line).select(
        "file_name", "position", F.inline(lines)
    )


def _read_exported_ratings(
    spark: SparkSession, path: str, has_parts: bool
) -> DataFrame:
    """Read exported documents back as one row per rating.

    Values from the delimited feeds contain no line breaks, so a counterparty takes one line, or one line per part
    of its ratings. A continuation line belongs to the most recently opened counterparty in the same file.
    """
    xml = F.col("xml")
    is_start = xml.startswith("<counterparty>")
    is_continuation = xml.startswith("<rating>")
    parent_fields = F.when(
        is_start,
        F.struct(
            *[
                extract_first_text(xml, tag).alias(tag)
                for tag in COUNTERPARTY_TAGS.values()
            ]
        ),
    )
    line_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines_df = (
        read_written_lines(spark, path, "xml")
        .withColumns({"place": line_position, "own": parent_fields})
        .filter(is_start | is_continuation)
    )
    if has_parts:
        file_window = Window.partitionBy("place.file_path").orderBy("place")
        parents_df = lines_df.filter(is_continuation | ~xml.endswith("</counterparty>"))
        parents_df = parents_df.select(
            "place", F.last("own", ignorenulls=True).over(file_window).alias("own")
        )
        lines_df = lines_df.filter(is_start).unionByName(
            lines_df.filter(is_continuation).drop("own").join(parents_df, "place")
        )
    return (
        lines_df.select(
            "own", F.explode_outer(split_elements(xml, "rating")).alias("rating")
        )
        .select(
            "own.*",
            *[extract_first_text(F.col("rating"), tag) for tag in RATING_TAGS.values()],
        )
        .toDF("id", "name", "type", "grade", "rating_type", "valid_from", "valid_to")
    )


def _build_multipart_documents(parts_df: DataFrame) -> DataFrame:
    """Build a separate document for each counterparty whose ratings are split into parts."""
    root = COUNTERPARTY_DOCUMENTS.root
    tags = list(COUNTERPARTY_TAGS.values())
    parent_xml = render_xml_elements(F.struct(*tags), parts_df.select(tags).schema)
    header = F.concat(
        F.lit(f"<{root}>\n<counterparty>"), parent_xml, F.lit("<ratings>")
    )
    return build_document_lines(
        parts_df, header, "rating", f"</ratings></counterparty>\n</{root}>"
    )


def export_counterparty_documents(
    spark: SparkSession,
    counterparties_path: str,
    ratings_path: str,
    output_dir: str,
    num_files: int | None = None,
) -> DataFrame:
    """Export the counterparty and rating feeds as XML to ``output_dir/documents`` and return the exported records.

    Every file is a complete, well-formed XML document. Malformed lines, and lines with characters that are invalid
    in XML, go to ``output_dir/quarantine``. A counterparty with very many ratings is streamed to its own
    file, with no size limit. A rerun overwrites the documents. The result has one row per rating,
    plus one for each counterparty without ratings.
    """
    feeds = [replace(feed, xml_safe=True) for feed in COUNTERPARTY_FEEDS]
    with intake(
        spark, dict(zip(feeds, [counterparties_path, ratings_path])), output_dir
    ) as (counterparties_df, ratings_df):
        ratings = Children(
            ratings_df.withColumnsRenamed(RATING_TAGS),
            "counterparty_id",
            list(RATING_TAGS.values()),
        )
        xml_ratings = ratings.rendered(xml_fragment, "rating").joined()
        cold_df, parts_df = nest_in_parts(
            counterparties_df.withColumnsRenamed(COUNTERPARTY_TAGS),
            "id",
            "rating",
            ratings,
            xml_ratings,
        )
        nested_df = cold_df.withColumn("ratings", F.struct("rating")).drop("rating")
        multipart_df = (
            None if parts_df is None else _build_multipart_documents(parts_df)
        )
        write_xml_documents(
            nested_df,
            f"{output_dir}/documents",
            COUNTERPARTY_DOCUMENTS.root,
            "counterparty",
            num_files,
            multipart_df,
        )
    return _read_exported_ratings(
        spark, f"{output_dir}/documents", has_parts=parts_df is not None
    )


def load_counterparty_documents(
    spark: SparkSession, documents_path: str, output_dir: str
) -> DataFrame:
    """Load XML files into the nested table ``output_dir/counterparties`` and return it.

    An unreadable document produces no rows, even if it starts with valid records. The entire document
    goes to ``output_dir/quarantine``.
    """
    require_disjoint_paths(spark, output_dir, documents_path)
    with cached(COUNTERPARTY_DOCUMENTS.read(spark, documents_path)) as parsed_df:
        tables = {
            "counterparties": to_typed_counterparties(parsed_df),
            "quarantine": filter_unreadable(parsed_df),
        }
        return write_tables(output_dir, tables)["counterparties"]


def flatten_counterparty_documents(
    spark: SparkSession, documents_path: str, output_dir: str
) -> DataFrame:
    """Flatten XML files into the feeds ``output_dir/counterparty`` and ``output_dir/rating``, and return the lines.

    Unreadable documents go to ``output_dir/quarantine``. Records that cannot be written as unquoted lines go to
    ``output_dir/quarantined_records``.
    """
    require_disjoint_paths(spark, output_dir, documents_path)
    with cached(COUNTERPARTY_DOCUMENTS.read(spark, documents_path)) as parsed_df:
        records_df = to_delimited_records(extract_counterparty_elements(parsed_df))
        rejects = {
            "quarantine": filter_unreadable(parsed_df),
            "quarantined_records": records_df.filter(F.isnotnull("reason")),
        }

        def write_feed(target: str) -> DataFrame:
            valid_df = records_df.filter(
                F.isnull("reason") & (F.col("target") == target)
            )
            return write_lines(valid_df, "line", f"{output_dir}/{target}").select(
                F.lit(target).alias("target"), "line"
            )

        counterparties_df, ratings_df, _ = run_concurrently(
            spark,
            [
                partial(write_feed, "counterparty"),
                partial(write_feed, "rating"),
                partial(write_tables, output_dir, rejects),
            ],
        )
    return counterparties_df.unionByName(ratings_df)


def counterparty_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the delivered counterparties as XML documents and return their contents, one row per rating."""
    input_paths = get_archive_paths(data_dir, *COUNTERPARTY_FEEDS)
    return export_counterparty_documents(
        spark, *input_paths, create_scratch_folder(spark, "documents")
    )


def received_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the received documents in place as typed, nested counterparty records."""
    return to_typed_counterparties(COUNTERPARTY_DOCUMENTS.load(spark, data_dir)).drop(
        "received_at"
    )


def counterparty_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the received documents and return one row per rating, keeping counterparties without ratings."""
    loaded_df = load_counterparty_documents(
        spark,
        COUNTERPARTY_DOCUMENTS.path(data_dir),
        create_scratch_folder(spark, "loaded"),
    )
    return unnest(loaded_df, "ratings", "rating", "rating_position").select(
        "file_name", "position", "rating_position", "id", "name", "type", "rating.*"
    )


def documents_to_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the received documents into the two semicolon-delimited feeds that the export reads."""
    output_dir = create_scratch_folder(spark, "flattened")
    return flatten_counterparty_documents(
        spark, COUNTERPARTY_DOCUMENTS.path(data_dir), output_dir
    )


def refreshed_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rating list of every received counterparty element with the delivered ratings."""
    elements_df = extract_counterparty_elements(
        COUNTERPARTY_DOCUMENTS.load(spark, data_dir)
    )
    delivered_ratings = Children(
        RATING_LINES.load(spark, data_dir), "counterparty_id", RATING_LINES.fields[1:]
    )
    counterparties_df = materialize(
        elements_df.withColumn("old_count", F.size("ratings").cast("bigint")),
        "elements",
    )
    return nest_join(
        counterparties_df,
        "id",
        {"ratings": delivered_ratings.rendered(render_fields, ";")},
    ).select(
        "file_name",
        "position",
        "id",
        "name",
        "type",
        "old_count",
        F.size("ratings").cast("bigint").alias("new_count"),
        render_list("ratings").alias("ratings"),
    )
