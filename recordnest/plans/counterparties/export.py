"""Export each counterparty as one line of XML, and import such an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTY_FEEDS, COUNTERPARTY_LINES, RATING_LINES
from recordnest.execution import cached
from recordnest.functions.values import empty_if_null
from recordnest.plans.counterparties.fragments import (
    counterparty_fragments,
    fragment_columns,
    render_paged_fragments,
    parse_fragments,
)
from recordnest.plans.intake import get_archive_paths, intake, text_files
from recordnest.sinks.files import write_lines, write_tables
from recordnest.sources.documents import filter_readable, filter_unreadable
from recordnest.sources.files import read_lines
from recordnest.storage import require_disjoint_paths, create_scratch_folder

IMPORTED_RATINGS_TYPE = (
    "array<struct<type: string, grade: string, valid_from: string, valid_till: string>>"
)


def export_counterparties(
    spark: SparkSession,
    counterparties_path: str,
    ratings_path: str,
    output: str,
    strict: bool = False,
    files: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Export counterparty and rating files to ``output/fragments`` and return the written fragments.

    Invalid lines go to ``output/quarantine``; with ``strict`` the first one fails the job instead.
    ``files`` sets the number of output files. A rerun overwrites the export.

    A line cannot exceed 2 GB (about ten million ratings); the job fails and reports an id over that limit.
    Setting ``page_size`` avoids the limit by splitting each counterparty into numbered lines with at most
    that many ratings each.
    """
    paths = {COUNTERPARTY_LINES: counterparties_path, RATING_LINES: ratings_path}
    with intake(spark, paths, output, strict) as records:
        fragments = (
            counterparty_fragments(*records)
            if page_size is None
            else render_paged_fragments(*records, page_size)
        )
        written = write_lines(fragments, "xml", f"{output}/fragments", files)
    return written.select(fragment_columns(paged=page_size is not None))


def import_counterparty_fragments(
    spark: SparkSession, fragments_path: str, output: str
) -> DataFrame:
    """Import an export into the nested table ``output/counterparties`` and return the table.

    The export has no root element, so each line is parsed independently. Malformed lines go to
    ``output/quarantine``. Each record has a ``page`` and ``page_count``, both 1 if the export was not paginated.
    """
    require_disjoint_paths(spark, output, fragments_path)
    with cached(parse_fragments(read_lines(spark, fragments_path))) as parsed:
        ratings = (
            empty_if_null("content.ratings.rating")
            .cast(IMPORTED_RATINGS_TYPE)
            .alias("ratings")
        )
        page_columns = ["content.page", F.col("content.pageCount").alias("page_count")]
        records = (
            filter_readable(parsed)
            .select(
                "content.id", "content.name", "content.type", *page_columns, ratings
            )
            .fillna(1)
        )
        return write_tables(
            output, {"counterparties": records, "quarantine": filter_unreadable(parsed)}
        )["counterparties"]


def counterparty_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every delivered counterparty line as one XML fragment with its ratings."""
    input_paths = text_files(spark, data_dir, *COUNTERPARTY_FEEDS)
    return export_counterparties(
        spark, *input_paths, create_scratch_folder(spark, "export")
    )


def counterparty_xml_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Export the counterparties as paginated XML, for rating lists too large for one line."""
    input_paths = get_archive_paths(data_dir, *COUNTERPARTY_FEEDS)
    return export_counterparties(
        spark, *input_paths, create_scratch_folder(spark, "export"), page_size=page_size
    )


def xml_fragment_reimport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the counterparties through the XML export and return the nested records a consumer would get."""
    export_dir = create_scratch_folder(spark, "export")
    export_counterparties(
        spark, *get_archive_paths(data_dir, *COUNTERPARTY_FEEDS), export_dir
    )
    imported = import_counterparty_fragments(
        spark, f"{export_dir}/fragments", create_scratch_folder(spark, "reimport")
    )
    return imported.drop("page", "page_count")
