"""XML import and export of loans: each ``loan`` element contains its monetary amounts and drawings."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import DRAWINGS, LOAN_DOCUMENTS, LOANS
from recordnest.execution import cached, materialize, run_concurrently
from recordnest.functions.values import empty_if_null
from recordnest.functions.xml_writing import (
    extract_first_text,
    has_forbidden_character,
    render_xml_elements,
    xml_fragment,
)
from recordnest.operators.keyed import max_row_per_key, lookup_join, anti_join
from recordnest.operators.nest import Children, nest_in_parts, nest_join, unnest
from recordnest.plans.loans.book import current_drawings, current_loans
from recordnest.sinks.commits import Commits, union_with_previous
from recordnest.sinks.files import (
    XML_DECLARATION,
    build_document_lines,
    write_bundled_documents,
    write_lines,
    write_table,
    write_tables,
)
from recordnest.sources.documents import filter_readable, filter_unreadable
from recordnest.sources.files import read_documents
from recordnest.storage import require_disjoint_paths, create_scratch_folder

# Column name to XML tag, in document order. Misspelled tags are part of the format.
LOAN_TAGS = {
    "loan_id": "id",
    "start_date": "startDate",
    "end_date": "endDate",
    "counterparty_id": "countpartyId",
    "commitment": "committment",
    "undrawn": "undrawn",
}
DRAWING_TAGS = {
    "drawing_id": "id",
    "outstanding": "outstanding",
    "start_date": "startDate",
    "end_date": "endDate",
}


def _render_drawing_elements(drawings: DataFrame) -> Children:
    children = Children(
        drawings.withColumnsRenamed(DRAWING_TAGS),
        "loan_id",
        list(DRAWING_TAGS.values()),
    )
    return children.rendered(xml_fragment, "drawing").joined()


def _render_loan_element(nested: DataFrame) -> Column:
    tags = [*LOAN_TAGS.values(), "drawings"]
    return xml_fragment(
        F.struct(*tags),
        nested.select(tags).schema,
        LOAN_DOCUMENTS.root,
        rendered=["drawings"],
    )


def render_loan_fragments(loans: DataFrame, drawings: DataFrame) -> DataFrame:
    """Render each current loan with its current drawings as a single-line fragment in the ``xml`` column."""
    elements = replace(
        _render_drawing_elements(current_drawings(drawings)),
        sample_from=_render_drawing_elements(drawings).rows,
    )
    parents = current_loans(loans).withColumnsRenamed(LOAN_TAGS)
    nested = nest_join(parents, "id", {"drawings": elements}, unique_parents=True)
    return nested.select(
        F.col("id").alias("loan_id"), _render_loan_element(nested).alias("xml")
    )


def find_unserializable_loans(loans: DataFrame, drawings: DataFrame) -> DataFrame:
    """Return the current loans whose fields or drawings cannot be serialized to XML, each with a ``reason``."""

    def find_errors(df: DataFrame, *text_cols: str) -> DataFrame:
        reason = F.when(
            has_forbidden_character(F.concat_ws("", *text_cols)), "forbidden_in_xml"
        )
        for date_col in ("start_date", "end_date"):
            reason = reason.when(
                ~F.year(date_col).between(1, 9999), "year_out_of_range"
            )
        return df.select("loan_id", reason.alias("reason")).dropna()

    loan_errors = find_errors(
        loans, "counterparty_id", "commitment.currency", "undrawn.currency"
    )
    errors = loan_errors.union(find_errors(drawings, "outstanding.currency"))
    return loans.join(
        errors.groupBy("loan_id").agg(F.min("reason").alias("reason")), "loan_id"
    )


def _tags_to_columns(element: Column, tags: Mapping[str, str]) -> list[Column]:
    return [element[tag].alias(column) for column, tag in tags.items()]


def extract_loans(parsed: DataFrame) -> DataFrame:
    """Map each readable document to the loan table schema, plus a ``drawings`` array in document order."""
    drawings = F.transform(
        "content.drawings.drawing",
        lambda drawing: F.struct(*_tags_to_columns(drawing, DRAWING_TAGS)),
    )
    loan_cols = _tags_to_columns(F.col("content"), LOAN_TAGS)
    return filter_readable(parsed).select(
        "file_name",
        "received_at",
        *loan_cols,
        empty_if_null(drawings).alias("drawings"),
    )


def upsert_loans(existing_loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the current loans, setting ``origin`` to stored, inserted or replaced."""
    value_cols = [name for name in existing_loans.columns if name != "loan_id"]
    old, new = (
        df.select("loan_id", F.struct(*value_cols).alias(side))
        for side, df in (("old", current_loans(existing_loans)), ("new", updates))
    )
    origin = (
        F.when(F.isnull("new"), "stored")
        .when(F.isnull("old"), "inserted")
        .otherwise("replaced")
    )
    merged = old.join(new, "loan_id", "full").withColumn(
        "loan", F.coalesce("new", "old")
    )
    return merged.select("loan_id", "loan.*", origin.alias("origin"))


def replace_loan_drawings(
    existing_drawings: DataFrame, existing_loans: DataFrame, updates: DataFrame
) -> DataFrame:
    """Replace all drawings of each loan in ``updates`` with its document's; other loans keep their current ones."""
    unchanged_ids = anti_join(
        existing_loans.select("loan_id").distinct(), updates, "loan_id"
    )
    unchanged_drawings = lookup_join(
        current_drawings(existing_drawings), unchanged_ids, "loan_id", "left_semi"
    )
    return unchanged_drawings.unionByName(
        updates.select("loan_id", "received_at", F.inline("drawings"))
    )


def export_loans(
    spark: SparkSession,
    loans_path: str,
    drawings_path: str,
    output: str,
    num_files: int | None = None,
) -> DataFrame:
    """Export the loan and drawing tables to ``output/fragments``, one XML line per loan, and return the fragments.

    A rerun overwrites the export.
    """
    require_disjoint_paths(spark, output, loans_path, drawings_path)
    fragments = render_loan_fragments(
        LOANS.read(spark, loans_path), DRAWINGS.read(spark, drawings_path)
    )
    exported = write_lines(fragments, "xml", f"{output}/fragments", num_files)
    return exported.select(
        extract_first_text(F.col("xml"), "id").cast("bigint").alias("loan_id"), "xml"
    )


def export_loan_documents(
    spark: SparkSession, loans_path: str, drawings_path: str, output: str
) -> DataFrame:
    """Write one XML document per current loan with its current drawings, and return the records read back.

    The documents, named ``loan-ID.xml``, are bundled into Parquet files in ``output/documents``; a loan with very many
    drawings is streamed to a standalone file instead. :func:`load_loan_documents` reads both from that directory.
    Loans with a character or year that cannot be serialized go to ``output/quarantine``. A rerun overwrites both outputs.
    """
    require_disjoint_paths(spark, output, loans_path, drawings_path)
    current_dfs = current_loans(LOANS.read(spark, loans_path)), current_drawings(
        DRAWINGS.read(spark, drawings_path)
    )
    loans, drawings = run_concurrently(
        spark, [partial(materialize, df, "current") for df in current_dfs]
    )
    rejected = write_table(
        find_unserializable_loans(loans, drawings), f"{output}/quarantine"
    )
    parents = loans.join(rejected, "loan_id", "left_anti").withColumnsRenamed(LOAN_TAGS)
    nested, oversized = nest_in_parts(
        parents,
        "id",
        "drawings",
        _render_drawing_elements(drawings),
        unique_parents=True,
    )
    documents = nested.select(
        F.concat(F.lit("loan-"), "id", F.lit(".xml")).alias("file_name"),
        "received_at",
        F.concat(F.lit(f"{XML_DECLARATION}\n"), _render_loan_element(nested)).alias(
            "xml_text"
        ),
    )
    if oversized is not None:
        loan_fields_xml = render_xml_elements(
            F.struct(*LOAN_TAGS.values()), parents.select(*LOAN_TAGS.values()).schema
        )
        prefix = F.concat(F.lit("<loan>"), loan_fields_xml, F.lit("<drawings>"))
        oversized = build_document_lines(
            oversized, prefix, "drawings", "</drawings></loan>"
        )
    write_bundled_documents(documents, f"{output}/documents", oversized)
    return extract_loans(LOAN_DOCUMENTS.read(spark, f"{output}/documents"))


def load_loan_documents(
    spark: SparkSession, documents_path: str, output: str
) -> DataFrame:
    """Load XML files, one loan per file, into the nested table ``output/loans`` and return it.

    Invalid ids, amounts and dates become null. Unreadable documents are written in full to ``output/quarantine``.
    """
    require_disjoint_paths(spark, output, documents_path)
    with cached(LOAN_DOCUMENTS.read(spark, documents_path)) as parsed:
        return write_tables(
            output,
            {"loans": extract_loans(parsed), "quarantine": filter_unreadable(parsed)},
        )["loans"]


def merge_loan_documents(
    spark: SparkSession,
    loans_path: str,
    drawings_path: str,
    documents_path: str,
    output: str,
) -> dict[str, DataFrame]:
    """Upsert XML files into the loan book: a loan's latest document replaces the loan and all its drawings.

    The ``loans`` and ``drawings`` tables are committed atomically to ``output`` and returned, so an interrupted run
    updates both or neither. The commit's ``quarantine`` table holds documents that are unreadable or have no
    valid id. Its ``documents`` table persists the latest document per loan for the next run, which makes the
    merge idempotent and independent of delivery order.
    """
    require_disjoint_paths(spark, output, loans_path, drawings_path, documents_path)
    commit_log = Commits(spark, output)
    existing_loans = LOANS.read(spark, loans_path)
    with commit_log.transaction() as write:
        with cached(
            LOAN_DOCUMENTS.parse(read_documents(spark, documents_path), required="id")
        ) as parsed:
            received = union_with_previous(
                extract_loans(parsed), commit_log.read_latest("documents")
            )
            latest = max_row_per_key(received, "loan_id", ["received_at", "file_name"])
            document_tables = write(
                {"documents": latest, "quarantine": filter_unreadable(parsed)}
            )
        updates = document_tables["documents"]
        merged_tables = {
            "loans": upsert_loans(existing_loans, updates),
            "drawings": replace_loan_drawings(
                DRAWINGS.read(spark, drawings_path), existing_loans, updates
            ),
        }
        return write(merged_tables) | document_tables


def loan_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each current loan as one XML record with its monetary amounts and drawings."""
    return export_loans(
        spark,
        LOANS.path(data_dir),
        DRAWINGS.path(data_dir),
        create_scratch_folder(spark, "export"),
    )


def _explode_drawings(loans: DataFrame, *leading_cols: str) -> DataFrame:
    """Flatten nested loans to one row per drawing, keeping loans without drawings. ``leading_cols`` come first."""

    def flatten_money(path: str, prefix: str) -> list[Column]:
        return [
            F.col(f"{path}.{field}").alias(f"{prefix}_{field}")
            for field in ("amount", "currency")
        ]

    return unnest(loans, "drawings", "drawing", "drawing_position").select(
        *leading_cols,
        "start_date",
        "end_date",
        "counterparty_id",
        *flatten_money("commitment", "commitment"),
        *flatten_money("undrawn", "undrawn"),
        "drawing.drawing_id",
        *flatten_money("drawing.outstanding", "outstanding"),
        F.col("drawing.start_date").alias("drawing_start"),
        F.col("drawing.end_date").alias("drawing_end"),
    )


def exported_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each loan as a complete XML document and return the nested records a consumer would read."""
    input_paths = LOANS.path(data_dir), DRAWINGS.path(data_dir)
    return export_loan_documents(
        spark, *input_paths, create_scratch_folder(spark, "documents")
    ).select(*LOAN_TAGS, "drawings")


def loan_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each loan as a complete XML document and return the exported data, one row per drawing."""
    return _explode_drawings(
        exported_loans(spark, data_dir), "loan_id", "drawing_position"
    )


def loan_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the received loan documents and return one row per drawing, keeping loans without drawings."""
    loans = load_loan_documents(
        spark, LOAN_DOCUMENTS.path(data_dir), create_scratch_folder(spark, "loaded")
    )
    return _explode_drawings(loans, "file_name", "drawing_position", "loan_id")


def loan_documents_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the received documents into the loan book and return its amounts, one row per loan and drawing."""
    input_paths = [
        source.path(data_dir) for source in (LOANS, DRAWINGS, LOAN_DOCUMENTS)
    ]
    tables = merge_loan_documents(
        spark, *input_paths, create_scratch_folder(spark, "book")
    )
    loans = tables["loans"].select(
        "loan_id", "origin", F.col("commitment.amount").alias("commitment_amount")
    )
    drawings = tables["drawings"].select(
        "loan_id", "drawing_id", F.col("outstanding.amount").alias("outstanding_amount")
    )
    # Spark can split the drawings of a skewed loan_id across tasks in an inner join, but not in a left join.
    loans_without_drawings = loans.join(
        drawings.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    return loans.join(drawings, "loan_id").unionByName(
        loans_without_drawings, allowMissingColumns=True
    )
