"""Import counterparty and loan documents as one delivery, accepting only records that pass validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import (
    CODE_LISTS,
    COUNTERPARTIES,
    COUNTERPARTY_DOCUMENTS,
    LOAN_DOCUMENTS,
)
from recordnest.execution import cached, materialize
from recordnest.operators.keyed import max_row_per_key, lookup_join
from recordnest.operators.stack import union_with_labels
from recordnest.plans.counterparties.documents import to_typed_counterparties
from recordnest.plans.loans.documents import extract_loans
from recordnest.sinks.commits import Commits
from recordnest.sources.code_lists import check_codes, extract_codes
from recordnest.sources.documents import filter_unreadable
from recordnest.storage import require_disjoint_paths, create_scratch_folder

ACCEPTED = "accepted"
UNKNOWN_CODE = "unknown_code"


def _validate_codes(
    records: DataFrame, key: str, values_by_domain: dict[str, Column], codes: DataFrame
) -> DataFrame:
    """Validate each record's codes and add a ``verdict``. ``values_by_domain`` holds the array columns to check."""
    domain_map = F.create_map(
        *[
            expr
            for domain, values in values_by_domain.items()
            for expr in (F.lit(domain), F.array_distinct(values))
        ]
    )
    record_codes = records.select(key, F.explode(domain_map).alias("domain", "codes"))
    record_codes = record_codes.select(
        key, "domain", F.explode(F.array_compact("codes")).alias("code")
    )
    unknown_codes = check_codes(record_codes, "code", codes, F.col("domain")).filter(
        ~F.col("is_known")
    )
    failures = unknown_codes.select(
        key, F.lit(UNKNOWN_CODE).alias("verdict")
    ).distinct()
    return records.join(failures, key, "left").fillna(ACCEPTED, ["verdict"])


def validate_counterparties(counterparties: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the latest counterparty per id, with a ``verdict`` from validating its type, rating agencies and grades."""
    latest = max_row_per_key(
        counterparties.filter(F.isnotnull("id")),
        "id",
        ["received_at", "file_name", "position"],
    )
    values_by_domain = {
        "counterparty_type": F.array("type"),
        "rating_type": F.col("ratings.rating_type"),
        "grade": F.col("ratings.grade"),
    }
    return _validate_codes(
        materialize(latest, "counterparties"), "id", values_by_domain, codes
    )


def validate_loans(
    loans: DataFrame,
    codes: DataFrame,
    counterparties: DataFrame,
    counterparty_master: DataFrame,
) -> DataFrame:
    """Return the latest loan per id, with a ``verdict`` from validating its currencies and then its borrower.

    The borrower must exist in the validated ``counterparties`` or in ``counterparty_master``, and must not be
    rejected in ``counterparties``.
    """
    latest = max_row_per_key(
        loans.filter(F.isnotnull("loan_id")), "loan_id", ["received_at", "file_name"]
    )
    currencies = F.concat(
        F.array("commitment.currency", "undrawn.currency"),
        "drawings.outstanding.currency",
    )
    borrowers = (
        counterparties.select(
            F.col("id").alias("counterparty_id"),
            (F.col("verdict") != ACCEPTED).alias("is_refused"),
        )
        .union(counterparty_master.select("counterparty_id", F.lit(False)))
        .groupBy("counterparty_id")
        .agg(F.bool_or("is_refused").alias("is_refused"))
    )
    verdict = (
        F.when(F.col("verdict") != ACCEPTED, F.col("verdict"))
        .when(F.col("is_refused"), "borrower_refused")
        .when(F.isnull("is_refused"), "borrower_unknown")
        .otherwise(ACCEPTED)
    )
    checked_loans = _validate_codes(
        materialize(latest, "loans"), "loan_id", {"currency": currencies}, codes
    )
    return (
        lookup_join(checked_loans, borrowers, "counterparty_id")
        .withColumn("verdict", verdict)
        .drop("is_refused")
    )


def _summarize_verdicts(records: DataFrame, key: str, children_col: str) -> DataFrame:
    child_count = F.size(children_col).cast("bigint").alias("child_count")
    return records.select(
        F.col(key).cast("string").alias("id"), "file_name", child_count, "verdict"
    )


def _get_quarantine_rows(parsed: DataFrame, records: DataFrame, key: str) -> DataFrame:
    lineage_cols = [
        name
        for name in ("file_name", "received_at", "position")
        if name in records.columns
    ]
    missing_id_rows = records.filter(F.isnull(key)).select(
        *lineage_cols, F.lit("missing_id").alias("reason")
    )
    return filter_unreadable(parsed).unionByName(
        missing_id_rows, allowMissingColumns=True
    )


def import_delivery(
    spark: SparkSession,
    counterparties_path: str,
    loans_path: str,
    code_lists_path: str,
    master_path: str,
    output: str,
) -> DataFrame:
    """Import counterparty and loan XML files, and return the validation result for the latest record per id.

    Accepted records are written to the nested tables ``counterparties`` and ``loans``. Unreadable documents, records
    without an id and rejected records go to ``quarantine`` with their file name and reason. All tables are replaced
    in one atomic commit, so an interrupted run updates all or none; read them with ``Commits(spark, output).read_latest``.
    """
    require_disjoint_paths(
        spark, output, counterparties_path, loans_path, code_lists_path, master_path
    )
    codes = materialize(extract_codes(CODE_LISTS.read(spark, code_lists_path)), "codes")
    with (
        cached(
            COUNTERPARTY_DOCUMENTS.read(spark, counterparties_path)
        ) as counterparty_documents,
        cached(LOAN_DOCUMENTS.read(spark, loans_path)) as loan_documents,
        Commits(spark, output).transaction() as write,
    ):
        counterparty_records = to_typed_counterparties(counterparty_documents)
        loan_records = extract_loans(loan_documents)
        counterparties = materialize(
            validate_counterparties(counterparty_records, codes), "judged"
        )
        loans = materialize(
            validate_loans(
                loan_records,
                codes,
                counterparties,
                COUNTERPARTIES.read(spark, master_path),
            ),
            "judged",
        )
        summaries = {
            "counterparty": _summarize_verdicts(counterparties, "id", "ratings"),
            "loan": _summarize_verdicts(loans, "loan_id", "drawings"),
        }
        malformed = {
            "counterparty": _get_quarantine_rows(
                counterparty_documents, counterparty_records, "id"
            ),
            "loan": _get_quarantine_rows(loan_documents, loan_records, "loan_id"),
        }
        verdicts = union_with_labels("kind", summaries)
        is_accepted = F.col("verdict") == ACCEPTED
        rejected = verdicts.filter(~is_accepted).select(
            "kind", "id", "file_name", F.col("verdict").alias("reason")
        )
        tables = {
            "counterparties": counterparties.filter(is_accepted).drop("verdict"),
            "loans": loans.filter(is_accepted).drop("verdict"),
            "quarantine": union_with_labels("kind", malformed).unionByName(
                rejected, allowMissingColumns=True
            ),
            "verdicts": verdicts,
        }
        return write(tables)["verdicts"]


def xml_delivery_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the received documents as one delivery, rejecting unknown codes and loans without a valid borrower."""
    input_paths = [
        source.path(data_dir)
        for source in (
            COUNTERPARTY_DOCUMENTS,
            LOAN_DOCUMENTS,
            CODE_LISTS,
            COUNTERPARTIES,
        )
    ]
    return import_delivery(
        spark, *input_paths, create_scratch_folder(spark, "delivery")
    )
