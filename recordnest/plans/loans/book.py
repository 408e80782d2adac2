"""The loan book. Its tables store every version of a row; reports use the latest one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import DRAWINGS, LOANS
from recordnest.functions.rendering import (
    BRACKETS,
    PARENTHESES,
    RecordStyle,
    render_record,
)
from recordnest.operators.keyed import max_row_per_key

MONEY_LABELS = dict.fromkeys(["commitment", "undrawn", "outstanding"], "Money")


def current_loans(loans: DataFrame) -> DataFrame:
    """Return the latest row per loan by ``received_at``, breaking ties by the highest remaining column values."""
    return max_row_per_key(loans, "loan_id", ["received_at"])


def current_drawings(drawings: DataFrame) -> DataFrame:
    """Return the latest row per drawing by ``received_at``, breaking ties by the highest remaining column values."""
    return max_row_per_key(drawings, "drawing_id", ["received_at"])


def _render_listing(
    current_df: DataFrame, key: str, label: str, style: RecordStyle
) -> DataFrame:
    records = current_df.drop("received_at")
    line = render_record(
        F.struct(*records.columns), records.schema, label, style, MONEY_LABELS
    )
    return records.select(key, line.alias("line"))


def loan_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each current loan as one human-readable line, ``Loan(loan_id=1, ...)``."""
    return _render_listing(
        current_loans(LOANS.load(spark, data_dir)), "loan_id", "Loan", PARENTHESES
    )


def drawing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each current drawing as one compact line, ``Drawing[drawing_id=1,...]``."""
    return _render_listing(
        current_drawings(DRAWINGS.load(spark, data_dir)),
        "drawing_id",
        "Drawing",
        BRACKETS,
    )
