"""Filter full documents using keep/drop verdicts computed on a narrow projection.

The document key is ``doc_id`` plus a hash of the text, which distinguishes rows with null or non-unique
ids. Rows that match on both are duplicates of the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")
# Maximum number of fixed-width rows to broadcast to avoid shuffling the full texts.
BROADCAST_ROWS = 500_000


def document_key_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` expressions that form the document key."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def document_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Build a null-safe join condition between full documents and a DataFrame with the document key columns."""
    return docs["doc_id"].eqNullSafe(keyed_df["doc_id"]) & (
        F.xxhash64(docs["text"]) == keyed_df["text_hash"]
    )


def document_sort_key() -> Column:
    """Return the document key as a struct that sorts by ``doc_id``, nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents whose ``verdicts`` are all rejections. Keep all other rows, including duplicates.

    Only rejected keys are joined, using a broadcast join if there are few and a balanced sort-merge join otherwise.
    """
    doc_verdicts = verdicts.groupBy(*DOCUMENT_KEY).agg(F.max("kept").alias("kept"))
    rejected = materialize(doc_verdicts.filter(~F.col("kept")).drop("kept"), "rejected")
    rejected = rejected.hint(
        "broadcast" if rejected.count() <= BROADCAST_ROWS else "merge"
    )
    return docs.join(rejected, document_join_condition(docs, rejected), "left_anti")


def select_kept_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``verdicts``, deduplicated and with all their columns.

    ``verdicts`` must have one row per row of ``docs``, including its :func:`document_key_columns`. Only rejected
    or duplicate keys are joined, using a broadcast join if there are few and a balanced sort-merge join otherwise.
    """
    doc_verdicts = verdicts.groupBy(*DOCUMENT_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = materialize(
        doc_verdicts.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows"),
        "exceptions",
    )
    flagged_count, duplicate_key_count = flagged_keys.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    flagged_keys = flagged_keys.hint(
        "broadcast" if flagged_count <= BROADCAST_ROWS else "merge"
    )
    join_condition = document_join_condition(docs, flagged_keys)
    unique_docs = docs.join(flagged_keys, join_condition, "left_anti")
    if not duplicate_key_count:
        return unique_docs
    duplicate_docs = docs.join(
        flagged_keys, join_condition & flagged_keys["kept"], "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
