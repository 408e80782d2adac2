"""Keep the stored counterparty register in sync with incoming deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import (
    COUNTERPARTIES,
    COUNTERPARTY_DOCUMENTS,
    COUNTERPARTY_LINES,
)
from recordnest.operators.groups import OrderedGroups, WindowCalculation
from recordnest.operators.keyed import max_row_per_key
from recordnest.plans.counterparties.documents import extract_counterparty_elements
from recordnest.plans.counterparties.fragments import COUNTERPARTY_TAGS
from recordnest.plans.intake import intake
from recordnest.sinks.commits import Commits, union_with_previous
from recordnest.sinks.files import write_table
from recordnest.storage import require_disjoint_paths, create_scratch_folder

ATTRIBUTE_COLUMNS = ["counterparty_name", "counterparty_type"]


def merge_register(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest delivery per id, falling back to a stored row. Ties go to the greatest name and type.

    ``action`` is ``insert``, ``update`` or ``keep``, relative to ``stored``. ``received_at`` is the timestamp
    of the selected delivery, or null if the id has none.
    """
    candidates = (
        incoming.unionByName(stored, allowMissingColumns=True)
        .groupBy("counterparty_id", *ATTRIBUTE_COLUMNS)
        .agg(
            F.max("received_at").alias("received_at"),
            F.bool_or(F.isnull("received_at")).alias("is_stored"),
        )
    )
    latest = candidates.groupBy("counterparty_id").agg(
        F.max(F.struct("received_at", *ATTRIBUTE_COLUMNS, "is_stored")).alias("winner"),
        F.bool_or("is_stored").alias("id_is_stored"),
    )
    action = (
        F.when(F.col("winner.is_stored"), "keep")
        .when(F.col("id_is_stored"), "update")
        .otherwise("insert")
    )
    attributes = [f"winner.{name}" for name in ATTRIBUTE_COLUMNS]
    return latest.select(
        "counterparty_id", *attributes, action.alias("action"), "winner.received_at"
    )


def build_version_history(incoming: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a delivery changes an id's name or type.

    Each version runs from its own delivery time until the next version's, so there are no gaps or overlaps.
    """
    groups = OrderedGroups.of(incoming, "counterparty_id", ["received_at"])
    deduplicated = groups.settled(
        max_row_per_key(incoming, ["counterparty_id", "received_at"])
    )
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    with_previous = groups.with_running(
        deduplicated, {"before": WindowCalculation.previous(attributes)}
    )
    changes = groups.settled(
        with_previous.filter(~attributes.eqNullSafe(F.col("before"))).drop("before")
    )
    window_calculations = {
        "earlier": WindowCalculation.offset(),
        "known_until": WindowCalculation.following(F.col("received_at")),
    }
    versions = groups.with_running(changes, window_calculations)
    return versions.select(
        "counterparty_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        *ATTRIBUTE_COLUMNS,
        F.col("received_at").alias("known_from"),
        "known_until",
    )


def diff_register(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each id's latest XML element with its stored rows, using null-safe equality.

    Both sides are unioned and aggregated by (id, name, type), then (id, name), then id. This counts the stored
    rows that match the latest element at each level, and avoids a join that could skew on a hot id.
    """
    arrival = F.struct("received_at", "file_name", "position").alias("arrival")
    incoming = elements.filter(F.isnotnull("id")).select("id", "name", "type", arrival)
    latest = (
        incoming.unionByName(
            stored.withColumnsRenamed(COUNTERPARTY_TAGS), allowMissingColumns=True
        )
        .groupBy("id", "name", "type")
        .agg(
            F.max("arrival").alias("arrival"),
            F.count_if(F.isnull("arrival")).alias("equal_rows"),
        )
        .groupBy("id", "name")
        .agg(
            F.max(F.struct("arrival", "type", "equal_rows")).alias("best"),
            F.sum("equal_rows").alias("name_rows"),
        )
        .groupBy("id")
        .agg(
            F.max(F.struct("best.*", "name", "name_rows")).alias("best"),
            F.sum("name_rows").alias("stored_rows"),
        )
    )
    status = (
        F.when(F.isnull("best.arrival"), "only_stored")
        .when(F.col("stored_rows") == 0, "only_documents")
        .when(F.col("best.equal_rows") > 0, "same")
        .when(F.col("best.name_rows") > 0, "type_differs")
        .otherwise("name_differs")
    )
    return latest.select(
        F.col("id").alias("counterparty_id"),
        status.alias("status"),
        *[
            F.when(F.isnotnull("best.arrival"), F.col("best")[tag]).alias(
                f"document_{tag}"
            )
            for tag in ("name", "type")
        ],
        "stored_rows",
    )


def upsert_counterparties(
    spark: SparkSession, register_path: str, counterparties_path: str, output: str
) -> DataFrame:
    """Merge counterparty files with the table at ``register_path`` and return the merged register.

    The result is a new commit in ``output``, so an interrupted run leaves the previous commit current; read it
    with ``Commits(spark, output).read_latest("counterparties")``. It includes the deliveries of previous runs.
    The upsert is idempotent and independent of delivery order. Invalid lines go to ``output/quarantine``.
    """
    require_disjoint_paths(spark, output, register_path)
    commit_log = Commits(spark, output)
    with intake(
        spark, {COUNTERPARTY_LINES: counterparties_path}, output, dated=True
    ) as (records,):
        deliveries = union_with_previous(
            records, commit_log.read_latest("counterparties")
        ).filter(F.isnotnull("received_at"))
        merged = merge_register(COUNTERPARTIES.read(spark, register_path), deliveries)
        return commit_log.append({"counterparties": merged})["counterparties"]


def record_counterparty_history(
    spark: SparkSession, counterparties_path: str, output: str
) -> DataFrame:
    """Build the version history from counterparty files, write it to ``output/history`` and return it."""
    with intake(
        spark, {COUNTERPARTY_LINES: counterparties_path}, output, dated=True
    ) as (records,):
        return write_table(build_version_history(records), f"{output}/history")


def counterparty_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered counterparties into the register, leaving one current record per id."""
    input_paths = COUNTERPARTIES.path(data_dir), COUNTERPARTY_LINES.path(data_dir)
    return upsert_counterparties(
        spark, *input_paths, create_scratch_folder(spark, "register")
    ).drop("received_at")


def counterparty_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of names and types from successive deliveries, with each version's effective period."""
    return record_counterparty_history(
        spark,
        COUNTERPARTY_LINES.path(data_dir),
        create_scratch_folder(spark, "history"),
    )


def documents_register_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counterparties received as XML with the register."""
    elements = extract_counterparty_elements(
        COUNTERPARTY_DOCUMENTS.load(spark, data_dir)
    )
    return diff_register(elements, COUNTERPARTIES.load(spark, data_dir))
