"""Export counterparty changes incrementally and merge them into an existing export."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTY_FEEDS, COUNTERPARTY_LINES, RATING_LINES
from recordnest.execution import materialize, run_concurrently
from recordnest.operators.keyed import lookup_join, semi_join
from recordnest.plans.counterparties.fragments import (
    counterparty_fragments,
    fragment_columns,
)
from recordnest.plans.intake import get_archive_paths, intake
from recordnest.sinks.files import read_written_lines, write_lines
from recordnest.storage import require_disjoint_paths, create_scratch_folder

LAST_EXPORT = datetime(2025, 12, 1, tzinfo=UTC)


def export_counterparty_changes(
    spark: SparkSession,
    counterparties_path: str,
    ratings_path: str,
    output_dir: str,
    since: datetime,
) -> DataFrame:
    """Export only the ids with a line delivered at or after ``since``, each with all its ratings.

    Upserting these ids into the export made at ``since`` gives the full export. Each cutoff has its own
    directory, ``output_dir/since-TIME``, so earlier exports are preserved. A naive datetime is treated as UTC.
    """
    since = since.astimezone(UTC) if since.tzinfo else since.replace(tzinfo=UTC)
    export_dir = f"{output_dir}/since-{since:%Y%m%dT%H%M%S.%f}Z"
    paths = {COUNTERPARTY_LINES: counterparties_path, RATING_LINES: ratings_path}
    with intake(spark, paths, export_dir, dated=True) as input_dfs:
        changed_id_dfs = [
            df.filter(F.col("received_at") >= since).select("counterparty_id")
            for df in input_dfs
        ]
        affected_dfs = [
            semi_join(df, DataFrame.union(*changed_id_dfs), "counterparty_id")
            for df in input_dfs
        ]
        materialized_dfs = run_concurrently(
            spark, [partial(materialize, df, "touched") for df in affected_dfs]
        )
        fragments_df = counterparty_fragments(*materialized_dfs)
        return write_lines(fragments_df, "xml", f"{export_dir}/fragments").select(
            fragment_columns()
        )


def apply_counterparty_changes(
    spark: SparkSession, fragments_dir: str, changes_dir: str, output_dir: str
) -> DataFrame:
    """Upsert changes into an export by id and write the result to ``output_dir/fragments``.

    ``fragments_dir`` and ``changes_dir`` contain the lines written by the full and incremental exports.
    """
    require_disjoint_paths(spark, output_dir, fragments_dir, changes_dir)
    existing_df = read_written_lines(spark, fragments_dir, "xml").select(
        fragment_columns()
    )
    changes_df = read_written_lines(spark, changes_dir, "xml").select(
        fragment_columns()
    )
    unchanged_df = lookup_join(
        existing_df, changes_df.select("id").distinct(), "id", "left_anti"
    )
    return write_lines(
        unchanged_df.unionByName(changes_df), "xml", f"{output_dir}/fragments"
    ).select(fragment_columns())


def counterparty_delta_export(
    spark: SparkSession, data_dir: str, since: datetime = LAST_EXPORT
) -> DataFrame:
    """Export the counterparties updated since the last export, each with its complete rating list."""
    input_paths = get_archive_paths(data_dir, *COUNTERPARTY_FEEDS)
    return export_counterparty_changes(
        spark, *input_paths, create_scratch_folder(spark, "changes"), since
    ).select("id", "xml")
