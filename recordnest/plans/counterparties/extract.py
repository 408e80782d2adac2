"""Sample the stored tables for trial runs, preserving referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTIES, LOANS, RATINGS
from recordnest.operators.keyed import semi_join
from recordnest.operators.stack import union_with_labels
from recordnest.sinks.files import write_tables
from recordnest.sources.tables import PARQUET_SUFFIX
from recordnest.storage import require_disjoint_paths, create_scratch_folder

ROW_COUNT_COLUMNS = {
    COUNTERPARTIES: "parent_rows",
    RATINGS: "rating_rows",
    LOANS: "loan_rows",
}
HASH_RANGE = 2**30


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return a hash-based sampling predicate that selects the same keys in every table and every run."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(HASH_RANGE)) < fraction * HASH_RANGE
    )


def extract_counterparties(
    spark: SparkSession,
    data_dir: str,
    output: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Copy a ``fraction`` of the counterparties, with all their ratings and loans, to the data directory ``output``.

    Returns the row count of each sampled id in the three tables. Every table is filtered at the scan, so only
    sampled rows reach the semi join that drops orphaned child rows.
    """
    require_disjoint_paths(
        spark, output, *[table.path(data_dir) for table in ROW_COUNT_COLUMNS]
    )
    in_sample = is_sampled("counterparty_id", fraction, seed)
    parents, *children = [
        table.load(spark, data_dir).filter(in_sample) for table in ROW_COUNT_COLUMNS
    ]
    samples = [parents, *[semi_join(df, parents, "counterparty_id") for df in children]]
    written = write_tables(
        output,
        {
            table.name + PARQUET_SUFFIX: df
            for table, df in zip(ROW_COUNT_COLUMNS, samples)
        },
    )
    counts = [
        F.count_if(F.col("counts_as") == name).alias(name)
        for name in ROW_COUNT_COLUMNS.values()
    ]
    return (
        union_with_labels(
            "counts_as", dict(zip(ROW_COUNT_COLUMNS.values(), written.values()))
        )
        .groupBy("counterparty_id")
        .agg(*counts)
    )


def sample_parents_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of the counterparties with all their ratings and loans."""
    return extract_counterparties(
        spark, data_dir, create_scratch_folder(spark, "extract")
    )
