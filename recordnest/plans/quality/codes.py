"""Validate stored values against the reference code lists."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import CODE_LISTS, COUNTERPARTIES, DRAWINGS, LOANS, RATINGS
from recordnest.sources.code_lists import check_codes, extract_codes
from recordnest.sources.files import unpack_documents

# Maps each table's coded columns to their code list domains.
CODED_COLUMNS = {
    COUNTERPARTIES: {"counterparty_type": "counterparty_type"},
    RATINGS: {"rating_type": "rating_type", "grade": "grade"},
    LOANS: {"commitment.currency": "currency"},
    DRAWINGS: {"outstanding.currency": "currency"},
}


def unpivot_coded_columns(
    df: DataFrame, table_name: str, domains: Mapping[str, str]
) -> DataFrame:
    """Unpivot a table's coded columns into ``field``, ``domain`` and ``code`` in one scan, dropping null codes."""
    code_structs = [
        F.struct(
            F.lit(f"{table_name}.{column}").alias("field"),
            F.lit(domain).alias("domain"),
            F.col(column).alias("code"),
        )
        for column, domain in domains.items()
    ]
    return df.select(F.inline(F.array(*code_structs))).filter(F.isnotnull("code"))


def check_column(
    spark: SparkSession, table_path: str, column: str, code_lists_path: str, domain: str
) -> DataFrame:
    """Flag whether each row of a Parquet table has a ``column`` value in the XML code list for ``domain``."""
    return check_codes(
        spark.read.parquet(table_path),
        column,
        extract_codes(CODE_LISTS.read(spark, code_lists_path)),
        domain,
    )


def code_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the counterparties whose type is not in the code list."""
    code_lists_path = unpack_documents(spark, CODE_LISTS.path(data_dir))
    checked = check_column(
        spark,
        COUNTERPARTIES.path(data_dir),
        "counterparty_type",
        code_lists_path,
        "counterparty_type",
    )
    return checked.select("counterparty_id", "counterparty_type", "is_known")


def unknown_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unknown code in the stored tables, to show which codes or lists need fixing."""
    unpivoted_dfs = [
        unpivot_coded_columns(
            table.load(spark, data_dir), table.name, CODED_COLUMNS[table]
        )
        for table in CODED_COLUMNS
    ]
    code_values = reduce(DataFrame.unionByName, unpivoted_dfs)
    counts = code_values.groupBy("field", "domain", "code").agg(
        F.count("*").alias("row_count")
    )
    checked = check_codes(
        counts, "code", extract_codes(CODE_LISTS.load(spark, data_dir)), F.col("domain")
    )
    return checked.filter(~F.col("is_known")).select("field", "code", "row_count")
