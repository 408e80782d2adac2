"""Helpers for building small inputs and comparing results."""

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from recordnest.sources.files import DOCUMENTS_SCHEMA, LINES_SCHEMA


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def frozen(value: object) -> object:
    """Recursively convert records and lists to tuples so rows are hashable and comparable."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [frozen(row) for row in df.toArrow().to_pylist()]


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that two multisets of rows match, comparing float columns with a tolerance and others exactly."""

    def split_floats(rows: Iterable) -> list[tuple[tuple, list[float]]]:
        parts = [
            (
                tuple(v for v in row if not isinstance(v, float)),
                [v for v in row if isinstance(v, float)],
            )
            for row in map(frozen, rows)
        ]
        return sorted(parts, key=lambda part: (hash(part[0]), part[1]))

    actual_rows = split_floats(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = split_floats(expected)
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"surplus: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"[:2000]
    for (row, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        pairs = zip(actual_floats, expected_floats, strict=True)
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in pairs), (
            row,
            actual_floats,
            expected_floats,
        )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [frozen(row) for row in connect_duckdb(data_dir).sql(sql).fetchall()]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    expected_schema = from_arrow_schema(pa.table(expected.limit(0)).schema)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df, expected.fetchall())


def lines(spark: SparkSession, *raw_lines: str) -> DataFrame:
    return spark.createDataFrame(
        [("feed.csv", utc(2025, 1, 10), line) for line in raw_lines], LINES_SCHEMA
    )


def documents(spark: SparkSession, *texts: str) -> DataFrame:
    rows = [(f"{i}.xml", utc(2025, 1, 10), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], *texts: str | None
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [value for (value,) in collect_rows(df.select(column_fn(df["text"])))]


def read_output_lines(output_dir: str) -> list[str]:
    """Return the sorted lines from the part files of a text output, without using Spark."""
    return sorted(
        line
        for part in Path(output_dir).glob("part-*")
        for line in part.read_text("utf-8").split("\n")[:-1]
    )


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_plan(df).partition("== Initial Plan ==")[0]
