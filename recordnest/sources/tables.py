"""Parquet tables with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PARQUET_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, stored as ``NAME.parquet`` under ``data_dir``."""
    return f"{data_dir}/{name}{PARQUET_SUFFIX}"


def is_table_path(path: str) -> bool:
    """Check whether a path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(PARQUET_SUFFIX)


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, so reads skip schema inference."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return table_path(data_dir, self.name)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path``."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))
