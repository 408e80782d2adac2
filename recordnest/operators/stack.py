"""Union multiple tables, labelling each row with its source."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_labels(
    label_col: str, tables: Mapping[str | bool, DataFrame]
) -> DataFrame:
    """Union ``tables`` by column name, prepending each table's label as ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
