"""Code lists: XML documents that each define the allowed values for one domain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.operators.keyed import lookup_join
from recordnest.sources.documents import filter_readable


def extract_codes(parsed_docs: DataFrame) -> DataFrame:
    """Flatten parsed code list documents into ``domain`` and ``code`` rows."""
    return filter_readable(parsed_docs).select(
        F.col("content._domain").alias("domain"),
        F.explode("content.enum._key").alias("code"),
    )


def check_codes(
    rows: DataFrame, value: Column | str, codes: DataFrame, domain: Column | str
) -> DataFrame:
    """Add ``is_known``, which is true if ``value`` exactly matches a code in ``domain``. Nulls yield false.

    Spark broadcasts the code table if its measured size is small enough, and uses a shuffle join otherwise.
    """
    valid_codes = codes.select(
        F.col("domain").alias("_domain"), F.col("code").alias("_code")
    ).distinct()
    keyed_rows = rows.withColumns(
        {
            "_domain": F.lit(domain),
            "_code": F.col(value) if isinstance(value, str) else value,
        }
    )
    joined = lookup_join(
        keyed_rows,
        valid_codes.withColumn("is_known", F.lit(True)),
        ["_domain", "_code"],
    )
    return joined.fillna(False, ["is_known"]).drop("_domain", "_code")
