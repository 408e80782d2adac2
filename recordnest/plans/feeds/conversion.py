"""Convert text files line by line."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTY_LINES, KNOWLEDGE_LINES, RATING_LINES
from recordnest.functions.rendering import render_csv_field
from recordnest.plans.intake import intake
from recordnest.sinks.files import write_lines
from recordnest.sources.delimited import Feed
from recordnest.sources.files import read_raw_lines
from recordnest.storage import require_disjoint_paths, create_scratch_folder


def convert_files(
    spark: SparkSession,
    path: str,
    output: str,
    to_record: Callable[[Column], Column],
    to_line: Callable[[Column], Column],
) -> DataFrame:
    """Convert text files with the given parser and formatter, and return each ``record`` with its ``line``.

    ``to_record`` parses a line into a record, or returns null to skip it. ``to_line`` formats a record as the
    line that is written to ``output/lines``.
    """
    require_disjoint_paths(spark, output, path)
    records = read_raw_lines(spark, path).select(
        to_record(F.col("raw_line")).alias("record")
    )
    converted = records.filter(F.isnotnull("record")).withColumn(
        "line", to_line(F.col("record"))
    )
    write_lines(converted, "line", f"{output}/lines")
    return converted


def clean_files(
    spark: SparkSession, feed: Feed, path: str, output: str, files: int | None = None
) -> DataFrame:
    """Rewrite a feed to ``output/lines`` so that a strict load accepts it, and return the lines.

    Invalid lines go to ``output/quarantine``, extra tokens are dropped and integers are written in canonical form.
    ``files`` distributes the lines evenly across that many files.
    """
    with intake(spark, {feed: path}, output) as (records,):
        line = F.concat_ws(
            feed.separator, *[F.col(field).cast("string") for field in feed.fields]
        )
        return write_lines(
            records.select(line.alias("line")), "line", f"{output}/lines", files
        )


def counterparties_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the unquoted, semicolon-delimited counterparty files to standard quoted CSV."""
    feed = COUNTERPARTY_LINES
    converted = convert_files(
        spark,
        feed.path(data_dir),
        create_scratch_folder(spark, "csv"),
        to_record=lambda line: F.when(
            F.isnull(feed.problem(line)), F.struct(*feed.values(line))
        ),
        to_line=lambda record: F.concat_ws(
            ",", *[render_csv_field(record[field]) for field in feed.fields]
        ),
    )
    return converted.select(
        F.col("record.counterparty_id").alias("id"), F.col("line").alias("csv_line")
    )


def cleaned_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the rating files without invalid lines or extra tokens, one part file per task."""
    return clean_files(
        spark,
        RATING_LINES,
        RATING_LINES.path(data_dir),
        create_scratch_folder(spark, "cleaned"),
    )


def balanced_knowledge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the knowledge files and repartition them into evenly sized files, one per cluster core."""
    output = create_scratch_folder(spark, "balanced")
    num_files = spark.sparkContext.defaultParallelism
    return clean_files(
        spark, KNOWLEDGE_LINES, KNOWLEDGE_LINES.path(data_dir), output, num_files
    )
