"""Profile raw feed files before a schema is applied, to show what a load would ignore or reject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import COUNTERPARTY_LINES, FEEDS, PERSON_LINES, STAFF_FEEDS
from recordnest.functions.parsing import parse_integer, split_tokens
from recordnest.operators.stack import union_with_labels
from recordnest.plans.intake import text_files
from recordnest.sources.delimited import Feed
from recordnest.sources.files import read_raw_lines


def read_tokens(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read delimited files without a schema, returning each ``raw_line`` with its array of ``tokens``."""
    return read_raw_lines(spark, path).withColumn(
        "tokens", split_tokens(F.col("raw_line"), separator)
    )


def _tokens_by_feed(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    def read_feed_tokens(feed: Feed) -> DataFrame:
        lines = read_tokens(spark, feed.path(data_dir), feed.separator)
        return lines.withColumn("field_count", F.lit(len(feed.fields)))

    return union_with_labels(
        "feed", {feed.name: read_feed_tokens(feed) for feed in feeds}
    )


def counterparty_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the counterparty files, including blank and invalid lines."""
    return read_raw_lines(spark, *text_files(spark, data_dir, COUNTERPARTY_LINES))


def counterparty_file_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the counterparty files with its semicolon-delimited tokens."""
    return read_tokens(
        spark,
        *text_files(spark, data_dir, COUNTERPARTY_LINES),
        COUNTERPARTY_LINES.separator
    )


def person_file_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the person files with its comma-delimited tokens."""
    return read_tokens(
        spark, *text_files(spark, data_dir, PERSON_LINES), PERSON_LINES.separator
    )


def token_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's lines by token count, to detect upstream schema drift."""
    lines = _tokens_by_feed(spark, data_dir, FEEDS)
    return lines.groupBy("feed", F.size("tokens").alias("token_count")).agg(
        F.count("*").alias("line_count")
    )


def surplus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra tokens after a feed's last field, which every load drops, by 1-based position and value."""
    lines = _tokens_by_feed(spark, data_dir, FEEDS).filter(
        F.size("tokens") > F.col("field_count")
    )
    extra_positions = lines.withColumn(
        "position", F.explode(F.sequence(F.col("field_count") + 1, F.size("tokens")))
    )
    token = F.element_at("tokens", F.col("position")).alias("token")
    return extra_positions.groupBy("feed", "position", token).agg(
        F.count("*").alias("line_count")
    )


def unusual_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staff ids that are not canonical integers, with the ``person_id`` they parse to, if any."""
    raw_id = F.col("spelling")
    return (
        _tokens_by_feed(spark, data_dir, STAFF_FEEDS)
        .withColumn("spelling", F.get("tokens", 0))
        .withColumn("person_id", parse_integer(raw_id))
        .filter(~raw_id.eqNullSafe(F.col("person_id").cast("string")))
        .groupBy("feed", "spelling", "person_id")
        .agg(F.count("*").alias("line_count"))
    )
