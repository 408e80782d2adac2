"""Join persons and interests without applying a schema.

Person lines retain all their tokens. The first token is a string join key, so ``07`` does not match ``7``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.catalog import INTEREST_LINES, PERSON_LINES
from recordnest.functions.parsing import split_tokens
from recordnest.functions.rendering import render_list, render_optional, render_tuple
from recordnest.functions.values import zero_if_null
from recordnest.operators.nest import Children, nest_join
from recordnest.plans.intake import intake, text_files
from recordnest.sources.delimited import Feed
from recordnest.storage import create_scratch_folder

UNTYPED_PERSONS = Feed(PERSON_LINES.name, PERSON_LINES.separator, ("person_key",))
UNTYPED_INTERESTS = Feed(
    INTEREST_LINES.name, INTEREST_LINES.separator, ("person_key", "topic")
)


def _tokenize_line() -> Column:
    return split_tokens(F.col("raw_line"), PERSON_LINES.separator).alias("tokens")


def join_interests(persons: DataFrame, interests: DataFrame) -> DataFrame:
    """Add each person key's sorted ``interests`` as a rendered list, or null if there are none."""
    children = {
        "interests": Children(interests, "person_key", ["topic"]).only("topic").listed()
    }
    return nest_join(persons, "person_key", children, keep_absent=True)


def find_spelling_conflicts(
    person_lines: DataFrame, interest_lines: DataFrame
) -> DataFrame:
    """Find raw person ids that match fewer interest lines when joined as strings than as integers."""

    def extract_keys(feed: Feed, lines: DataFrame) -> DataFrame:
        records = feed.records(
            lines, [feed.token(F.col("raw_line"), "person_id").alias("person_key")]
        )
        return records.select("person_key", "person_id")

    string_key_counts = (
        extract_keys(INTEREST_LINES, interest_lines)
        .groupBy("person_key", "person_id")
        .count()
    )
    int_key_counts = string_key_counts.groupBy("person_id").agg(
        F.sum("count").alias("number_matches")
    )
    return (
        extract_keys(PERSON_LINES, person_lines)
        .distinct()
        .join(string_key_counts, ["person_key", "person_id"], "left")
        .join(int_key_counts, "person_id")
        .select(
            "person_key",
            "person_id",
            zero_if_null("count").alias("text_matches"),
            "number_matches",
        )
        .filter(F.col("text_matches") != F.col("number_matches"))
    )


def list_untyped_interests(
    spark: SparkSession,
    persons_path: str,
    interests_path: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Return two rows per person line: the keyed tokens alone (``person``) and with interests (``joined``).

    Only invalid lines are written, to ``output/quarantine``. With ``strict``, any invalid line fails the job.
    """
    paths = {UNTYPED_PERSONS: persons_path, UNTYPED_INTERESTS: interests_path}
    with intake(spark, paths, output, strict, keep=[_tokenize_line()]) as records:
        joined = join_interests(*records)
    key = F.col("person_key")
    tokens = render_list("tokens")
    section_values = {
        "person": tokens,
        "joined": render_tuple(tokens, render_optional(F.col("interests"))),
    }
    sections = [
        F.struct(
            F.lit(section).alias("section"), key, render_tuple(key, value).alias("line")
        )
        for section, value in section_values.items()
    ]
    return joined.select(F.inline(F.array(*sections)))


def person_interests_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed person lines before and after joining interests, without applying a schema."""
    input_paths = text_files(spark, data_dir, UNTYPED_PERSONS, UNTYPED_INTERESTS)
    return list_untyped_interests(
        spark, *input_paths, create_scratch_folder(spark, "untyped")
    )


def keyed_person_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each person line, using the first token as its key."""
    return UNTYPED_PERSONS.load(spark, data_dir, [_tokenize_line()])


def persons_with_interest_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rendered interest list to each person line as an extra token."""
    joined = join_interests(
        keyed_person_tokens(spark, data_dir), UNTYPED_INTERESTS.load(spark, data_dir)
    )
    enriched = joined.withColumn(
        "tokens", F.array_append("tokens", F.coalesce("interests", F.lit("[]")))
    )
    return enriched.select(
        "person_key",
        F.size("tokens").alias("token_count"),
        render_list("tokens").alias("line"),
    )


def key_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persons whose interests differ between the typed and untyped joins."""
    return find_spelling_conflicts(
        PERSON_LINES.lines(spark, data_dir), INTEREST_LINES.lines(spark, data_dir)
    )
