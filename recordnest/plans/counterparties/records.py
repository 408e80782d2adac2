"""Counterparties with their ratings and loans nested, aggregated or paginated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordnest.catalog import (
    COUNTERPARTIES,
    COUNTERPARTY_LINES,
    DRAWINGS,
    LOANS,
    RATING_LINES,
    RATINGS,
)
from recordnest.functions.parsing import parse_date
from recordnest.functions.rendering import render_delimited, render_fields, render_list
from recordnest.functions.values import (
    all_present,
    default_if_null,
    empty_if_null,
    zero_if_null,
    drop_nested_field,
)
from recordnest.functions.xml_writing import has_forbidden_character, xml_fragment
from recordnest.operators.fold import fold_join
from recordnest.operators.groups import OrderedGroups
from recordnest.operators.keyed import top_n_per_key
from recordnest.operators.nest import Children, group_lists, nest_join
from recordnest.operators.pages import paged_nest_join
from recordnest.plans.counterparties.fragments import COUNTERPARTY_TAGS
from recordnest.plans.loans.book import current_drawings, current_loans
from recordnest.sinks.files import write_table
from recordnest.storage import require_disjoint_paths, create_scratch_folder

KEY = "counterparty_id"
DEFAULT_RATING = {
    "rating_type": "none",
    "grade": "unrated",
    "valid_from": "",
    "valid_till": "",
}
# The ranking window buffers all ratings of an id, so a few thousand ratings are enough to make it a hot key.
RANKING_SLICE_ROWS = 1_000


def _collect_agencies() -> Column:
    return F.sort_array(F.collect_set("rating_type"))


def _top_n_distinct(df: DataFrame, order_by: list[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` distinct rows per id, with their rank (``place``) and the id's distinct ``total_count``.

    ``order_by`` must cover all non-key columns, so that one shuffle and one sort can deduplicate, count and rank.
    """
    window = Window.partitionBy(KEY).orderBy(*order_by)
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    deduplicated = (
        df.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )
    total = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return top_n_per_key(
        deduplicated.withColumn("total_count", total), KEY, order_by, n
    )


def _top_n_distinct_skew_aware(
    df: DataFrame, groups: OrderedGroups, order_by: list[Column | str], n: int
) -> DataFrame:
    """Apply :func:`_top_n_distinct`, first counting and pruning hot keys' rows in parallel to avoid a skewed task."""
    if not groups.has_hot:
        return _top_n_distinct(df, order_by, n)
    hot_rows = groups.hot_rows(df).distinct()
    pruned = groups.cold_rows(df).unionByName(
        top_n_per_key(hot_rows, KEY, order_by, n).drop("place")
    )
    hot_totals = hot_rows.groupBy(KEY).agg(F.count("*").alias("hot_count"))
    top_rows = groups.join_hot(_top_n_distinct(pruned, order_by, n), hot_totals, "left")
    return top_rows.withColumn(
        "total_count", F.coalesce("hot_count", "total_count")
    ).drop("hot_count")


def newest_ratings(
    counterparties: DataFrame, ratings: DataFrame, count: int
) -> DataFrame:
    """Return the latest ``count`` distinct ratings per id as text, with the id's total distinct rating count."""
    fields = ["valid_from", "rating_type", "grade"]
    is_valid = all_present([KEY, *fields, parse_date(F.col("valid_from"))])
    order_by = [F.desc("valid_from"), "rating_type", "grade"]
    groups = OrderedGroups.of(ratings, KEY, default_slice_rows=RANKING_SLICE_ROWS)
    # The total is a column on the rating rows, so keep at least one row per id even when count is 0.
    top_ratings = _top_n_distinct_skew_aware(
        ratings.filter(is_valid).select(KEY, *fields), groups, order_by, max(count, 1)
    )
    entry = F.when(
        F.col("place") <= count,
        F.struct("place", render_delimited(fields, ";").alias("text")),
    )
    latest = top_ratings.groupBy(KEY).agg(
        F.max("total_count").alias("total_count"),
        F.sort_array(F.collect_list(entry))["text"].alias("latest"),
    )
    nested = counterparties.select(KEY).distinct().join(latest, KEY, "left")
    return nested.withColumns(
        {
            "total_count": zero_if_null("total_count"),
            "latest": render_list(empty_if_null("latest")),
        }
    )


def dossiers(
    counterparties: DataFrame, ratings: DataFrame, loans: DataFrame, drawings: DataFrame
) -> DataFrame:
    """Build one nested record per id with its rating agencies, current loans and each loan's current drawings."""
    outstanding = current_drawings(drawings).select(
        "loan_id", "drawing_id", "outstanding.*"
    )
    loans_with_drawings = nest_join(
        current_loans(loans).select(KEY, "loan_id", "commitment.*"),
        "loan_id",
        {
            "drawings": Children(
                outstanding,
                "loan_id",
                ["drawing_id", "amount", "currency"],
                sample_from=drawings,
            )
        },
        unique_parents=True,
    )
    agencies = ratings.groupBy(KEY).agg(_collect_agencies().alias("agencies"))
    return nest_join(
        counterparties.select(KEY)
        .distinct()
        .join(agencies, KEY, "left")
        .withColumn("agencies", empty_if_null("agencies")),
        KEY,
        {
            "loans": Children(
                loans_with_drawings,
                KEY,
                ["loan_id", "amount", "currency", "drawings"],
                sample_from=loans,
            )
        },
        unique_parents=True,
    )


def write_dossiers(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write one nested record per counterparty in ``data_dir`` to ``output/dossiers`` and return the records."""
    tables = [COUNTERPARTIES, RATINGS, LOANS, DRAWINGS]
    require_disjoint_paths(spark, output, *[table.path(data_dir) for table in tables])
    return write_table(
        dossiers(*[table.load(spark, data_dir) for table in tables]),
        f"{output}/dossiers",
    )


def counterparty_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per counterparty: its rating agencies, its loans and each loan's drawings."""
    return write_dossiers(spark, data_dir, create_scratch_folder(spark, "dossiers"))


def counterparty_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the terms of all matching stored loan rows under each register row, as an array of structs."""
    loans = Children(
        LOANS.load(spark, data_dir), KEY, ["loan_id", "start_date", "end_date"]
    )
    return nest_join(COUNTERPARTIES.load(spark, data_dir), KEY, {"loans": loans})


def rating_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each counterparty's ratings into a rating count, a default count and a list of agencies."""
    aggregations = {
        "rating_count": F.count("*"),
        "default_count": F.count_if(F.col("grade") == "DF"),
        "agencies": render_list(_collect_agencies()),
    }
    parents = COUNTERPARTIES.load(spark, data_dir).select(KEY, "counterparty_name")
    return fold_join(parents, RATINGS.load(spark, data_dir), KEY, aggregations)


def last_rating_or_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last received rating for each register row, or ``DEFAULT_RATING`` if it has none."""
    last_rating = F.max(
        F.struct("received_at", "valid_from", "valid_till", "rating_type", "grade")
    )
    joined = fold_join(
        COUNTERPARTIES.load(spark, data_dir),
        RATINGS.load(spark, data_dir),
        KEY,
        {"last": last_rating},
    )
    rating = F.when(
        F.isnotnull("last"), F.struct(*[f"last.{name}" for name in DEFAULT_RATING])
    )
    with_rating = joined.withColumn("rating", default_if_null(rating, DEFAULT_RATING))
    return with_rating.select(KEY, "rating.*", F.isnull("last").alias("is_default"))


def grade_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the grades of each id, ordered by ``valid_from``, keeping duplicates and nulls."""
    grades = Children(
        RATINGS.load(spark, data_dir), KEY, ["valid_from", "rating_type", "grade"]
    ).only("grade")
    return group_lists(grades.listed(), "grades", count="grade_count")


def rating_pages(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Paginate each counterparty's ratings, so that even millions of them can be stored and exchanged."""
    ratings = Children(
        RATINGS.load(spark, data_dir),
        KEY,
        ["valid_from", "valid_till", "rating_type", "grade"],
    )
    counterparties = COUNTERPARTIES.load(spark, data_dir)
    pages = paged_nest_join(
        counterparties, KEY, "ratings", ratings.rendered(render_fields, ";"), page_size
    )
    return pages.select(
        KEY,
        "page",
        "page_count",
        F.size("ratings").alias("rating_count"),
        render_list("ratings").alias("ratings"),
    )


def latest_ratings(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Nest only the latest ``count`` ratings under each counterparty, to keep records compact."""
    return newest_ratings(
        COUNTERPARTIES.load(spark, data_dir), RATINGS.load(spark, data_dir), count
    )


def ratings_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the delivered ratings that have a valid start date by counterparty and start year."""
    ratings = RATING_LINES.load(spark, data_dir).withColumn(
        "start_year", F.year(parse_date(F.col("valid_from")))
    )
    return group_lists(
        Children(ratings, [KEY, "start_year"], RATING_LINES.fields[1:]), "ratings"
    )


def delivered_counterparty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the XML export as typed rows, with the foreign key dropped from each rating."""
    ratings = Children(RATING_LINES.load(spark, data_dir), KEY, RATING_LINES.fields)
    nested = nest_join(
        COUNTERPARTY_LINES.load(spark, data_dir), KEY, {"ratings": ratings}
    )
    return nested.withColumn("ratings", drop_nested_field("ratings", KEY))


def register_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each register row as one line of XML, handling nulls, markup and line breaks in values.

    ``well_formed`` is false if a value contains a character that is not allowed in XML 1.0.
    """
    renamed = COUNTERPARTIES.load(spark, data_dir).withColumnsRenamed(COUNTERPARTY_TAGS)
    fragments = renamed.select(
        "id",
        xml_fragment(F.struct(*renamed.columns), renamed.schema, "counterparty").alias(
            "xml"
        ),
    )
    return fragments.withColumn("well_formed", ~has_forbidden_character(F.col("xml")))
