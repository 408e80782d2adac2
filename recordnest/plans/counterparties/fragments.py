"""The export format: one line of XML per counterparty, with all its ratings nested inside.

Example line, wrapped for readability::

    <counterparty><id>C1</id><name>Oak &amp; Ash</name><type>Other</type><ratings>
    <rating><type>AgencyA</type><grade>P1</grade><validFrom>2020-01-01</validFrom>
    <validTill>2020-06-30</validTill></rating></ratings></counterparty>
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.functions.xml_writing import (
    split_elements,
    extract_first_text,
    plain_elements_pattern,
    xml_fragment,
)
from recordnest.operators.nest import Children, nest_join
from recordnest.operators.pages import paged_nest_join
from recordnest.sources.documents import DocumentFormat

COUNTERPARTY_TAGS = {
    "counterparty_id": "id",
    "counterparty_name": "name",
    "counterparty_type": "type",
}
RATING_TAGS = {
    "rating_type": "type",
    "grade": "grade",
    "valid_from": "validFrom",
    "valid_till": "validTill",
}
FRAGMENT_FORMAT = DocumentFormat(
    "counterparty_fragments",
    root="counterparty",
    schema="""id string, name string, type string, page int, pageCount int,
        ratings struct<rating: array<struct<type: string, grade: string, validFrom: string, validTill: string>>>""",
)
EXPORT_LAYOUT_PATTERN = (
    rf"\A<counterparty>{plain_elements_pattern(*COUNTERPARTY_TAGS.values())}"
    "(?:<page>[0-9]{1,9}</page><pageCount>[0-9]{1,9}</pageCount>)?"
    f"(?:<ratings/>|<ratings>(?:<rating>{plain_elements_pattern(*RATING_TAGS.values())}</rating>)++</ratings>)"
    r"</counterparty>\z"
)


def rating_elements(ratings: DataFrame) -> Children:
    """Define a counterparty's child ``rating`` elements, sorted by their unescaped values."""
    renamed = ratings.withColumnsRenamed(RATING_TAGS)
    return Children(renamed, "counterparty_id", list(RATING_TAGS.values())).rendered(
        xml_fragment, "rating"
    )


def render_fragment(nested: DataFrame, *extra_fields: str) -> Column:
    """Render a counterparty whose ``ratings`` are already concatenated XML, with ``extra_fields`` before them."""
    fields = [*COUNTERPARTY_TAGS.values(), *extra_fields, "ratings"]
    schema = nested.select(fields).schema
    return xml_fragment(
        F.struct(*fields), schema, "counterparty", rendered=["ratings"]
    ).alias("xml")


def _extract_page_number(xml: Column, tag: str) -> Column:
    return F.regexp_extract(
        F.substring_index(xml, "<ratings", 1), f"<{tag}>([0-9]+)<", 1
    ).try_cast("int")


def fragment_columns(paged: bool = False) -> list[Column]:
    """Return ``xml`` and its metadata columns. Markup in values is escaped, so it cannot be mistaken for a tag."""
    xml = F.col("xml")
    page_columns = [
        _extract_page_number(xml, "page").alias("page"),
        _extract_page_number(xml, "pageCount").alias("page_count"),
    ]
    rating_count = F.regexp_count(xml, F.lit("<rating>")).cast("bigint")
    return [
        extract_first_text(xml, "id").alias("id"),
        *(page_columns if paged else []),
        rating_count.alias("rating_count"),
        xml,
    ]


def parse_fragments(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` as a ``FRAGMENT_FORMAT`` document.

    Lines that exactly match the export layout are known to be well-formed and take a fast path: they are parsed
    in the JVM without building a tree, regardless of rating count. All other lines fall back to the XML parser.
    """
    line = F.col("raw_line")
    fast_path_line = F.col("own_line")

    def extract_fields(element: Column, tags: Mapping[str, str]) -> list[Column]:
        return [extract_first_text(element, tag).alias(tag) for tag in tags.values()]

    ratings = F.transform(
        split_elements(fast_path_line, "rating"),
        lambda rating: F.struct(*extract_fields(rating, RATING_TAGS)),
    )
    content = F.struct(
        *extract_fields(fast_path_line, COUNTERPARTY_TAGS),
        *[
            _extract_page_number(fast_path_line, tag).alias(tag)
            for tag in ("page", "pageCount")
        ],
        F.struct(ratings.alias("rating")).alias("ratings"),
    )
    routed = lines.withColumn(
        "is_own", line.rlike(EXPORT_LAYOUT_PATTERN) & F.is_valid_utf8(line)
    ).withColumns(
        {
            "own_line": F.when(F.col("is_own"), line),
            "xml_text": F.when(~F.col("is_own"), line),
        }
    )
    parsed = FRAGMENT_FORMAT.parse(routed.drop("raw_line", "is_own"))
    result_columns = {
        "content": F.when(F.isnull(fast_path_line), F.col("content")).otherwise(
            content
        ),
        "reason": F.when(F.isnull(fast_path_line), F.col("reason")),
    }
    return parsed.withColumns(result_columns).drop("own_line")


def counterparty_fragments(
    counterparties: DataFrame, ratings: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Render each counterparty row with its sorted ratings, as ``id``, ``rating_count`` and ``xml``."""
    parents = counterparties.withColumnsRenamed(COUNTERPARTY_TAGS)
    children = {"ratings": rating_elements(ratings).joined()}
    nested = nest_join(parents, "id", children, unique_parents=unique_ids)
    return nested.select(render_fragment(nested)).select(fragment_columns())


def render_paged_fragments(
    counterparties: DataFrame, ratings: DataFrame, page_size: int
) -> DataFrame:
    """Render each counterparty row once per page of its sorted ratings, with ``page`` and ``pageCount``."""
    parents = counterparties.withColumnsRenamed(COUNTERPARTY_TAGS)
    pages = paged_nest_join(
        parents,
        "id",
        "ratings",
        rating_elements(ratings).joined(),
        page_size,
        whole_rows=True,
    )
    renamed = pages.withColumnRenamed("page_count", "pageCount")
    return renamed.select(render_fragment(renamed, "page", "pageCount"))
