"""Single-line XML fragments built from string expressions.

Spark's ``to_xml`` leaves ``>`` and line breaks unescaped and ends each fragment with a line feed, so
it cannot produce an export with exactly one record per line.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# The ampersand must come first to avoid double-escaping the other replacements.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}
FORBIDDEN_CHARACTERS = r"\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"


def escape_xml(text: Column) -> Column:
    """Escape markup characters and line breaks."""
    for character, entity in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape_xml(text: Column) -> Column:
    """Unescape element text, using an XML parser only if it contains a numeric character reference."""
    unescaped = text
    for character, entity in reversed(ESCAPES.items()):
        unescaped = F.replace(unescaped, F.lit(entity), F.lit(character))
    parsed = F.xpath_string(_wrap_in_tag("text", text), F.lit("text"))
    return (
        F.when(~text.contains("&"), text)
        .when(text.contains("&#"), parsed)
        .otherwise(unescaped)
    )


def has_forbidden_character(text: Column) -> Column:
    """Check whether the text contains a character that is illegal in XML 1.0, even when escaped."""
    return text.rlike(f"[{FORBIDDEN_CHARACTERS}]")


def extract_first_text(fragment: Column, tag: str) -> Column:
    """Return the text of the first ``tag`` element in a fragment written by this library.

    These fragments have no comments, attributes or CDATA, so a substring search is reliable. For external XML, use
    :func:`recordnest.functions.xml_parsing.parse_xml`.
    """
    return unescape_xml(
        F.substring_index(F.substring_index(fragment, f"</{tag}>", 1), f"<{tag}>", -1)
    )


def split_elements(fragment: Column, tag: str) -> Column:
    """Split a fragment written by this library on each opening ``tag``, for use with :func:`extract_first_text`."""
    return F.slice(F.split(fragment, f"<{tag}>"), 2, 2**31 - 2)


def plain_elements_pattern(*tags: str) -> str:
    """Return a regex matching well-formed text elements exactly as this library renders them from input lines."""
    text_pattern = f"(?:[^<>&{FORBIDDEN_CHARACTERS}]++|&(?:amp|lt|gt);)*+"
    return "".join(f"<{tag}>{text_pattern}</{tag}>" for tag in tags)


def _wrap_in_tag(tag: str, content: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), content, F.lit(f"</{tag}>"))


def _render_container(
    tag: str, value: Column, has_children: Column, children: Column
) -> Column:
    return F.when(has_children, _wrap_in_tag(tag, children)).when(
        F.isnotnull(value), F.lit(f"<{tag}/>")
    )


def render_xml_elements(
    record: Column,
    schema: StructType,
    item_tags: Mapping[str, str] | None = None,
    rendered: Collection[str] = (),
) -> Column:
    """Render a struct's fields as :func:`xml_fragment` would, without an enclosing element."""
    fields = [
        xml_fragment(
            record[field.name], field.dataType, field.name, item_tags, rendered
        )
        for field in schema
    ]
    return F.concat_ws("", *fields)


def xml_fragment(
    value: Column,
    data_type: DataType,
    tag: str,
    item_tags: Mapping[str, str] | None = None,
    rendered: Collection[str] = (),
) -> Column:
    """Render a value of any schema as a single element, without an XML declaration or extra whitespace.

    Fields become child elements in schema order. Nulls are omitted, empty strings keep both tags, and
    structs or arrays with no content use a self-closing tag. An array becomes a wrapper element whose
    items are named by ``item_tags[field]`` (``item`` by default). Fields listed in ``rendered``
    already contain concatenated XML fragments and are wrapped without escaping.
    """
    match data_type:
        case StructType():
            has_children = reduce(
                or_, [F.isnotnull(value[name]) for name in data_type.names]
            )
            return _render_container(
                tag,
                value,
                has_children,
                render_xml_elements(value, data_type, item_tags, rendered),
            )
        case ArrayType(elementType=item_type):
            item_tag = (item_tags or {}).get(tag, "item")
            items = F.transform(
                value,
                lambda item: xml_fragment(
                    item, item_type, item_tag, item_tags, rendered
                ),
            )
            return _render_container(
                tag, value, F.size(value) > 0, F.array_join(items, "")
            )
        case StringType() if tag in rendered:
            return _render_container(tag, value, value != "", value)
        case StringType():
            return _wrap_in_tag(tag, escape_xml(value))
    return _wrap_in_tag(tag, value.cast("string"))
