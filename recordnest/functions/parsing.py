"""Strict parsing of raw input strings.

Spark's built-in casts trim spaces and accept ``1.0`` or ``2021-2-3``. These functions accept a single format
and return null for anything else, whether or not ANSI mode is enabled.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType


def _strip_trailing_separators(line: Column, separator: str) -> Column:
    return F.rtrim(line, F.lit(separator))


def split_tokens(line: Column, separator: str) -> Column:
    """Split on every separator, without quote handling or trimming, and drop trailing empty tokens.

    ``a;;b;`` has three tokens, ``;;`` has none and an empty line has one.
    """
    stripped = _strip_trailing_separators(line, separator)
    has_tokens = (stripped != "") | (line == "")
    return F.when(has_tokens, F.split(stripped, re.escape(separator))).otherwise(
        F.array()
    )


def has_min_tokens(line: Column, separator: str, min_tokens: int) -> Column:
    """Check whether :func:`split_tokens` would return at least ``min_tokens`` tokens, without splitting."""
    stripped = _strip_trailing_separators(line, separator)
    if min_tokens == 1:
        return (stripped != "") | (line == "")
    return F.substring_index(stripped, separator, min_tokens - 1) != stripped


def token_at(line: Column, separator: str, index: int) -> Column:
    """Return the token at the zero-based ``index``, which is assumed to exist.

    The first token is the key evaluated repeatedly by filters and joins, so it is extracted without splitting.
    """
    if index == 0:
        return F.substring_index(line, separator, 1)
    return F.get(F.split(line, re.escape(separator)), index)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional sign followed by ASCII digits, regardless of magnitude."""
    return _matches_pattern(text, "[+-]?[0-9]+")


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse integers such as ``007``, ``+7`` and ``-7``; return null for other formats or on overflow."""
    return F.when(is_integer(text), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a fixed-point decimal; return null if it exceeds the type's precision or scale."""
    integer_digits = max(data_type.precision - data_type.scale, 1)
    fraction = f"([.][0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
    return F.when(
        _matches_pattern(text, f"[+-]?[0-9]{{1,{integer_digits}}}{fraction}"),
        text.try_cast(data_type),
    )


def parse_date(text: Column) -> Column:
    """Parse a Gregorian date in strict ``YYYY-MM-DD`` format, for years 1 to 9999."""
    return F.when(
        _matches_pattern(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        text.try_cast("date"),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse text as a string, integer, decimal or date."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type)
        case DecimalType():
            return parse_decimal(text, data_type)
        case DateType():
            return parse_date(text)
    raise TypeError(f"Text cannot be read strictly as {data_type.simpleString()}")
