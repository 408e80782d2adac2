"""Text helpers for Spark expressions and executor-side code. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_CHUNK_BYTES = 1 << 18


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_arrow_values(values: pa.Array) -> Iterator:
    """Iterate lazily over an Arrow array as Python values, without copying the whole array."""
    return (value.as_py() for value in values)


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks of text ending at word boundaries, to avoid splitting a very long text into words all at once."""
    start, whitespace_pattern = 0, re.compile(rb"\s")
    while boundary := whitespace_pattern.search(text, start + TEXT_CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
