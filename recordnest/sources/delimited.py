"""Headerless, unquoted delimited feeds with a positional schema.

Spark's CSV reader interprets quotes, converts empty fields to null, skips blank lines and pads short ones.
These feeds must be parsed literally: every character is data, and lines that violate the schema are reported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.functions.parsing import (
    has_min_tokens,
    is_integer,
    split_tokens,
    token_at,
)
from recordnest.functions.xml_writing import has_forbidden_character
from recordnest.sources.files import read_lines
from recordnest.sources.tables import table_path


class BadLineError(ValueError):
    """Raised in strict mode when a line fails feed validation."""


@dataclass(frozen=True)
class Feed:
    """The schema and delimiter of a delimited text feed.

    ``fields`` names the leading tokens of a line; extra tokens are ignored. Fields listed in
    ``integers`` must be 32-bit integers, and the rest remain strings. With ``xml_safe``, fields must not
    contain characters that are illegal in XML.
    """

    name: str
    separator: str
    fields: tuple[str, ...]
    integers: tuple[str, ...] = ()
    xml_safe: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1:
            raise ValueError(f"The separator of {self.name} must be a single character")

    def token(self, line: Column, field: str) -> Column:
        """Extract a field's raw string value from a valid line."""
        return token_at(line, self.separator, self.fields.index(field))

    def values(self, line: Column) -> list[Column]:
        """Parse a valid line into typed, named columns."""
        tokens = {field: self.token(line, field) for field in self.fields}
        return [
            (token.try_cast("int") if field in self.integers else token).alias(field)
            for field, token in tokens.items()
        ]

    def problem(self, line: Column) -> Column:
        """Return a line's first validation error, or null if it is valid."""
        reason = F.when(
            ~has_min_tokens(line, self.separator, len(self.fields)), "too_few_tokens"
        )
        for field in self.integers:
            token = self.token(line, field)
            reason = reason.when(~is_integer(token), "not_an_integer")
            reason = reason.when(F.isnull(token.try_cast("int")), "out_of_range")
        if self.xml_safe:
            declared_fields_text = F.substring_index(
                line, self.separator, len(self.fields)
            )
            reason = reason.when(
                has_forbidden_character(declared_fields_text), "forbidden_in_xml"
            )
        return reason

    def valid_lines(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines unchanged."""
        return lines.filter(F.isnull(self.problem(F.col("raw_line"))))

    def records(
        self, lines: DataFrame, extra_columns: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Parse valid lines into records and append ``extra_columns``."""
        return self.valid_lines(lines).select(
            *self.values(F.col("raw_line")), *extra_columns
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines that :meth:`records` drops, with their source file and rejection reason."""
        line = F.col("raw_line")
        return lines.select(
            F.lit(self.name).alias("feed"),
            "file_name",
            "raw_line",
            F.size(split_tokens(line, self.separator)).alias("token_count"),
            self.problem(line).alias("reason"),
        ).filter(F.isnotnull("reason"))

    def path(self, data_dir: str) -> str:
        """Return the feed's archive path under ``data_dir``."""
        return table_path(data_dir, self.name)

    def lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all of the feed's lines from ``data_dir``."""
        return read_lines(spark, self.path(data_dir))

    def load(
        self,
        spark: SparkSession,
        data_dir: str,
        extra_columns: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Read the feed's valid records from ``data_dir``."""
        return self.records(self.lines(spark, data_dir), extra_columns)


def validate_feeds(
    lines_by_feed: Mapping[Feed, DataFrame], strict: bool = False
) -> DataFrame:
    """Return the invalid lines from all given feeds, ready to write to a quarantine table.

    With ``strict``, raise :class:`BadLineError` instead if any line is invalid. Jobs validate before
    writing, so a validation failure leaves their previous output intact.
    """
    rejects = reduce(
        DataFrame.unionByName,
        [feed.rejects(lines) for feed, lines in lines_by_feed.items()],
    )
    if not strict:
        return rejects
    if bad_row := rejects.head():
        raise BadLineError(
            f"{bad_row.reason} in {bad_row.file_name} of {bad_row.feed}: {bad_row.raw_line!r}"
        )
    return rejects.limit(0)
