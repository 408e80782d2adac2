from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType

from recordnest.catalog import COUNTERPARTY_LINES, PERSON_LINES
from recordnest.functions.parsing import (
    has_min_tokens,
    parse_as,
    parse_date,
    parse_decimal,
    parse_integer,
    split_tokens,
    token_at,
)
from recordnest.functions.values import utc_date
from recordnest.sources.delimited import BadLineError, Feed, validate_feeds
from tests.support import assert_same_rows, evaluate, lines


@pytest.mark.parametrize("separator", [";", "|", ".", "\t", " ", "¦"])
def test_only_trailing_empty_tokens_are_dropped(spark, separator):
    inputs = [
        text.replace(";", separator) for text in ["a;;b;", ";;", "", ";a", '"a;b"']
    ]
    tokens = evaluate(spark, lambda line: split_tokens(line, separator), *inputs)
    assert tokens == [("a", "", "b"), (), ("",), ("", "a"), ('"a', 'b"')]


def test_has_min_tokens_and_token_at_match_split_tokens(spark):
    def tokenize_both_ways(line):
        tokens = [
            F.when(has_min_tokens(line, ";", index + 1), token_at(line, ";", index))
            for index in range(7)
        ]
        return F.struct(split_tokens(line, ";"), F.array_compact(F.array(*tokens)))

    inputs = [
        "".join(characters)
        for size in range(7)
        for characters in product(";é ", repeat=size)
    ]
    assert all(
        by_split == by_index
        for by_split, by_index in evaluate(spark, tokenize_both_ways, *inputs)
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_integer_enforces_strict_format_and_range(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "007": 7,
        "+7": 7,
        "-7": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 40: 0,
    }
    invalid = [
        " 7",
        "7 ",
        "7\n",
        "\t7",
        "7.0",
        "7.",
        "1e3",
        "",
        "+",
        "+-7",
        "7-",
        "2147483648",
        "７",
        "1_0",
        "7L",
        None,
    ]
    assert evaluate(spark, parse_integer, *valid, *invalid) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_decimal_does_not_round_or_truncate(spark):
    inputs = ["12", "-0.5", "+99.99", "100", "1.234", "1,5", ".5", "5.", " 5"]
    parsed = evaluate(
        spark, lambda text: parse_decimal(text, DecimalType(4, 2)), *inputs
    )
    assert parsed == [12, Decimal("-0.5"), Decimal("99.99"), *[None] * 6]


def test_parse_date_accepts_only_strict_iso_dates(spark):
    def parse_expected(text):
        try:
            return (
                parsed
                if (parsed := date.fromisoformat(text)).isoformat() == text
                else None
            )
        except ValueError:
            return None

    inputs = [
        "2020-02-29",
        "1900-02-29",
        "0001-01-01",
        "0000-12-31",
        "9999-12-31",
        "1582-10-10",
        "2021",
        "",
    ]
    for base in ["2021-12-03", "2021-2-3", "2021-02-3", "2021-2-03", "2021-02"]:
        for index, character in product(range(len(base) + 1), "0 T-+\n\t\x7f２"):
            inputs += [
                base[:index] + character + base[end:] for end in (index, index + 1)
            ]
            inputs.append(base[:index] + character * 2 + base[index:])
    assert evaluate(spark, parse_date, *inputs) == list(map(parse_expected, inputs))


def test_parse_as_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse_as(F.lit("true"), BooleanType())


def test_utc_date_ignores_session_timezone(spark):
    timestamps = [
        "2024-12-31T23:59:59.999999Z",
        "2025-01-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    dates = evaluate(spark, lambda text: utc_date(text.cast("timestamp")), *timestamps)
    assert dates == [date(2024, 12, 31), date(2025, 1, 1), date(1969, 12, 31)]


def test_quotes_spaces_and_headers_are_treated_as_data(spark):
    lines_df = lines(
        spark, "C1;Oak, Ash ;Other", 'C2;"a;b";Other', "C3;;Other;extra", "id;name;type"
    )
    assert_same_rows(
        COUNTERPARTY_LINES.records(lines_df),
        [
            ("C1", "Oak, Ash ", "Other"),
            ("C2", '"a', 'b"'),
            ("C3", "", "Other"),
            ("id", "name", "type"),
        ],
    )


def test_each_line_is_loaded_or_rejected_with_first_failure_reason(spark):
    lines_df = lines(
        spark, "+01,Ana,Roe", "x,Ana,", "", ",,", " 1,Ana,Roe", "2147483648,Ana,Roe"
    )
    assert_same_rows(PERSON_LINES.records(lines_df), [(1, "Ana", "Roe")])
    assert_same_rows(
        PERSON_LINES.rejects(lines_df).select("token_count", "reason"),
        [
            (2, "too_few_tokens"),
            (1, "too_few_tokens"),
            (0, "too_few_tokens"),
            (3, "not_an_integer"),
            (3, "out_of_range"),
        ],
    )


def test_strict_validation_error_includes_invalid_line(spark):
    assert validate_feeds(
        {PERSON_LINES: lines(spark, "1,Ana,Roe")}, strict=True
    ).isEmpty()
    with pytest.raises(
        BadLineError, match="not_an_integer in feed.csv of person_lines: '1.0,Bo,Poe'"
    ):
        validate_feeds(
            {PERSON_LINES: lines(spark, "1,Ana,Roe", "1.0,Bo,Poe")}, strict=True
        )


def test_feed_rejects_multi_character_separator():
    with pytest.raises(ValueError, match="single character"):
        Feed("pairs", "::", ("key", "value"))
