import csv
from xml.etree import ElementTree

from pyspark.sql import functions as F

from recordnest.functions.rendering import (
    BRACKETS,
    render_csv_field,
    render_optional,
    render_record,
    render_tuple,
)
from recordnest.functions.values import default_if_null
from recordnest.functions.xml_writing import extract_first_text, xml_fragment
from recordnest.sources.documents import (
    DocumentFormat,
    filter_readable,
    filter_unreadable,
)
from tests.support import assert_same_rows, documents, evaluate, collect_rows

EDGE_CASE_STRINGS = [
    "",
    " a ",
    "a,b",
    'say "hi"',
    "A & <B>",
    "&amp;",
    "</id>",
    "two\r\nlines",
    "𝔘",
]
SCHEMA = "id int, home struct<city: string>, scores array<int>, pets array<struct<name: string, age: int>>"
ROWS = [
    (1, ("Ulm",), [3, None], [("Rex", 2), ("", None)]),
    (2, None, [], None),
    (None, (None,), None, [(None, None)]),
]


def rendered(spark, render_fn, *args, **kwargs):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rendered_df = df.select(
        render_fn(F.struct(*df.columns), df.schema, *args, **kwargs)
    )
    return [text for (text,) in collect_rows(rendered_df)]


def test_render_record_follows_schema(spark):
    assert rendered(spark, render_record, "Owner", nested_labels={"pets": "Pet"}) == [
        "Owner(id=1, home=home(city=Ulm), scores=[3, null], pets=[Pet(name=Rex, age=2), Pet(name=, age=null)])",
        "Owner(id=2, home=null, scores=[], pets=null)",
        "Owner(id=null, home=home(city=null), scores=null, pets=[Pet(name=null, age=null)])",
    ]


def test_bracket_style_preserves_array_delimiters(spark):
    assert rendered(
        spark, render_record, "Owner", BRACKETS, {"pets": "Pet", "home": "Home"}
    )[0] == (
        "Owner[id=1,home=Home[city=Ulm],scores=[3, null],pets=[Pet[name=Rex,age=2], Pet[name=,age=null]]]"
    )


def test_render_optional_distinguishes_null_from_empty_string(spark):
    pairs = evaluate(
        spark, lambda text: render_tuple(F.lit(1), render_optional(text)), "", None
    )
    assert pairs == ["(1,Optional[])", "(1,Optional.empty)"]


def test_xml_omits_nulls_and_self_closes_empty_containers(spark):
    assert rendered(spark, xml_fragment, "owner", {"pets": "pet"}) == [
        "<owner><id>1</id><home><city>Ulm</city></home><scores><item>3</item></scores>"
        "<pets><pet><name>Rex</name><age>2</age></pet><pet><name></name></pet></pets></owner>",
        "<owner><id>2</id><scores/></owner>",
        "<owner><home/><pets><pet/></pets></owner>",
    ]


def test_xml_text_is_single_line_and_round_trips(spark):
    string_type = spark.createDataFrame([], "text string").schema["text"].dataType
    fragments = evaluate(
        spark, lambda text: xml_fragment(text, string_type, "id"), *EDGE_CASE_STRINGS
    )
    assert "<id>A &amp; &lt;B&gt;</id>" in fragments
    assert all(len(fragment.splitlines()) == 1 for fragment in fragments)
    assert [
        ElementTree.fromstring(fragment).text or "" for fragment in fragments
    ] == EDGE_CASE_STRINGS
    assert (
        evaluate(spark, lambda fragment: extract_first_text(fragment, "id"), *fragments)
        == EDGE_CASE_STRINGS
    )


def test_csv_fields_round_trip(spark):
    fields = evaluate(spark, render_csv_field, *EDGE_CASE_STRINGS)
    assert fields[:3] == ["", '" a "', '"a,b"']
    assert next(csv.reader([",".join(fields)])) == EDGE_CASE_STRINGS


def test_default_if_null_replaces_null_structs_but_not_null_fields(spark):
    cities_df = spark.createDataFrame(ROWS, SCHEMA).select(
        default_if_null("home", {"city": "nowhere"})["city"]
    )
    assert collect_rows(cities_df) == [("Ulm",), ("nowhere",), (None,)]


def test_custom_document_format_parses_valid_xml_and_rejects_invalid_xml(spark):
    note_format = DocumentFormat(
        "notes", "note", "_lang string, pages int, tag array<string>"
    )
    # Synthetic XML external entity (XXE) payload; the file reference must never be resolved.
    xxe_xml = '<!DOCTYPE note [<!ENTITY e SYSTEM "file:///made-up">]><note><tag>&e;</tag></note>'
    valid_xml = (
        '<note lang="de"><pages>2</pages><pages>3</pages><tag> a</tag><tag/></note>'
    )
    parsed_df = note_format.parse(
        documents(
            spark, valid_xml, "<note><pages>two</pages></note>", xxe_xml, "<memo/>"
        )
    )
    assert_same_rows(
        filter_readable(parsed_df).select("content.*"),
        [("de", 2, [" a", ""]), (None, None, [])],
    )
    rejected_df = filter_unreadable(parsed_df).select("xml_text", "reason")
    assert_same_rows(rejected_df, [(xxe_xml, "malformed"), ("<memo/>", "wrong_root")])
