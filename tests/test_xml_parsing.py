"""XML is parsed incrementally, and chunk boundaries do not affect the result."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordnest.catalog import COUNTERPARTY_DOCUMENTS
from recordnest.functions import xml_parsing
from recordnest.functions.xml_parsing import element_paths, parse_xml
from recordnest.plans.counterparties.documents import extract_counterparty_elements
from tests.support import documents, evaluate, collect_rows

# All test documents are synthetic, and some are intentionally malformed.
COUNTERPARTY_XML = (
    "<counterparty><id>A_1</id><name>Alder</name><type>Bank</type><ratings><rating><grade>P1</grade><type>Own</type>"
    "<validFrom>2025-01-01</validFrom><validTo>2025-12-31</validTo></rating></ratings></counterparty>"
)
NOTE_XML = (
    '<?xml version="1.0" encoding="ISO-8859-1"?><!-- a remark --><note lang="de">'
    "<tag>é𝔘 &amp; <![CDATA[<b>]]></tag><other/><title/><tag>a<other/>b</tag>"
    "<author><name>Ann</name><tag>inner</tag></author><title>second</title>"
    "<author><name>Bo</name><name>Cy</name></author><tag/></note>"
)
NOTE_SCHEMA = """_lang string, title string, absent string, tag array<string>, `.//name` array<string>,
    none array<string>, author struct<name: string, born: string, tag: array<string>>"""


@pytest.fixture(params=[1, 7, 100, 10_000])
def any_step(request, monkeypatch):
    monkeypatch.setattr(xml_parsing, "STEP_BYTES", request.param)


@pytest.mark.parametrize(
    "small, large",
    [((400, 10), (1_600, 10)), ((1, 4_000), (1, 16_000))],
    ids=["more", "longer"],
)
def test_worker_allocations_stay_bounded_as_document_count_or_size_grows(
    spark, monkeypatch, small, large
):
    def count_allocated_blocks(_element):
        # Creating a worker's first Arrow array imports pandas, which must happen before the first measurement.
        pa.array([])
        return str(sys.getallocatedblocks())

    monkeypatch.setattr(xml_parsing, "_own_text", count_allocated_blocks)

    def measure_allocation_growth(num_files, records_per_file):
        xml_texts = [
            f"<counterparties>{COUNTERPARTY_XML * records_per_file}</counterparties>"
        ] * num_files
        elements_df = extract_counterparty_elements(
            COUNTERPARTY_DOCUMENTS.parse(documents(spark, *xml_texts).repartition(1))
        )
        block_counts = [
            int(count) for (count,) in collect_rows(elements_df.select("id"))
        ]
        assert len(block_counts) == num_files * records_per_file
        return max(block_counts) - block_counts[0]

    assert measure_allocation_growth(*large) < 2 * measure_allocation_growth(*small)


def test_parsed_content_is_independent_of_chunk_size(spark, any_step):
    xml_texts = [
        NOTE_XML,
        NOTE_XML[:-1],
        None,
        f"{NOTE_XML}<note/>",
        "",
        NOTE_XML.replace("note", "memo"),
        "<!DOCTYPE note><note/>",
        NOTE_XML,
    ]
    parsed = evaluate(
        spark,
        lambda text: parse_xml(text, "note", StructType.fromDDL(NOTE_SCHEMA)),
        *xml_texts,
    )
    expected_note = (
        None,
        (
            "de",
            "",
            None,
            ("é𝔘 & <b>", "ab", ""),
            ("Ann", "Bo", "Cy"),
            (),
            ("Ann", None, ("inner",)),
        ),
    )
    assert parsed == [
        expected_note,
        *[("malformed", None)] * 4,
        ("wrong_root", None),
        ("malformed", None),
        expected_note,
    ]


def test_fields_requiring_full_root_element_are_parsed_across_chunks(spark, any_step):
    schema = StructType.fromDDL("`.` array<struct<title: string>>, `tag[2]` string")
    assert evaluate(spark, lambda text: parse_xml(text, "note", schema), NOTE_XML) == [
        (None, ((("",),), "ab"))
    ]


def test_element_paths_are_counted_across_chunks(spark, any_step):
    paths, malformed_xml_paths = evaluate(spark, element_paths, NOTE_XML, NOTE_XML[:-1])
    assert malformed_xml_paths == ()
    assert sorted(paths) == [
        ("/note", 1, 1),
        ("/note/author", 2, 2),
        ("/note/author/name", 3, 2),
        ("/note/author/tag", 1, 1),
        ("/note/other", 1, 1),
        ("/note/tag", 3, 3),
        ("/note/tag/other", 1, 1),
        ("/note/title", 2, 2),
    ]


def test_results_stay_aligned_with_rows_when_column_is_parsed_twice(
    spark, any_step, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    notes_df = documents(
        spark, *[f"<note>{'<tag/>' * count}</note>" for count in range(30)]
    ).repartition(1)
    parsed = parse_xml("xml_text", "note", StructType.fromDDL("tag array<string>"))
    counts_df = notes_df.select(
        "file_name",
        F.size(parsed["content"]["tag"]),
        element_paths("xml_text")["elements"],
    )
    actual = {
        name: (tag_count, sum(element_counts))
        for name, tag_count, element_counts in collect_rows(counts_df)
    }
    assert actual == {f"{count}.xml": (count, count + 1) for count in range(30)}
