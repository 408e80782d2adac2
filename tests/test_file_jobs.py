"""Test jobs against files on disk, covering output, quarantine, validation errors and reruns.

All input files are synthetic, including the deliberately malformed lines and documents.
"""

from pathlib import Path
from types import SimpleNamespace
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from recordnest import BadLineError
from recordnest.catalog import (
    COUNTERPARTY_LINES,
    DRAWINGS,
    FEEDS,
    LOANS,
    PERSON_LINES,
    RATING_LINES,
)
from recordnest.equivalent_sql import load_named_sql
from recordnest.operators.groups import SLICE_ROWS_CONFIG_KEY
from recordnest.plans.counterparties import backfill, export
from recordnest.plans.counterparties.changes import (
    apply_counterparty_changes,
    export_counterparty_changes,
)
from recordnest.plans.counterparties.documents import (
    export_counterparty_documents,
    flatten_counterparty_documents,
    load_counterparty_documents,
)
from recordnest.plans.feeds.conversion import clean_files, convert_files
from recordnest.plans.feeds.inspection import surplus_tokens
from recordnest.plans.feeds.loading import load_feeds
from recordnest.plans.loans.documents import (
    export_loan_documents,
    export_loans,
    load_loan_documents,
)
from recordnest.plans.staff.profiles import export_profiles, list_profiles
from recordnest.plans.staff.untyped import list_untyped_interests
from recordnest.sources.files import (
    read_documents,
    read_lines,
    read_raw_lines,
    unpack_lines,
)
from recordnest.storage import (
    require_disjoint_paths,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support import (
    assert_same_rows,
    lines,
    collect_rows,
    sql_rows,
    utc,
    read_output_lines,
)

OAK = (
    "<counterparty><id>C1</id><name>Oak &amp; Ash </name><type>Other</type><ratings>"
    "<rating><type>North</type><grade></grade><validFrom>2019</validFrom><validTill>x</validTill></rating>"
    "<rating><type>North</type><grade>P1</grade><validFrom>2020</validFrom><validTill>y</validTill></rating>"
    "</ratings></counterparty>"
)
ELM_XML = "<counterparty><id>C&lt;2&gt;</id><name>Elm</name><type>Other</type><ratings/></counterparty>"


def read_quarantine(spark, output, *columns):
    return spark.read.parquet(f"{output}/quarantine").select(*columns)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def feeds(deliver):
    deliver(
        "parties/january.csv",
        "C1;Oak & Ash ;Other",
        "C3;short",
        at=utc(2025, 1, 31, 23),
    )
    deliver(
        "ratings/january.csv",
        "C1;North;P1;2020;y",
        "C9;North;P1;2020;y",
        at=utc(2025, 1, 5),
    )
    return (
        deliver("parties/march.csv", "C<2>;Elm;Other", at=utc(2025, 3, 1)),
        deliver("ratings/april.csv", "C1;North;;2019;x", at=utc(2025, 4, 1)),
    )


@pytest.fixture
def staff(deliver):
    return (
        deliver("persons/all.csv", "1,Ana,Roe", "3,Zoë,Poe", "x,Bad,Id"),
        deliver("knowledge/all.csv", "01,SQL,High"),
        deliver("interests/all.csv", "1,Go", "1,Chess", "03,Go"),
    )


def test_export_writes_one_fragment_per_line(spark, feeds, output):
    assert_same_rows(
        export.export_counterparties(spark, *feeds, output),
        [("C1", 2, OAK), ("C<2>", 0, ELM_XML)],
    )
    assert read_output_lines(f"{output}/fragments") == [ELM_XML, OAK]
    assert Path(output, "fragments/_SUCCESS").exists()
    assert collect_rows(read_quarantine(spark, output, "file_name", "raw_line")) == [
        (f"{feeds[0]}/january.csv", "C3;short")
    ]


def test_rerun_removes_stale_part_files(spark, deliver, feeds, output):
    large_feed = deliver(
        "many/all.csv", *[f"C{number};Fir;Other" for number in range(30)]
    )
    export.export_counterparties(spark, large_feed, feeds[1], output, files=3)
    assert len(list(Path(output, "fragments").glob("part-*"))) == 3
    Path(output, "fragments/part-of-a-stopped-run.txt").write_text("stale\n")
    export.export_counterparties(spark, *feeds, output, files=1)
    assert len(list(Path(output, "fragments").glob("part-*"))) == 1
    assert read_output_lines(f"{output}/fragments") == [ELM_XML, OAK]


def test_clean_files_overwrites_stale_output(spark, deliver, feeds, output):
    stale_feed = deliver(
        "stale/all.csv", *[f"C{number};Fir;Other" for number in range(9)]
    )
    clean_files(spark, COUNTERPARTY_LINES, stale_feed, output, files=3)
    clean_files(spark, COUNTERPARTY_LINES, feeds[0], output)
    assert read_output_lines(f"{output}/lines") == [
        "C1;Oak & Ash ;Other",
        "C<2>;Elm;Other",
    ]


def test_strict_export_fails_before_modifying_existing_output(spark, feeds, output):
    export.export_counterparties(spark, *feeds, output)
    mtimes_before = get_file_mtimes(output)
    with pytest.raises(BadLineError, match="january.csv.*C3;short"):
        export.export_counterparties(spark, *feeds, output, strict=True)
    assert get_file_mtimes(output) == mtimes_before
    export.export_counterparties(
        spark, f"{feeds[0]}/march.csv", feeds[1], output, strict=True
    )
    assert read_output_lines(f"{output}/fragments") == [ELM_XML]
    assert read_quarantine(spark, output, "raw_line").isEmpty()


def test_rejects_overlapping_input_and_output_paths(spark, feeds, tmp_path):
    (tmp_path / "link").symlink_to(tmp_path / "inbox")
    mtimes_before = get_file_mtimes(tmp_path / "inbox")
    path_aliases = [f"file://{feeds[1]}/", tmp_path / "link", tmp_path / "a/../inbox"]
    for output in [tmp_path, feeds[0], f"{feeds[0]}/out", *path_aliases]:
        with pytest.raises(ValueError, match="overlaps"):
            export.export_counterparties(spark, *feeds, str(output))
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, feeds[0], f"{tmp_path}/*/*/march.csv")
    require_disjoint_paths(spark, f"{feeds[0]}-export", *feeds)
    assert get_file_mtimes(tmp_path / "inbox") == mtimes_before


@pytest.mark.parametrize(
    "name", ["fragments/notes.txt", "fragments/parties/all.csv", "fragments"]
)
def test_export_does_not_overwrite_user_files(spark, feeds, output, name):
    user_file = Path(output, name)
    user_file.parent.mkdir(parents=True)
    user_file.write_text("precious")
    with pytest.raises(FileExistsError, match="no job wrote"):
        export.export_counterparties(spark, *feeds, output)
    assert user_file.read_text() == "precious"


def test_incremental_changes_merge_without_modifying_base_export(spark, feeds, output):
    export.export_counterparties(spark, feeds[0], f"{feeds[1]}/january.csv", output)
    mtimes_before = get_file_mtimes(output)
    changes_df = export_counterparty_changes(
        spark, *feeds, output, since=utc(2025, 4, 1)
    )
    assert collect_rows(changes_df) == [("C1", 2, OAK)]
    assert get_file_mtimes(output).items() > mtimes_before.items()
    apply_counterparty_changes(
        spark, f"{output}/fragments", f"{output}/since-*/fragments", f"{output}-current"
    )
    assert read_output_lines(f"{output}-current/fragments") == [ELM_XML, OAK]


def test_interrupted_backfill_resumes_and_skips_completed_partitions(
    spark, feeds, output, monkeypatch
):
    january_path, march_path = (
        f"{output}/fragments/delivery_month=2025-0{month}" for month in (1, 3)
    )
    original_mark_complete = backfill.mark_complete

    def fail_on_march_partition(session, folder):
        if folder == march_path:
            raise InterruptedError
        original_mark_complete(session, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "mark_complete", fail_on_march_partition)
        backfill.backfill_counterparty_exports(spark, *feeds, output, months_per_pass=1)
    january_mtimes = get_file_mtimes(january_path)
    incomplete_march_mtimes = get_file_mtimes(march_path)

    resumed_rows = collect_rows(
        backfill.backfill_counterparty_exports(spark, *feeds, output)
    )
    assert sorted(row[:3] for row in resumed_rows) == [
        ("2025-01", "C1", 1),
        ("2025-03", "C<2>", 0),
    ]
    assert get_file_mtimes(january_path) == january_mtimes
    assert get_file_mtimes(march_path).keys().isdisjoint(incomplete_march_mtimes)

    march_mtimes = get_file_mtimes(march_path)
    assert_same_rows(
        backfill.backfill_counterparty_exports(spark, *feeds, output, redo=["2025-01"]),
        resumed_rows,
    )
    assert get_file_mtimes(january_path) != january_mtimes
    assert get_file_mtimes(march_path) == march_mtimes


def test_import_quarantines_only_the_malformed_fragment(spark, deliver, output):
    imported_df = export.import_counterparty_fragments(
        spark, deliver("export/part-0.txt", OAK, OAK[:-5], ELM_XML), output
    )
    ratings = [("North", "", "2019", "x"), ("North", "P1", "2020", "y")]
    assert_same_rows(
        imported_df,
        [
            ("C1", "Oak & Ash ", "Other", 1, 1, ratings),
            ("C<2>", "Elm", "Other", 1, 1, []),
        ],
    )
    assert collect_rows(read_quarantine(spark, output, "xml_text", "reason")) == [
        (OAK[:-5], "malformed")
    ]


@pytest.mark.parametrize("files", [None, 7])
def test_every_exported_document_is_well_formed(spark, deliver, feeds, output, files):
    deliver("parties/control.csv", "C4;Bell \x07;Other")
    export_counterparty_documents(spark, *feeds, output, files)
    parts = list(Path(output, "documents").glob("part-*"))
    assert all(
        part.read_text("utf-8").startswith('<?xml version="1.0" encoding="UTF-8"?>')
        for part in parts
    )
    roots = [ElementTree.parse(part).getroot() for part in parts]
    assert {root.tag for root in roots} == {"counterparties"}
    elements = {element.findtext("name"): element for root in roots for element in root}
    assert elements.keys() == {"Oak & Ash ", "Elm"}
    assert [child.tag for child in elements["Elm"]] == ["id", "name", "type", "ratings"]
    rating = elements["Oak & Ash "].find("ratings/rating")
    assert [child.tag for child in rating] == ["grade", "type", "validFrom", "validTo"]
    assert_same_rows(
        read_quarantine(spark, output, "reason"),
        [("too_few_tokens",), ("forbidden_in_xml",)],
    )


def test_exported_documents_preserve_special_characters(spark, deliver, output):
    texts = [
        " \t",
        "&#38",
        "&amp",
        "]]>",
        "<rating></type>",
        "'\"",
        "a\x7f\x85 & b",
        "\N{LINE SEPARATOR}𝔘" * 3000,
    ]
    parties = deliver("parties/all.csv", *[f"{text};{text};{text}" for text in texts])
    ratings = deliver("ratings/all.csv", *[";".join([text] * 5) for text in texts])
    assert_same_rows(
        export_counterparty_documents(spark, parties, ratings, output),
        [[text] * 7 for text in texts],
    )
    documents = [
        ElementTree.parse(part) for part in Path(output, "documents").glob("part-*")
    ]
    assert sorted(
        element.text for document in documents for element in document.iter("validTo")
    ) == sorted(texts)


def test_feeds_round_trip_through_xml_documents(spark, feeds, output):
    export_counterparty_documents(spark, *feeds, f"{output}/xml")
    flatten_counterparty_documents(spark, f"{output}/xml/documents", f"{output}/flat")
    flattened_paths = [
        f"{output}/flat/{target}" for target in ("counterparty", "rating")
    ]
    export.export_counterparties(
        spark, *flattened_paths, f"{output}/again", strict=True
    )
    assert read_output_lines(f"{output}/again/fragments") == [ELM_XML, OAK]


def test_malformed_documents_and_unserializable_records_are_quarantined(
    spark, deliver, output
):
    counterparty_xml = "<counterparty><id>C1</id><name>a;b</name><type>T</type><ratings><rating/></ratings></counterparty>"
    deliver("xml/cut öff+ 5%.xml", f"<counterparties>{counterparty_xml}")
    deliver("xml/empty.xml")
    folder = deliver(
        "xml/whole.xml", "<counterparties>", counterparty_xml, "</counterparties>"
    )
    loaded_df = load_counterparty_documents(spark, folder, output)
    assert collect_rows(loaded_df.select("file_name", "id", "ratings")) == [
        (f"{folder}/whole.xml", "C1", ((None,) * 4,))
    ]
    assert_same_rows(
        read_quarantine(spark, output, "file_name", "xml_text"),
        [
            (f"{folder}/cut öff+ 5%.xml", f"<counterparties>{counterparty_xml}"),
            (f"{folder}/empty.xml", ""),
        ],
    )
    assert flatten_counterparty_documents(spark, folder, output).isEmpty()
    reasons_df = spark.read.parquet(f"{output}/quarantined_records").select(
        "target", "reason"
    )
    assert_same_rows(
        reasons_df,
        [
            ("counterparty", "separator_in_value"),
            ("rating", "counterparty_quarantined"),
        ],
    )


def test_load_tolerates_deep_nesting_bom_and_invalid_utf8(spark, deliver, output):
    deliver(
        "xml/deep.xml", "<loan><id>2</id>", "<a>" * 50_000, "</a>" * 50_000, "</loan>"
    )
    folder = deliver(
        "xml/marked.xml",
        '\ufeff<?xml version="1.0" encoding="UTF-8"?><loan><id>1</id></loan>',
    )
    Path(folder, "latin.xml").write_bytes(
        "<loan><id>3</id><remark>é</remark></loan>".encode("latin-1")
    )
    Path(folder, "binary.xml").write_bytes(bytes(range(256)))
    assert_same_rows(
        load_loan_documents(spark, folder, output).select("loan_id"), [(1,), (2,)]
    )
    assert_same_rows(
        read_quarantine(spark, output, "file_name"),
        [(f"{folder}/latin.xml",), (f"{folder}/binary.xml",)],
    )


def test_exported_loans_round_trip(spark, odd_data, deliver, output):
    exported = dict(
        collect_rows(
            export_loans(spark, LOANS.path(odd_data), DRAWINGS.path(odd_data), output)
        )
    )
    assert read_output_lines(f"{output}/fragments") == sorted(exported.values())
    exported = {loan_id: xml for loan_id, xml in exported.items() if "\x01" not in xml}
    (folder,) = {
        deliver(f"loans/{loan_id}.xml", xml) for loan_id, xml in exported.items()
    }
    loaded_df = load_loan_documents(spark, folder, f"{output}-loaded").select(
        "loan_id", F.size("drawings")
    )
    assert_same_rows(
        loaded_df,
        [(loan_id, xml.count("<drawing>")) for loan_id, xml in exported.items()],
    )


def test_every_loan_round_trips_as_document_or_is_quarantined(
    spark, odd_data, output, any_slices
):
    export_loan_documents(spark, LOANS.path(odd_data), DRAWINGS.path(odd_data), output)
    documents = collect_rows(read_documents(spark, f"{output}/documents"))
    assert all(
        text.startswith('<?xml version="1.0" encoding="UTF-8"?>\n<loan>')
        for *_, text in documents
    )
    loaded_df = load_loan_documents(spark, f"{output}/documents", f"{output}-loaded")
    expected = sql_rows(odd_data, load_named_sql("exported_loans"))
    assert_same_rows(loaded_df.drop("file_name", "received_at"), expected)
    assert len({name for name, *_ in documents}) == len(expected)
    rejected_ids = {loan_id for loan_id, *_ in sql_rows(odd_data, "FROM loans")} - {
        row[0] for row in expected
    }
    assert rejected_ids
    assert_same_rows(
        read_quarantine(spark, output, "loan_id", "reason"),
        [(key, "forbidden_in_xml") for key in rejected_ids],
    )


def test_loan_with_many_drawings_is_streamed_and_rerun_removes_stale_files(
    spark, tmp_path, output, configure
):
    loans_path, drawings_path = (str(tmp_path / name) for name in ("loans", "drawings"))
    start_date = F.when(
        F.col("id") == 2, F.make_date(F.lit(10_000), F.lit(1), F.lit(1))
    ).alias("start_date")
    spark.range(3).select(F.col("id").alias("loan_id"), start_date).write.parquet(
        loans_path
    )
    spark.range(2000).toDF("drawing_id").withColumn(
        "loan_id", F.lit(1).cast("long")
    ).write.parquet(drawings_path)
    for slice_rows, expected_streamed_count in [(100, 1), (100_000, 0)]:
        configure(SLICE_ROWS_CONFIG_KEY, slice_rows)
        exported_df = export_loan_documents(
            spark, loans_path, drawings_path, output
        ).select("loan_id", "drawings.drawing_id")
        assert_same_rows(exported_df, [(0, []), (1, list(range(2000)))])
        streamed_documents = [
            path.read_text("utf-8") for path in Path(output, "documents").glob("*.txt")
        ]
        assert len(streamed_documents) == expected_streamed_count
        assert all(
            line.count("<drawing>") < 1000
            for text in streamed_documents
            for line in text.splitlines()
        )
    assert collect_rows(read_quarantine(spark, output, "loan_id", "reason")) == [
        (2, "year_out_of_range")
    ]


def test_counterparty_with_many_ratings_is_streamed_to_separate_document(
    spark, deliver, output, configure
):
    configure(SLICE_ROWS_CONFIG_KEY, 20)
    parties = deliver(
        "parties/all.csv", "A;Oak;Bank", "A;Oak;Bank", "A;<Ash>;Bank", "B;Elm;Bank"
    )
    ratings = deliver(
        "ratings/all.csv", *[f"A;North;P1;{number:03};x" for number in range(500)]
    )
    expected = [
        ("A", name, f"{number:03}")
        for name in ("Oak", "Oak", "<Ash>")
        for number in range(500)
    ]
    exported_df = export_counterparty_documents(spark, parties, ratings, output).select(
        "id", "name", "valid_from"
    )
    assert_same_rows(exported_df, [*expected, ("B", "Elm", None)])
    parts = list(Path(output, "documents").glob("part-*"))
    assert (
        max(
            line.count("<rating>")
            for part in parts
            for line in part.read_text("utf-8").splitlines()
        )
        < 250
    )
    elements = [
        element for part in parts for element in ElementTree.parse(part).getroot()
    ]
    assert sorted(len(element.find("ratings")) for element in elements) == [
        0,
        500,
        500,
        500,
    ]


def test_import_of_paginated_export_preserves_page_numbers(spark, deliver, output):
    parties = deliver("parties/all.csv", "A;Oak;Bank")
    ratings = deliver(
        "ratings/all.csv", *[f"A;North;P{number};from;till" for number in range(5)]
    )
    export.export_counterparties(spark, parties, ratings, output, page_size=2)
    imported_df = export.import_counterparty_fragments(
        spark, f"{output}/fragments", f"{output}-imported"
    )
    expected = [(1, 3, ["P0", "P1"]), (2, 3, ["P2", "P3"]), (3, 3, ["P4"])]
    assert_same_rows(
        imported_df.select("page", "page_count", "ratings.grade"), expected
    )


def test_fragments_parse_consistently_regardless_of_formatting_or_length(
    spark, deliver, output
):
    first_rating = OAK[
        OAK.index("<rating>") : OAK.index("</rating>") + len("</rating>")
    ]
    equivalent_xml = OAK.replace("<name>", "<!-- c --> <name>").replace(
        "&amp;", "&#38;"
    )
    folder = deliver(
        "export/part-0.txt",
        OAK,
        equivalent_xml,
        OAK.replace(first_rating, first_rating * 100_000),
        ELM_XML.replace("Elm", "\x01"),
    )
    rows = sorted(
        collect_rows(export.import_counterparty_fragments(spark, folder, output)),
        key=lambda row: len(row[-1]),
    )
    assert [len(row[-1]) for row in rows] == [2, 2, 100_001]
    assert rows[0] == rows[1] == (*rows[2][:-1], rows[2][-1][-2:])


@pytest.mark.parametrize("partitions", [1, 3])
def test_unpack_lines_preserves_content_and_file_name(
    spark, tmp_path, output, partitions
):
    raw_lines = [
        "\ufeff7,Ana,Roe",
        "\ufeff7,Ana,Roe",
        "\ufeff\ufeff",
        "",
        "8,Bo,\ufeffPoe",
    ]
    lines(spark, *raw_lines).repartition(partitions).write.parquet(
        PERSON_LINES.path(str(tmp_path))
    )
    (folder,) = unpack_lines(spark, PERSON_LINES.path(str(tmp_path)))
    assert_same_rows(read_raw_lines(spark, folder), zip(raw_lines))
    assert collect_rows(
        load_feeds(spark, {PERSON_LINES: folder}, output)["person_lines"]
    ) == [(8, "Bo", "\ufeffPoe")]
    assert (
        collect_rows(read_quarantine(spark, output, "file_name")) == [("feed.csv",)] * 4
    )


def test_every_surplus_token_is_reported(spark, tmp_path):
    for feed in FEEDS:
        lines(spark, "a;b;c;x;;y;", "a;b;c;x").write.parquet(feed.path(str(tmp_path)))
    surplus_df = surplus_tokens(spark, str(tmp_path)).filter(
        F.col("feed") == COUNTERPARTY_LINES.name
    )
    assert_same_rows(surplus_df.drop("feed"), [(4, "x", 2), (5, "", 1), (6, "y", 1)])


def test_profiles_join_on_numeric_ids(spark, staff, output):
    ana_profile = (
        "Person(id=1, forename=Ana, surname=Roe, knowledge=[KnowledgeItem(personId=1, name=SQL, level=High)], "
        "interests=[Chess, Go])"
    )
    zoe_profile = (
        "Person(id=3, forename=Zoë, surname=Poe, knowledge=[], interests=[Go])"
    )
    assert_same_rows(
        export_profiles(spark, *staff, output), [(1, ana_profile), (3, zoe_profile)]
    )
    assert read_output_lines(f"{output}/profiles") == [ana_profile, zoe_profile]
    assert collect_rows(read_quarantine(spark, output, "raw_line")) == [("x,Bad,Id",)]
    profiles_by_id = dict(collect_rows(list_profiles(spark, *staff, output)))
    assert (
        profiles_by_id[3]
        == "(3,Person[id=3,forename=Zoë,surname=Poe,knowledge=[],interests=[Go]])"
    )
    for job in (export_profiles, list_profiles):
        assert (
            dict(collect_rows(job(spark, *staff, output, label_prefix="Staff.")))[
                1
            ].count("Staff.")
            == 2
        )
        with pytest.raises(BadLineError, match="x,Bad,Id"):
            job(spark, *staff, output, strict=True)


def test_untyped_job_joins_on_string_ids(spark, staff, output):
    listing_df = list_untyped_interests(spark, staff[0], staff[2], output, strict=True)
    assert {line for _, key, line in collect_rows(listing_df) if key != "x"} == {
        "(1,[1, Ana, Roe])",
        "(1,([1, Ana, Roe],Optional[[Chess, Go]]))",
        "(3,[3, Zoë, Poe])",
        "(3,([3, Zoë, Poe],Optional.empty))",
    }


def test_reload_overwrites_tables(spark, feeds, staff, output):
    paths = {
        COUNTERPARTY_LINES: feeds[0],
        RATING_LINES: feeds[1],
        PERSON_LINES: staff[0],
    }
    for _ in range(2):
        load_feeds(spark, paths, output)
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in Path(output).iterdir()
    }
    assert row_counts == {
        "counterparty_lines": 2,
        "rating_lines": 3,
        "person_lines": 2,
        "quarantine": 2,
    }


def test_read_lines_handles_mixed_line_endings(spark, deliver):
    folder = deliver("mixed/100% a+b.csv", "a\r", "", "b\rc", at=utc(2025, 5, 1))
    expected = [
        (f"{folder}/100% a+b.csv", utc(2025, 5, 1), line)
        for line in ["a", "", "b", "c"]
    ]
    assert_same_rows(read_lines(spark, folder), expected)


def test_convert_files_applies_custom_mappings(spark, deliver, output):
    folder = deliver("numbers/all.txt", "2", "skip me", "21")
    convert_files(
        spark,
        folder,
        output,
        lambda line: line.try_cast("int"),
        lambda number: (number * 2).cast("string"),
    )
    assert read_output_lines(f"{output}/lines") == ["4", "42"]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "trial")
    second = create_scratch_folder(spark, "trial")
    assert first != second
    assert first.startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
