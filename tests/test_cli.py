from datetime import date
from pathlib import Path

import pytest

from recordnest.cli import build_parser, discover_commands, main
from recordnest.sinks.commits import Commits
from tests.support import collect_rows, read_output_lines


def test_discovers_jobs_streams_and_queries_but_not_helpers():
    names = discover_commands().keys()
    assert names >= {
        "export_counterparties",
        "gate_files",
        "maintain_profiles",
        "rating_spells",
        "check_column",
    }
    assert names.isdisjoint(
        {"intake", "text_files", "drain", "stream_table", "counterparty_fragments"}
    )
    assert "export_counterparties" in build_parser().format_help()


def test_every_command_is_documented():
    root = Path(__file__).parents[1]
    docs_text = (root / "README.md").read_text("utf-8") + (
        root / "docs/queries.md"
    ).read_text("utf-8")
    assert [name for name in discover_commands() if f"{name}`" not in docs_text] == []


def test_job_accepts_paths_as_options(spark, deliver, output):
    parties = deliver("parties/all.csv", "C1;Oak;Bank")
    ratings = deliver("ratings/all.csv", "C2;North;P1;a;b")
    main(
        [
            "export_counterparties",
            "--counterparties",
            parties,
            "--ratings",
            ratings,
            "--output",
            output,
            "--strict",
        ]
    )
    assert read_output_lines(f"{output}/fragments") == [
        "<counterparty><id>C1</id><name>Oak</name><type>Bank</type><ratings/></counterparty>"
    ]


def test_load_feeds_resolves_feeds_by_name(spark, deliver, output, capsys):
    main(
        [
            "load_feeds",
            "--paths",
            f"interest_lines={deliver('interests/all.csv', '+1,Go')}",
            "--output",
            output,
        ]
    )
    assert collect_rows(spark.read.parquet(f"{output}/interest_lines")) == [(1, "Go")]
    with pytest.raises(SystemExit):
        main(["load_feeds", "--paths", "hobbies=somewhere", "--output", output])
    assert "Unknown feed 'hobbies'" in capsys.readouterr().err


def test_query_accepts_typed_options_and_saves_result(spark, odd_data, output):
    main(
        [
            "ratings_as_of",
            "--data-dir",
            odd_data,
            "--day",
            "2020-03-01",
            "--save",
            output,
        ]
    )
    periods = collect_rows(
        spark.read.parquet(output).select("valid_from", "valid_till")
    )
    assert periods and all(
        valid_from <= date(2020, 3, 1) <= valid_till
        for valid_from, valid_till in periods
    )


def test_stream_processes_available_files_and_terminates(spark, deliver, output):
    main(
        [
            "ingest_ratings",
            "--ratings",
            deliver("ratings/all.csv", "C1;North;P1;a;b", "C1"),
            "--output",
            output,
        ]
    )
    assert [
        Commits(spark, output).read_all(name).count()
        for name in ("ratings", "quarantine")
    ] == [1, 1]
