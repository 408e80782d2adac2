"""Tests for incremental jobs: idempotent reruns, out-of-order deliveries and interrupted commits.

All deliveries are synthetic test data, including the deliberately malformed lines and documents.
"""

from contextlib import contextmanager
from datetime import timedelta

import pytest

from recordnest.catalog import (
    COUNTERPARTIES,
    DRAWINGS,
    INTEREST_LINES,
    LOAN_DOCUMENTS,
    LOANS,
    PERSON_LINES,
    RATINGS,
)
from recordnest.plans.counterparties.register import (
    upsert_counterparties,
    build_version_history,
)
from recordnest.plans.feeds.screening import gate_files
from recordnest.plans.loans.documents import merge_loan_documents
from recordnest.plans.quality.delivery import import_delivery
from recordnest.plans.ratings.history import merge_ratings
from recordnest.sinks import commits as commits_module
from recordnest.sinks.commits import Commits
from tests.support import assert_same_rows, collect_rows, utc


@pytest.fixture
def store(spark, tmp_path):
    def write_table(table, rows):
        spark.createDataFrame(rows, table.schema).write.parquet(
            table.path(str(tmp_path))
        )
        return table.path(str(tmp_path))

    return write_table


@pytest.fixture
def stopped(monkeypatch):
    """Interrupt a job after it writes its tables but before it marks the commit complete."""

    def interrupt(*_):
        raise InterruptedError

    @contextmanager
    def expect_interruption():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(commits_module, "mark_complete", interrupt)
            yield

    return expect_interruption


def test_readers_see_only_completed_commits(spark, output):
    commit_log = Commits(spark, output)
    assert commit_log.read_latest("numbers") is None
    for size in range(1, 12):
        commit_log.append({"numbers": spark.range(0, size, 1, 1)})
    assert commit_log.read_latest("numbers").count() == 11
    assert commit_log.read_all("numbers").count() == 66
    with pytest.raises(InterruptedError), commit_log.transaction() as write:
        write({"numbers": spark.range(1)})
        raise InterruptedError
    assert commit_log.read_latest("numbers").count() == 11


def test_counterparty_upsert_handles_reruns_late_data_and_interruptions(
    spark, store, deliver, output, stopped
):
    existing_rows = [
        ("A", "Oak", "Bank"),
        ("A", "Zed", None),
        ("B", "Elm", "Bank"),
        ("C", None, None),
    ]
    register_path = store(COUNTERPARTIES, existing_rows)
    newer_path = deliver(
        "newer/all.csv",
        "A;Oak;Bank",
        "B;Ash;Bank",
        "D;Fir;Fund",
        "bad",
        at=utc(2025, 2, 1),
    )
    older_path = deliver(
        "older/all.csv", "B;Old;Bank", "E;Yew;Fund", at=utc(2025, 1, 1)
    )
    expected = [
        ("A", "Oak", "Bank", "keep"),
        ("B", "Ash", "Bank", "update"),
        ("C", None, None, "keep"),
        ("D", "Fir", "Fund", "insert"),
    ]
    for _ in range(2):
        assert_same_rows(
            upsert_counterparties(spark, register_path, newer_path, output).drop(
                "received_at"
            ),
            expected,
        )
    assert collect_rows(
        spark.read.parquet(f"{output}/quarantine").select("raw_line")
    ) == [("bad",)]
    with stopped():
        upsert_counterparties(spark, register_path, older_path, output)
    assert_same_rows(
        Commits(spark, output).read_latest("counterparties").drop("received_at"),
        expected,
    )
    merged_df = upsert_counterparties(spark, register_path, older_path, output)
    assert_same_rows(
        merged_df.drop("received_at"), [*expected, ("E", "Yew", "Fund", "insert")]
    )


def test_incoming_rating_overrides_newer_stored_rating_in_every_run(
    spark, store, deliver, output, stopped
):
    later_ts = utc(2030, 1, 1)
    existing_rows = [
        ("A", "N", "P1", "d1", "e", later_ts),
        ("A", "N", "P2", "d2", "e", later_ts),
        ("A", None, "P3", "d", "e", later_ts),
    ]
    history_path = store(RATINGS, existing_rows)
    first_path = deliver(
        "first/all.csv", "A;N;DF;d1;f", "B;N;S1;d1;f", at=utc(2025, 1, 1)
    )
    second_path = deliver("second/all.csv", "B;N;S2;d1;g", at=utc(2025, 2, 1))
    expected = [
        ("A", "N", "d1", "DF", "f", "replaced"),
        ("A", "N", "d2", "P2", "e", "stored"),
        ("B", "N", "d1", "S2", "g", "inserted"),
    ]
    merge_ratings(spark, history_path, first_path, output)
    with stopped():
        merge_ratings(spark, history_path, second_path, output)
    for delivery_path in (second_path, first_path):
        assert_same_rows(
            merge_ratings(spark, history_path, delivery_path, output).drop(
                "received_at"
            ),
            expected,
        )
    assert collect_rows(
        Commits(spark, output).read_latest("quarantined_ratings").select("grade")
    ) == [("P3",)]


def test_loans_and_drawings_are_committed_atomically(
    spark, odd_data, deliver, output, stopped
):
    def read_committed_tables():
        return [
            collect_rows(Commits(spark, output).read_latest(name))
            for name in ("loans", "drawings")
        ]

    table_paths = LOANS.path(odd_data), DRAWINGS.path(odd_data)
    merged_tables = merge_loan_documents(
        spark, *table_paths, LOAN_DOCUMENTS.path(odd_data), output
    )
    assert merged_tables["loans"].columns == [
        *LOANS.load(spark, odd_data).columns,
        "origin",
    ]
    assert merged_tables["drawings"].columns == DRAWINGS.load(spark, odd_data).columns
    reasons_df = merged_tables["quarantine"].select("reason").distinct()
    assert_same_rows(reasons_df, [("malformed",), ("wrong_root",), ("missing_id",)])
    loans, drawings = read_committed_tables()

    new_path = deliver(
        "new/500.xml",
        "<loan><id>500</id><drawings><drawing><id>1</id></drawing></drawings></loan>",
    )
    merge_loan_documents(spark, *table_paths, LOAN_DOCUMENTS.path(odd_data), output)
    with stopped():
        merge_loan_documents(spark, *table_paths, new_path, output)
    for current, previous in zip(read_committed_tables(), (loans, drawings)):
        assert_same_rows(current, previous)

    merge_loan_documents(spark, *table_paths, new_path, output)
    assert list(map(len, read_committed_tables())) == [
        len(loans) + 1,
        len(drawings) + 1,
    ]


def test_gate_files_is_idempotent_and_loads_corrected_files(
    spark, deliver, output, stopped
):
    deliver("persons/good.csv", "1,Ana,Roe", "1,Ana,Roe")
    paths = {PERSON_LINES: deliver("persons/mixed.csv", "2,Bo,Poe", "x,Cy,Doe", "4,Di")}
    accepted = ("person_lines", f"{paths[PERSON_LINES]}/good.csv", 2, 0, True, None, 2)
    rejected = (
        "person_lines",
        f"{paths[PERSON_LINES]}/mixed.csv",
        3,
        2,
        False,
        "4,Di",
        0,
    )

    def read_loaded_ids():
        return sorted(
            collect_rows(
                Commits(spark, output).read_all("person_lines").select("person_id")
            )
        )

    with stopped():
        gate_files(spark, paths, output)
    for _ in range(2):
        assert_same_rows(gate_files(spark, paths, output), [accepted, rejected])
        assert read_loaded_ids() == [(1,), (1,)]
    deliver("persons/mixed.csv", "2,Bo,Poe")
    assert_same_rows(
        gate_files(spark, paths, output),
        [accepted, (*rejected[:2], 1, 0, True, None, 1)],
    )
    assert (
        gate_files(
            spark, {INTEREST_LINES: deliver("interests/good.csv", "1,Go")}, output
        ).count()
        == 3
    )
    assert read_loaded_ids() == [(1,), (1,), (2,)]


def test_gate_files_distinguishes_same_filename_in_different_directories(
    spark, deliver, tmp_path, output
):
    def validate_and_load(pattern):
        validation_results = collect_rows(
            gate_files(spark, {PERSON_LINES: f"{tmp_path}/inbox/{pattern}"}, output)
        )
        loaded_ids = collect_rows(
            Commits(spark, output).read_all("person_lines").select("person_id")
        )
        return {row[1].split("/")[-2]: row[4] for row in validation_results}, sorted(
            loaded_ids
        )

    deliver("january/all.csv", "1,Ana,Roe")
    deliver("broken/all.csv", "2,Bo,Poe", "bad")
    assert validate_and_load("*/all.csv") == (
        {"january": True, "broken": False},
        [(1,)],
    )
    deliver("february/all.csv", "3,Cy,Doe")
    for pattern in ("february", "*/all.csv"):
        assert validate_and_load(pattern) == (
            {"january": True, "broken": False, "february": True},
            [(1,), (3,)],
        )


def test_import_delivery_replaces_both_tables_atomically(
    spark, store, deliver, output, stopped
):
    def build_counterparty_xml(counterparty_id, type_code):
        return f"<counterparty><id>{counterparty_id}</id><type>{type_code}</type></counterparty>"

    def write_loan(loan_id, borrower_id):
        return deliver(
            f"loans/{loan_id}.xml",
            f"<loan><id>{loan_id}</id><countpartyId>{borrower_id}</countpartyId></loan>",
        )

    def read_committed(table, *columns):
        return sorted(
            collect_rows(Commits(spark, output).read_latest(table).select(*columns))
        )

    elements = [
        build_counterparty_xml("A", "Bank"),
        build_counterparty_xml("B", "Circus"),
        "<counterparty/>",
    ]
    counterparties_path = deliver(
        "parties/1.xml", "<counterparties>", *elements, "</counterparties>"
    )
    for loan_id, borrower_id in [
        ("+01", "A"),
        (2, "B"),
        (3, "C"),
        (4, "D"),
        ("x", "A"),
        (5, "&"),
    ]:
        loans_path = write_loan(loan_id, borrower_id)
    codes_path = deliver(
        "codes/types.xml",
        '<!DOCTYPE enums><enums domain="counterparty_type"><enum key="Bank"/></enums>',
    )
    input_paths = (
        counterparties_path,
        loans_path,
        codes_path,
        store(COUNTERPARTIES, [("B", None, None), ("C", None, None)]),
    )
    import_delivery(spark, *input_paths, output)
    assert read_committed("quarantine", "kind", "reason") == [
        *[("counterparty", reason) for reason in ("missing_id", "unknown_code")],
        *[
            ("loan", reason)
            for reason in (
                "borrower_refused",
                "borrower_unknown",
                "malformed",
                "missing_id",
            )
        ],
    ]

    deliver(
        "parties/1.xml",
        "<counterparties>",
        build_counterparty_xml("D", "Bank"),
        "</counterparties>",
    )
    with stopped():
        import_delivery(spark, *input_paths, output)
    assert (
        read_committed("counterparties", "id"),
        read_committed("loans", "loan_id"),
    ) == ([("A",)], [(1,), (3,)])
    import_delivery(spark, *input_paths, output)
    assert (
        read_committed("counterparties", "id"),
        read_committed("loans", "loan_id"),
    ) == ([("D",)], [(2,), (3,), (4,)])


def test_long_history_has_no_gaps_and_reverted_value_creates_new_version(
    spark, any_slices
):
    timestamps = [utc(2025, 1, 1) + timedelta(hours=hour) for hour in range(90)]
    names = (["Oak"] * 3 + ["Oak "] * 3) * 15
    rows = [
        ("A", name, type_code, ts)
        for name, ts in zip(names, timestamps)
        for type_code in ("Bank", "")
    ]
    boundaries = [*timestamps[::3], None]
    expected = [
        (
            "A",
            n + 1,
            "Oak " if n % 2 else "Oak",
            "Bank",
            boundaries[n],
            boundaries[n + 1],
        )
        for n in range(30)
    ]
    incoming_df = spark.createDataFrame(
        rows, f"{COUNTERPARTIES.schema}, received_at timestamp"
    )
    assert_same_rows(build_version_history(incoming_df), expected)
