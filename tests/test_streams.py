"""Streams give the batch result whatever the arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recordnest.equivalent_sql import get_equivalent_sql, load_named_sql
from recordnest.sinks import commits as commits_module
from recordnest.sinks.commits import Commits
from recordnest.sources.streams import Pace
from recordnest.streaming import drawings, history, nested, ratings
from recordnest.streaming.history import History, TouchedKeys
from recordnest.streaming.runner import STATE_STORE_SETTING
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sql_rows,
    utc,
)

STREAMS = {
    ratings.stream_rating_ingest: (
        ratings.ingest_ratings,
        ["rating_lines"],
        lambda commits: commits.read_all("ratings"),
    ),
    ratings.stream_latest_rating: (
        ratings.track_newest_ratings,
        ["ratings"],
        ratings.LATEST_RATINGS.read,
    ),
    ratings.stream_rating_month_counts: (
        ratings.count_ratings_by_month,
        ["ratings"],
        lambda commits: commits.read_latest("month_counts"),
    ),
    nested.stream_counterparty_xml: (
        nested.maintain_counterparty_fragments,
        ["counterparty_lines", "rating_lines"],
        nested.FRAGMENTS.read,
    ),
    nested.stream_person_profiles: (
        nested.maintain_profiles,
        ["person_lines", "knowledge_lines", "interest_lines"],
        nested.PROFILES.read,
    ),
    drawings.stream_waiting_drawings: (
        drawings.match_drawings,
        ["loans", "drawings"],
        drawings.MATCHES.read,
    ),
}
NUM_INPUT_BATCHES = 4


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_shuffled_arrivals_and_stops_give_the_batch_result(
    spark, query, odd_data, tmp_path, output, monkeypatch
):
    job, tables, read = STREAMS[query]
    folders = [tmp_path / f"{table}.parquet" for table in tables]
    mark_complete = commits_module.mark_complete
    monkeypatch.setattr(history, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(history, "ROWS_PER_BUCKET", 50)

    def arrive(folder, wave):
        rows = pq.read_table(Path(odd_data, folder.name))
        order = random.Random(4).sample(range(len(rows)), len(rows))
        pq.write_table(
            rows.take(order[wave::NUM_INPUT_BATCHES]), folder / f"{wave}.parquet"
        )

    def stop_before_marking(*_):
        raise InterruptedError

    def stop_after_marking(session, folder):
        mark_complete(session, folder)
        raise InterruptedError

    def run():
        job(spark, *map(str, folders), output).awaitTermination()

    for wave, stop in enumerate([None, stop_before_marking, stop_after_marking, None]):
        monkeypatch.setattr(history, "FEW_KEYS", 1000 if wave % 2 else 0)
        for folder in folders:
            folder.mkdir(exist_ok=True)
            arrive(folder, wave)
        if stop:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(commits_module, "mark_complete", stop)
                run()
        run()
    run()
    assert Commits(spark, output).numbers() == [0, 1, 2, 3]
    assert_matches_sql(
        read(Commits(spark, output)), odd_data, get_equivalent_sql(query)
    )
    quarantine = Commits(spark, output).read_all("quarantine")
    if tables[0].endswith("_lines"):
        bad_lines = f"SELECT feed, file_name, raw_line FROM ({load_named_sql('split_lines')}) WHERE reason IS NOT NULL"
        expected = [row for row in sql_rows(odd_data, bad_lines) if row[0] in tables]
        assert_same_rows(quarantine.select("feed", "file_name", "raw_line"), expected)
    elif "drawings" in tables:
        expected = sql_rows(
            odd_data,
            "SELECT drawing_id, outstanding FROM drawings WHERE loan_id IS NULL",
        )
        assert_same_rows(quarantine.select("drawing_id", "outstanding"), expected)


def test_a_late_batch_opens_about_as_many_paths_as_an_early_one(
    spark, odd_data, tmp_path, output, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 1)
    rows = pq.read_table(Path(odd_data, "ratings.parquet"))
    folder = tmp_path / "ratings.parquet"
    folder.mkdir()
    for number in range(52):
        pq.write_table(
            rows.take(list(range(number, len(rows), 52))), folder / f"{number}.parquet"
        )
    find = commits_module.find
    mark_complete = commits_module.mark_complete
    lookups = [0]

    def counting_find(session, pattern):
        found = find(session, pattern)
        lookups[-1] += max(len(found), 1)
        return found

    def end_batch(session, path):
        mark_complete(session, path)
        lookups.append(0)

    monkeypatch.setattr(commits_module, "find", counting_find)
    monkeypatch.setattr(commits_module, "mark_complete", end_batch)
    ratings.count_ratings_by_month(
        spark, str(folder), output, Pace(files_per_batch=1)
    ).awaitTermination()
    assert lookups[50] <= lookups[10] + 2
    counts = Commits(spark, output).read_latest("month_counts")
    assert_matches_sql(
        counts, odd_data, get_equivalent_sql(ratings.stream_rating_month_counts)
    )


def test_a_lookup_opens_only_the_buckets_of_its_keys(spark, output, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_BUCKET", 25)
    commits = Commits(spark, output)
    numbers = History("numbers", "id")
    for start in range(0, 500, 100):
        commits.append(
            numbers.additions(commits, spark.range(start, start + 100, 1, 1))
        )
    found = numbers.read(commits, TouchedKeys.of(spark.range(7, 500, 400), "id"))
    assert_same_rows(found, [(7,), (407,)])
    assert len(list(Path(output).glob("*/*/numbers-merged/_bucket=*"))) == 16
    assert len({Path(path).parent for path in found.inputFiles()}) <= 3


def test_state_is_kept_on_disk_without_changing_the_session(spark, odd_data, output):
    stream = ratings.track_newest_ratings(spark, f"{odd_data}/ratings.parquet", output)
    stream.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in stream.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_a_stream_refuses_commits_that_its_checkpoint_does_not_know(
    spark, deliver, output
):
    for _ in range(2):
        Commits(spark, output).append({"ratings": spark.range(1)})
    with pytest.raises(StreamingQueryException, match="its commits are at 2"):
        ratings.ingest_ratings(
            spark, deliver("ratings/1.csv", "B;North;P1;from;till"), output
        ).awaitTermination()


def test_a_running_stream_holds_early_children_and_rewrites_only_touched_parents(
    spark, deliver, output
):
    parties = deliver("parties/1.csv", "A;Oak;Bank", "bad line", at=utc(2025, 3, 1))
    grades = deliver("ratings/1.csv", "B;North;P1;from;till")
    commits = Commits(spark, output)
    stream = nested.maintain_counterparty_fragments(
        spark, parties, grades, output, Pace("100 milliseconds")
    )
    try:
        stream.processAllAvailable()
        assert collect_rows(
            nested.FRAGMENTS.read(commits).select("id", "rating_count")
        ) == [("A", 0)]
        staged = deliver("staging/2.csv", "B;Elm;Bank", at=utc(2020, 1, 1))
        Path(parties, "2.csv").hardlink_to(Path(staged, "2.csv"))
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(
        nested.FRAGMENTS.read(commits).select("id", "rating_count"),
        [("A", 0), ("B", 1)],
    )
    assert collect_rows(commits.read_latest("fragments").select("id")) == [("B",)]
    assert collect_rows(commits.read_all("quarantine").select("raw_line")) == [
        ("bad line",)
    ]
