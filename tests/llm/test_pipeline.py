from collections import Counter

import pyarrow as pa

import corpus_pipeline
from recordnest.execution import materialize
from recordnest.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import (
    make_df,
    odd_documents,
    generate_text,
    records,
    with_clashing_columns,
)

LABEL_SCHEMA = pa.struct({"doc_id": pa.int64(), "quality": pa.int32()})


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    spam_rows = [(200 + i, f"WIN{i}!!! " * 90, "aa", f"s{i % 4}") for i in range(20)]
    clean_rows = [
        (300 + i, generate_text(300 + i, 2 + i), "aa", f"s{i % 4}") for i in range(80)
    ]
    labels = [(row[0], 0) for row in spam_rows[:12]] + [
        (row[0], 1) for row in clean_rows[::2] + odd_documents()
    ]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(LABELS.path(str(tmp_path)))
    docs = materialize(
        with_clashing_columns(make_df(spark, odd_documents() + spam_rows + clean_rows)),
        "input",
    )
    results, columns = [], docs.columns
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        results.append(records(docs))

    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in results[:4]
    )
    assert filtered == Counter(
        row[0] for row in odd_documents() + clean_rows if row[0] not in (60, 61, 62)
    )
    assert set(filtered - exact_deduped) == {*range(40, 60), 70, None}
    assert set(exact_deduped - near_deduped) == {66, 68}
    assert set(mixed) <= set(near_deduped)
    assert mixed[63] == 3
    assert Counter(row["doc_id"] for row in results[4] if row["piece"] == 0) == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, []).write.parquet(DOCUMENTS.path(str(tmp_path)))
    make_df(spark, [], LABEL_SCHEMA).write.parquet(LABELS.path(str(tmp_path)))
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
