import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordnest.llm.quality import (
    drop_low_quality,
    score_quality,
    parse_host_and_path,
    with_site_rates,
)
from recordnest.llm.queries import document_quality
from recordnest.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import make_df, odd_documents, generate_text, records
from tests.support import assert_same_rows, sql_rows

LABEL_SCHEMA = pa.struct({"doc_id": pa.int64(), "quality": pa.int32()})
SCORED_SCHEMA = pa.struct(
    {
        "doc_id": pa.int64(),
        "host": pa.int64(),
        "path": pa.int64(),
        "chance": pa.float64(),
    }
)


def site_rates(spark, scores_by_site: dict[tuple[int, int], list[float]]) -> list[dict]:
    rows = [
        (host, path, score)
        for (host, path), scores in scores_by_site.items()
        for score in scores
    ]
    return records(
        with_site_rates(
            make_df(
                spark,
                [(doc_id, *row) for doc_id, row in enumerate(rows)],
                SCORED_SCHEMA,
            )
        )
    )


def test_predicts_held_out_labels(spark, large_data):
    labels = LABELS.load(spark, large_data).filter(F.col("doc_id") % 2 == 0)
    scores = score_quality(
        DOCUMENTS.load(spark, large_data), labels, "source", "lang", max_examples=1500
    )
    predictions = {row["doc_id"]: row["kept"] for row in records(scores)}
    for quality in (0, 1):
        held_out = sql_rows(
            large_data,
            f"SELECT doc_id FROM labels WHERE doc_id % 2 = 1 AND quality = {quality}",
        )
        assert (
            sum(predictions[doc_id] == quality for (doc_id,) in held_out)
            / len(held_out)
            > 0.97
        )


def test_sparse_site_rates_shrink_towards_parent_rates(spark):
    sites = {(host, host): [1.0] * 45 + [0.0] * 5 for host in range(8)}
    sites |= {
        (10, 10): [0.0] * 100,
        (10, 11): [1.0],
        (10, 12): [1.0] * 30,
        (20, 20): [0.0] * 2,
        (30, 30): [0.0],
    }
    rates = {row["path"]: row for row in site_rates(spark, sites)}
    corpus_rate = sum(map(sum, sites.values())) / sum(map(len, sites.values()))
    assert (
        rates[30]["host_rate"] == rates[30]["path_rate"] == pytest.approx(corpus_rate)
    )
    assert (
        rates[11]["path_rate"]
        == pytest.approx(rates[11]["host_rate"])
        == pytest.approx(30 / 130, abs=0.02)
    )
    assert (
        rates[10]["path_rate"]
        < 0.05
        < rates[20]["path_rate"]
        < corpus_rate
        < 0.9
        < rates[12]["path_rate"]
    )


def test_sites_differing_only_by_sampling_noise_share_a_prior(spark):
    rng = random.Random(1)
    rates = site_rates(
        spark,
        {
            (path // 4, path): [rng.randint(0, 1) for _ in range(6)]
            for path in range(400)
        },
    )
    assert all(0.4 < row["path_rate"] < 0.6 for row in rates)


def test_site_prior_determines_prediction_for_ambiguous_text(spark):
    # Synthetic pages: plain prose is labelled good, repeated words bad, and uppercase prose gets both labels.
    pages = [
        ("https://Good.example/news/a", generate_text(i, 80), 1) for i in range(60)
    ]
    pages += [("http://poor.example/ads/b", f"buy{i} " * 80, 0) for i in range(60)]
    pages += [(None, generate_text(i // 2, 80).upper(), i % 2) for i in range(40)]
    pages += [
        (url, generate_text(3, 80).upper(), None)
        for url in ("https://good.example/news/c", "http://poor.example/ads/d")
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    docs = spark.createDataFrame(
        rows, "doc_id long, url string, text string, quality int"
    )
    good_site, poor_site = records(
        score_quality(docs, docs, *parse_host_and_path("url")).orderBy("doc_id")
    )[-2:]
    assert good_site["text_score"] == pytest.approx(poor_site["text_score"])
    assert good_site["kept"] and not poor_site["kept"]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (2, None), (None, 0), (60, 0), (999, 0)]]
)
def test_drops_only_blank_texts_without_negative_examples(spark, odd_docs, labels):
    filtered_df = drop_low_quality(
        odd_docs, make_df(spark, labels, LABEL_SCHEMA), "source", "lang"
    )
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select(filtered_df.columns[:4]),
        [row for row in odd_documents() if row[0] not in (60, 61, 62)],
    )


def test_empty_input_returns_no_scores(spark, no_docs):
    assert (
        records(
            score_quality(
                no_docs, make_df(spark, [(1, 1)], LABEL_SCHEMA), "source", "lang"
            )
        )
        == []
    )


def test_scores_every_document_in_corpus(spark, sample_data):
    rows = records(document_quality(spark, sample_data))
    assert_same_rows(
        [(row["doc_id"],) for row in rows],
        sql_rows(sample_data, "SELECT doc_id FROM documents"),
    )
    assert all(
        0 <= row["score"] <= 1 and row["kept"] == (row["score"] >= 0.5) for row in rows
    )
