import zlib

import pytest

from recordnest.llm import language
from recordnest.llm.language import identify_languages, train_dictionaries
from recordnest.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    odd_documents,
    generate_text,
    records,
    make_text_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sql_rows


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang, None)
        for lang in SYLLABLES
        for doc_id in range(200, 220)
    ]
    rows += [(1, generate_text(1, 50, "cc"), "cc", None), (2, None, "dd", None)]
    rows += [(3, "12 34", "ee", None), (4, "abc", None, None)]
    return with_clashing_columns(make_df(spark, rows + rows[:5]))


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def test_trained_dictionaries_are_size_bounded_and_deterministic(
    examples, dictionaries
):
    assert list(dictionaries) == ["cc", "aa", "bb"]
    small_dictionaries = train_dictionaries(
        examples, sample_documents=3, dictionary_bytes=1024
    )
    assert all(0 < len(content) <= 1024 for content in small_dictionaries.values())
    assert (
        train_dictionaries(
            examples.repartition(5), sample_documents=3, dictionary_bytes=1024
        )
        == small_dictionaries
    )


def test_raises_on_too_many_languages(examples, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(examples)


def test_identifies_language_of_unseen_text(spark, dictionaries):
    cases = [
        (lang, generate_text(num_words, num_words, lang))
        for lang in SYLLABLES
        for num_words in (6, 40, 3000)
    ]
    cases += [
        ("bb", generate_text(7, 40, "bb").upper()),
        ("bb", generate_text(8, 500, "aa") + " " + generate_text(8, 70_000, "bb")),
    ]
    predictions_df = identify_languages(
        make_text_df(spark, *[text for _, text in cases]), dictionaries
    )
    assert_same_rows(
        predictions_df.select("doc_id", "accepted_lang"),
        enumerate(lang for lang, _ in cases),
    )


def test_rejects_low_margin_and_breaks_ties_by_language_frequency(spark, dictionaries):
    assert_same_rows(
        identify_languages(make_text_df(spark, "東京"), dictionaries),
        [(0, "cc", 0.0, "und")],
    )


def test_closest_language_is_undetermined_only_for_text_without_letters(
    odd_docs, dictionaries
):
    rows = records(identify_languages(odd_docs, dictionaries))
    assert len(rows) == len(odd_documents())
    assert {row["doc_id"] for row in rows if row["closest_lang"] == "und"} == {
        60,
        61,
        62,
    }
    assert all(0 <= row["margin"] <= 1 for row in rows)


def test_handles_empty_input_and_empty_training_data(spark, no_docs, dictionaries):
    assert records(identify_languages(no_docs, dictionaries)) == []
    assert_same_rows(
        identify_languages(make_text_df(spark, "word"), train_dictionaries(no_docs)),
        [(0, "und", 0.0, "und")],
    )


def test_held_out_accuracy_exceeds_threshold(spark, sample_data):
    labels = dict(sql_rows(sample_data, "SELECT doc_id, lang FROM documents"))
    rows = records(document_languages(spark, sample_data))
    assert_same_rows(
        [(row["doc_id"], row["held_out"]) for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels],
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
