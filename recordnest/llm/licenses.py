"""Detect license notices using a positional index of their rarest words. Runs entirely in the JVM.

One pass computes the document frequency of every word in the notices. For each notice, the two key-phrase words
with the highest inverse document frequency (IDF) are indexed with their positions. Only these words are looked
up when scanning a document. Each hit yields a candidate start position; where both postings of a notice agree
on the start, the key phrases are verified word by word. Only mandatory words are indexed, so no notice is
missed, and each document is matched within its own row, so no text is shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.llm.notices import STANDARD_NOTICES, LicenseNotice

# Matches runs of digits, letters and non-ASCII characters in lowercased text.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
TEMPLATES_TYPE = "array<struct<label: string, words: array<struct<word: string, mandatory: boolean, weight: double>>>>"
POSTINGS_TYPE = "map<string, array<struct<notice: int, position: int>>>"


def _tokenize_column(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _tokenize_notice(notice: LicenseNotice) -> list[tuple[str, bool]]:
    """Tokenize a notice into ``(word, mandatory)`` pairs."""
    parts = re.split(r"[\[\]]", notice.text.lower())
    words = [
        (word, index % 2 == 1)
        for index, part in enumerate(parts)
        for word in re.findall(WORD_PATTERN, part)
    ]
    if not any(mandatory for _, mandatory in words):
        raise ValueError(f"The notice {notice.text!r} has no key phrase")
    return words


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each word in ``vocabulary``. All values are positive."""
    matched_words = F.array_intersect(
        _tokenize_column("text"), _typed_literal(list(vocabulary), "array<string>")
    )
    # Append an empty-string sentinel to every document to get the total document count in the same pass.
    words = docs.select(
        F.explode_outer(F.array_append(matched_words, "")).alias("word")
    )
    counts = defaultdict(int, words.groupBy("word").count().collect())
    return {
        word: math.log((counts[""] + 2) / (counts[word] + 1)) for word in vocabulary
    }


def _build_postings(
    templates: Sequence[list[tuple[str, bool]]], idf: Mapping[str, float], idf_rank: int
) -> dict[str, list]:
    """Index each notice by its rarest (``idf_rank=0``) or second rarest (``idf_rank=1``) mandatory word."""
    postings = defaultdict(list)
    for notice_index, words in enumerate(templates):
        ranked = sorted(
            (-idf[word], position, word)
            for position, (word, mandatory) in enumerate(words)
            if mandatory
        )
        _, position, word = ranked[min(idf_rank, len(ranked) - 1)]
        postings[word].append({"notice": notice_index, "position": position})
    return postings


def _find_candidate_starts(postings: Mapping[str, list]) -> Column:
    """Look up the document's ``hits`` in the postings and return candidate ``(notice, start)`` structs."""
    index = _typed_literal(postings, POSTINGS_TYPE)

    def lookup_starts(hit: Column) -> Column:
        entries = F.coalesce(F.try_element_at(index, F.get("words", hit)), F.array())
        return F.transform(
            entries,
            lambda entry: F.struct(
                entry["notice"].alias("notice"),
                (hit - entry["position"]).alias("start"),
            ),
        )

    return F.flatten(F.transform("hits", lookup_starts))


def _intersect_candidates(left: Column, right: Column) -> Column:
    """Intersect two candidate arrays, packing candidates into longs so they are hashed instead of compared pairwise."""

    def pack(candidates: Column) -> Column:
        return F.transform(
            candidates,
            lambda candidate: F.shiftleft(candidate["start"].cast("long"), 32)
            + candidate["notice"],
        )

    return F.array_sort(F.array_intersect(pack(left), pack(right)))


def _verify_candidate(candidate: Column, templates: Column) -> Column:
    """Build the match struct for a packed candidate. Its ``score`` is null if any key phrase does not match."""
    notice_index = candidate.bitwiseAND((1 << 32) - 1).cast("int")
    start = F.shiftright(candidate, 32)
    template = F.get(templates, notice_index)

    def score_word(expected: Column, position: Column) -> Column:
        is_match = F.get("words", start.cast("int") + position).eqNullSafe(
            expected["word"]
        )
        return F.when(is_match, expected["weight"]).when(~expected["mandatory"], 0.0)

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)

    score = sum_weights(F.transform(template["words"], score_word)) / sum_weights(
        template["words"]["weight"]
    )
    fields = {
        "notice": notice_index,
        "label": template["label"],
        "start": start,
        "score": score,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def format_labels(matches: Column | str) -> Column:
    """Format the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return F.array_join(
        F.array_sort(
            F.array_distinct(F.transform(matches, lambda match: match["label"]))
        ),
        ",",
    )


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = STANDARD_NOTICES
) -> DataFrame:
    """Scan each row's full text for license notices and return ``doc_id``, ``n_words`` and ``matches``.

    A notice matches wherever its key phrases appear at the same relative positions as in the notice; surrounding
    words may differ. Case and ASCII punctuation are ignored. Each match has the ``notice`` index, its ``label``,
    the zero-based ``start`` word position, and a ``score``, the IDF-weighted fraction of notice words that match.
    Overlapping matches are all reported, in text order. Null or empty text has no words and no matches.
    Duplicate rows and rows with null ids are preserved, and empty input returns no rows.
    """
    templates = [_tokenize_notice(notice) for notice in notices]
    idf = compute_idf(docs, sorted({word for words in templates for word, _ in words}))
    rarest = _build_postings(templates, idf, 0)
    second_rarest = _build_postings(templates, idf, 1)
    weighted_templates = [
        {
            "label": notice.label,
            "words": [
                {"word": word, "mandatory": mandatory, "weight": idf[word]}
                for word, mandatory in words
            ],
        }
        for notice, words in zip(notices, templates)
    ]
    indexed_words = sorted({*rarest, *second_rarest})
    hits = F.array_compact(
        F.transform(
            "words", lambda word, position: F.when(word.isin(indexed_words), position)
        )
    )
    candidates = _intersect_candidates(
        _find_candidate_starts(rarest), _find_candidate_starts(second_rarest)
    )
    scored = F.transform(
        candidates,
        lambda candidate: _verify_candidate(
            candidate, _typed_literal(weighted_templates, TEMPLATES_TYPE)
        ),
    )
    matches = F.filter(scored, lambda match: F.isnotnull(match["score"]))
    tokenized = docs.select(
        "doc_id", _tokenize_column("text").alias("words")
    ).withColumn("hits", hits)
    return tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )
