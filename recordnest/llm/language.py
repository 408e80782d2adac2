"""Compression-based language identification: pick the language whose dictionary compresses a text best.

Each language has a Zstandard raw-content dictionary built from sample passages in that language.
"""

from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.llm.words import iter_arrow_values, iter_text_chunks, encode_utf8

UNDETERMINED = "und"
# Together with the dictionary size, this bounds the size of the model that is collected and broadcast.
MAX_LANGUAGES = 1000
PASSAGE_BYTES = 256
# Compress chunks independently; otherwise a long text would match against itself instead of the dictionary.
CHUNK_BYTES = 2048
COMPRESSION_LEVEL = 6
# Compressible suffix. Without it, a very short chunk is stored uncompressed regardless of the dictionary.
PADDING = b" " * 32

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


def _iter_normalized_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield lowercased chunks of a text without ASCII digits and punctuation, which are common to all languages."""
    for raw_chunk in iter_text_chunks(text):
        normalized = b" ".join(
            [
                b"",
                *raw_chunk.decode(errors="replace")
                .lower()
                .encode()
                .translate(_TO_SPACES)
                .split(),
            ]
        )
        yield from (
            normalized[start : start + size]
            for start in range(0, len(normalized), size)
        )


def _sample_per_language(rows: DataFrame, value: Column, size: int) -> dict[str, list]:
    """Sample up to ``size`` distinct values per ``lang``, with languages ordered by descending distinct count.

    Sampling is hash-based and deterministic. Only about ``2 * size`` values per language are collected to the driver.
    """
    values = materialize(rows.select("lang", value.alias("value")).distinct(), "lots")
    counts = values.groupBy("lang").count()
    samples = {
        row["lang"]: []
        for row in counts.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
    }
    if len(samples) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    hash_bucket = F.pmod(F.xxhash64("value"), F.col("count"))
    candidates = values.join(F.broadcast(counts), "lang").filter(hash_bucket < 2 * size)
    for _, language, sampled_value in sorted(
        candidates.select(hash_bucket, "lang", "value").collect()
    ):
        samples[language].append(sampled_value)
    return {language: sample[:size] for language, sample in samples.items()}


def train_dictionaries(
    examples: DataFrame, sample_documents: int = 1000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Build a dictionary from the ``text`` of each ``lang`` in ``examples``, most common language first.

    Samples up to ``sample_documents`` distinct texts per language, then samples their passages to fill
    ``dictionary_bytes``. Sampling is hash-based, so the result is deterministic. Rows with a null language or
    no letters are ignored.
    """

    @F.arrow_udf("array<binary>")
    def split_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_iter_normalized_chunks(text, PASSAGE_BYTES))
                for text in iter_arrow_values(texts)
            ],
            pa.list_(pa.binary()),
        )

    valid_examples = examples.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    example_hash = F.xxhash64("lang", "text")
    hashes_by_language = _sample_per_language(
        valid_examples, example_hash, sample_documents
    )
    sampled_hashes = examples.sparkSession.createDataFrame(
        pa.table({"picked": pa.array(chain(*hashes_by_language.values()), pa.int64())})
    )
    sample = valid_examples.join(
        F.broadcast(sampled_hashes), example_hash == F.col("picked"), "left_semi"
    ).distinct()
    passages = _sample_per_language(
        sample,
        F.explode_outer(split_passages(encode_utf8("text"))),
        max(dictionary_bytes // PASSAGE_BYTES, 1),
    )
    return {language: b"".join(passages[language]) for language in hashes_by_language}


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content + PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=dictionary)


def _find_closest_language(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text.decode(errors="replace"))):
        return UNDETERMINED, 0.0
    sizes = dict.fromkeys(compressors, 0)
    for chunk in _iter_normalized_chunks(text, CHUNK_BYTES):
        for language, compressor in compressors.items():
            sizes[language] += len(compressor.compress(chunk + PADDING))
    best, *others = sorted(sizes, key=sizes.get)
    return best, (1 - sizes[best] / sizes[others[0]]) if others else 1.0


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``closest_lang``, ``margin`` and ``accepted_lang`` for each row, based only on its full text.

    ``margin`` (0 to 1) is the fraction of bytes the closest language saves over the second closest, or 1 if there
    is only one dictionary. Ties go to the earlier dictionary. ``accepted_lang`` is the closest language, or ``und``
    if the margin is below ``min_margin``, as with mixed-language, unknown-language and very short texts. Both
    languages are ``und``, with margin 0, if the text is null or has no letters, or if there are no dictionaries.
    Rows are classified independently, so duplicate rows, null ids and empty input need no special handling.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("closest_lang string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _make_compressor(content)
            for language, content in broadcast_dictionaries.value.items()
        }
        result_type = pa.struct({"closest_lang": pa.string(), "margin": pa.float64()})
        for texts in batches:
            yield pa.array(
                [
                    _find_closest_language(text, compressors)
                    for text in iter_arrow_values(texts)
                ],
                result_type,
            )

    predictions = docs.select(
        "doc_id", predict_language(encode_utf8("text")).alias("found")
    ).select("doc_id", "found.*")
    accepted_lang = F.when(
        F.col("margin") >= min_margin, F.col("closest_lang")
    ).otherwise(UNDETERMINED)
    return predictions.withColumn("accepted_lang", accepted_lang)
