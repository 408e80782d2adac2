"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.llm.archive import (
    PAGE_FIELD,
    REFERS_TO_PAGE_FIELD,
    archive_pages,
    read_archive,
)
from recordnest.llm.exact_dedup import find_exact_duplicate_groups
from recordnest.llm.language import identify_languages, train_dictionaries
from recordnest.llm.licenses import format_labels, scan_licenses
from recordnest.llm.mixing import mix_sources
from recordnest.llm.notices import LICENSE_NAMES
from recordnest.llm.packing import pack_documents
from recordnest.llm.quality import score_quality
from recordnest.llm.search import quantize, top_inner_products
from recordnest.llm.sharding import assign_shards
from recordnest.llm.simhash import find_near_duplicate_groups
from recordnest.llm.spread import with_prefix_sums
from recordnest.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from recordnest.llm.warc import get_header_field
from recordnest.storage import create_scratch_folder


def default_tokenizer_file() -> str:
    """Return the path of the word-level vocabulary, located via the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources, in code point order with nulls last."""
    sources = with_prefix_sums(
        docs.select("source").distinct(), F.asc_nulls_last("source"), place=F.lit(1)
    )
    return sources.select("source", (F.col("place") % 3 + 1).alias("weight"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(DOCUMENTS.load(spark, data_dir), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "group_key",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash over 3-word shingles, linking pairs within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and holding out the rest.

    ``lang_pred`` is the closest language and ``score`` its margin; ``accepted_lang`` is ``und`` for low margins.
    """
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        "accepted_lang",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by integer inner product for each one whose id is divisible by 20."""
    vectors = quantize(EMBEDDINGS.load(spark, data_dir), scale=64)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, exclude_own=True
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace differences."""
    return find_exact_duplicate_groups(DOCUMENTS.load(spark, data_dir)).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix that uses each text at most three times."""
    docs = DOCUMENTS.load(spark, data_dir)
    mix = mix_sources(docs, assign_cyclic_weights(docs), share=1.0, max_repeats=3)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into sequences of at most 2,048 tokens."""
    docs = DOCUMENTS.load(spark, data_dir)
    return pack_documents(
        docs,
        tokenizer_file or default_tokenizer_file(),
        capacity=2048,
        end_id=0,
        keep_ids=False,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license matches. The base columns cover only the bare names MIT, Apache and GPL."""
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(LICENSE_NAMES)
    )
    return (
        scan_licenses(DOCUMENTS.load(spark, data_dir))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so source is used as the host and language as the path."""
    docs = DOCUMENTS.load(spark, data_dir)
    labels = LABELS.load(spark, data_dir)
    scores = score_quality(docs, labels, host="source", path="lang")
    return scores.select(
        "doc_id", "kept", "score", "text_score", "host_rate", "path_rate"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed WARC archive, read it back and return each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archive")
    archive_pages(PAGES.load(spark, data_dir), archive_dir, min_revisit_bytes=1000)
    return read_archive(spark, archive_dir).select(
        get_header_field("head", PAGE_FIELD).cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        get_header_field("head", "WARC-Type").alias("record_type"),
        get_header_field("head", REFERS_TO_PAGE_FIELD).cast("long").alias("refers_to"),
    )
