"""Batch jobs for processing corpora and crawls. Each writes to a new directory and fails if it already exists."""

from pyspark.sql import SparkSession

from recordnest.execution import materialize
from recordnest.llm.archive import archive_records, restore_records
from recordnest.llm.exact_dedup import drop_exact_duplicates
from recordnest.llm.mixing import mix_sources, extract_mixed_spans
from recordnest.llm.packing import assemble_sequences, pack_documents
from recordnest.llm.quality import drop_low_quality, parse_host_and_path
from recordnest.llm.sharding import write_shards
from recordnest.llm.simhash import drop_near_duplicates
from recordnest.llm.warc import read_warc, write_warc


def filter_corpus(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    url_column: str | None = None,
    threshold: float = 0.5,
) -> None:
    """Write the documents that pass a filter combining a classifier trained on ``labels`` with site-level quality.

    A site is the host and first path segment of ``url_column``, or ``source`` and ``lang`` if no column is given.
    """
    site_cols = (
        ("source", "lang") if url_column is None else parse_host_and_path(url_column)
    )
    drop_low_quality(
        spark.read.parquet(documents), spark.read.parquet(labels), *site_cols, threshold
    ).write.parquet(output)


def deduplicate_corpus(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> None:
    """Write one document per group of exact or near duplicates, preserving all columns."""
    distinct_docs = materialize(
        drop_exact_duplicates(spark.read.parquet(documents)), "distinct"
    )
    drop_near_duplicates(distinct_docs, shingle_words, max_distance).write.parquet(
        output
    )


def mix_corpus(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> None:
    """Mix the sources and write the result as text spans, to be read in ``slot``, ``offset`` order.

    ``weights`` is the path to a table with ``source`` and ``weight`` columns.
    """
    docs = spark.read.parquet(documents)
    source_weights = spark.read.parquet(weights)
    mix = mix_sources(
        docs,
        source_weights,
        share=share,
        max_repeats=max_repeats,
        block_words=block_words,
        seed=seed,
    )
    extract_mixed_spans(docs, mix).write.parquet(output)


def shard_corpus(
    spark: SparkSession, documents: str, output: str, shards: int = 16
) -> None:
    """Rewrite a document table as shuffled shards of nearly equal size, co-locating identical texts."""
    write_shards(spark.read.parquet(documents), output, shards)


def pack_corpus(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    output: str,
    capacity: int = 2048,
    end_id: int = 0,
) -> None:
    """Tokenize a document table and write packed training sequences with token ids and document boundaries."""
    packed = pack_documents(
        spark.read.parquet(documents), tokenizer_file, capacity, end_id
    )
    assemble_sequences(packed).write.parquet(output)


def archive_crawl(spark: SparkSession, crawl: str, output: str) -> None:
    """Store gzipped WARC files in a content-addressed archive that deduplicates payloads."""
    archive_records(read_warc(spark, crawl), output)


def restore_crawl(spark: SparkSession, archive: str, output: str) -> None:
    """Restore the original records from a content-addressed archive as gzipped WARC files."""
    write_warc(restore_records(spark, archive), output)
