"""Turn a raw corpus into packed training sequences.

Quality filtering runs first, so later stages process less data and deduplication never keeps a low-quality copy
over a good one. Exact deduplication precedes the more expensive near-deduplication. The remaining documents are
resampled by source weight and then packed.
"""

from pyspark.sql import DataFrame, SparkSession

from recordnest.execution import materialize
from recordnest.llm.exact_dedup import drop_exact_duplicates
from recordnest.llm.mixing import mix_sources, resample_documents
from recordnest.llm.packing import pack_documents
from recordnest.llm.quality import drop_low_quality
from recordnest.llm.queries import assign_cyclic_weights, default_tokenizer_file
from recordnest.llm.simhash import drop_near_duplicates
from recordnest.llm.tables import DOCUMENTS, LABELS


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank documents and those rejected by a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, LABELS.load(spark, sf_dir), host="source", path="lang"
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document appears at most three times and keeps its id."""
    return resample_documents(
        docs, mix_sources(docs, assign_cyclic_weights(docs), share=1.0, max_repeats=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into sequences of at most 2,048 tokens."""
    return pack_documents(
        docs, default_tokenizer_file(), capacity=2048, end_id=0, keep_ids=False
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
