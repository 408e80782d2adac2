"""Mix sources to target weights using a low-discrepancy schedule. Runs entirely in the JVM.

Each source's documents are shuffled, repeated as needed to reach its target, and split into blocks of equal word
count. The mix is a sequence of slots. Each slot's van der Corput point falls in one source's part of the unit
interval, and a source's n-th slot is assigned its n-th block. Every contiguous range of the mix, not just the
whole, therefore matches the target proportions to within a logarithmic number of blocks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.functions.values import zero_if_null
from recordnest.llm.spread import (
    integer_divide,
    salted_left_join,
    with_prefix_sums,
    with_shuffled_offset,
)
from recordnest.llm.verdicts import (
    DOCUMENT_KEY,
    document_key_columns,
    document_join_condition,
    select_kept_documents,
)
from recordnest.llm.words import WORD_PATTERN, word_count

# Number of bins used to turn the range join between points and source intervals into an equi-join.
INTERVAL_CELLS = 1 << 16


class SourceMix(NamedTuple):
    """A mix and the documents it was sampled from.

    ``documents`` has one row per input row: ``doc_id``, ``text_hash``, ``size``, ``source``, ``source_number``,
    ``source_size``, ``target`` and ``source_offset``, the document's word offset in the shuffled source.

    ``spans`` is the mix, to be read in ``slot``, ``offset`` order. Each span covers ``length`` words of a document
    beginning at word ``start``, and includes its zero-based ``epoch`` and that document's columns.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column: the number of words sampled from each, including repeats."""
        join_key = F.struct("source_number", "source_offset", "size", "doc_id")
        word_counts = self.spans.groupBy(join_key.alias("place")).agg(
            F.sum("length").alias("taken")
        )
        documents = self.documents.withColumn("place", join_key).join(
            word_counts, "place", "left"
        )
        return documents.withColumn("taken", zero_if_null("taken")).drop("place")


def _compute_words_per_weight(
    sources: DataFrame, share: float, available_words: Column
) -> float:
    """Compute the words allocated per unit of weight after redistributing the shortfall of exhausted sources.

    Each iteration runs one aggregation. It caps the sources exhausted at the current rate and divides the
    remaining words among the others, raising the rate until no more sources are exhausted.
    """
    rate = 0.0
    while True:
        is_exhausted = available_words <= F.col("weight") * rate
        remaining_words = F.sum("source_size") * share - zero_if_null(
            F.sum(F.when(is_exhausted, available_words))
        )
        # Decimal sums are exact, so the rate does not depend on task completion order.
        remaining_weight = F.sum(
            F.when(~is_exhausted, F.col("weight").cast("decimal(38, 18)"))
        )
        next_rate = sources.agg(
            F.try_divide(remaining_words, remaining_weight.cast("double"))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _plan_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target`` and integer word ``quota``, and allocate one schedule point per block."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    combined = sizes.unionByName(
        weights.select("source", weight.alias("weight")), allowMissingColumns=True
    )
    aggregations = zero_if_null(F.sum("size")).alias("source_size"), zero_if_null(
        F.max("weight")
    ).alias("weight")
    sources = materialize(combined.groupBy("source").agg(*aggregations), "source-sizes")
    available_words = F.col("source_size") * max_repeats
    planned = (
        sources.withColumn(
            "target",
            F.least(
                available_words,
                F.col("weight")
                * _compute_words_per_weight(sources, share, available_words),
            ),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", integer_divide(F.col("quota") + block_words - 1, block_words)
        )
    )
    return with_prefix_sums(
        planned,
        F.asc_nulls_last("source"),
        source_number=F.lit(1),
        first_point=F.col("blocks"),
    )


def _get_bit(col_name: str, position: int) -> Column:
    return F.getbit(col_name, F.lit(position)).cast("long")


def _count_earlier_points_below(limit: Column, bits: int) -> Column:
    """Count the steps before ``step`` whose point is below ``limit``, in closed form.

    Each set bit of ``step`` represents an aligned range of earlier steps. Their points are evenly spaced from
    an offset derived from the current step's point, so ranking a hot source requires no sort.
    """
    total = F.lit(0)
    for position in range(bits):
        stride = 1 << (bits - position)
        start = F.col("point").bitwiseAND(stride // 2 - 1)
        total += _get_bit("step", position) * integer_divide(
            limit - start + (stride - 1), stride
        )
    return total


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` (contiguous from 0) a ``source_number`` and a ``block``, its rank within that source.

    Each source covers ``blocks`` consecutive integers starting at ``first_point``. A step's point is its bit
    reversal. Over a power-of-two number of steps this is a permutation, so each source gets exactly its number
    of slots. Steps whose point is outside every source's interval are skipped.
    """
    total_blocks = sources.agg(zero_if_null(F.sum("blocks"))).first()[0]
    bits = max(total_blocks - 1, 1).bit_length()
    cell_width = total_blocks // INTERVAL_CELLS + 1
    start = F.col("first_point")
    end = F.col("first_point") + F.col("blocks")
    point = F.col("point")
    intervals = sources.filter(F.col("blocks") > 0).withColumn(
        "cell",
        F.explode(
            F.sequence(
                integer_divide(start, cell_width), integer_divide(end - 1, cell_width)
            )
        ),
    )
    reversed_step = sum(
        F.shiftleft(_get_bit("step", position), bits - 1 - position)
        for position in range(bits)
    )
    steps = (
        sources.sparkSession.range(1 << bits)
        .toDF("step")
        .withColumn("point", reversed_step)
        .filter(point < total_blocks)
    )
    in_interval = (
        (integer_divide(point, cell_width) == F.col("cell"))
        & (start <= point)
        & (point < end)
    )
    return steps.join(intervals.hint("shuffle_hash"), in_interval).select(
        _count_earlier_points_below(F.lit(total_blocks), bits).alias("slot"),
        "source_number",
        (
            _count_earlier_points_below(end, bits)
            - _count_earlier_points_below(start, bits)
        ).alias("block"),
    )


def _split_into_blocks(
    documents: DataFrame, max_repeats: int, block_words: int
) -> DataFrame:
    """Concatenate each source's epochs, truncate at its quota, and split documents at block boundaries."""
    doc_start = F.col("epoch") * F.col("source_size") + F.col("source_offset")
    doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    return (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
        )
        .filter(doc_start < doc_end)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    integer_divide(doc_start, block_words),
                    integer_divide(doc_end - 1, block_words),
                )
            ),
        )
        .withColumn("offset", span_start - block_start)
        .withColumn("start", span_start - doc_start)
        .withColumn("length", F.least(doc_end, block_start + block_words) - span_start)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> SourceMix:
    """Sample ``share`` times the word count of ``docs``, drawing from each ``source`` in proportion to its ``weight``.

    A source's target is capped at ``max_repeats`` times its size, and the excess is redistributed by weight. Each
    source contributes its target rounded to a whole word, so at most one of its documents is truncated. Null is
    treated as a regular source. Sources with a missing, null or negative weight contribute nothing, and a source
    listed more than once uses its maximum weight. Null and blank texts have no words and produce no spans.
    Duplicate rows and rows with null ids count as separate documents. Empty input produces an empty mix, and the
    result is deterministic for a given seed.
    """
    if share < 0 or max_repeats < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_repeats and block_words must be at least 1"
        )
    sizes = materialize(
        docs.select(
            *document_key_columns(), "source", word_count("text").alias("size")
        ),
        "sizes",
    )
    sources = materialize(
        _plan_sources(sizes, weights, share, max_repeats, block_words), "sources"
    )
    plans = sources.select("source", "source_number", "source_size", "target", "quota")
    planned = materialize(
        salted_left_join(sizes, plans, "source", spread_by="doc_id"), "planned"
    )
    shuffled = with_shuffled_offset(
        planned, "source_number", DOCUMENT_KEY, "source_offset", F.col("size"), seed
    )
    documents = materialize(shuffled, "shuffled")
    blocks = _split_into_blocks(documents, max_repeats, block_words)
    spans = blocks.join(
        build_source_schedule(sources).hint("merge"), ["source_number", "block"]
    )
    return SourceMix(documents.drop("quota"), spans.drop("quota"))


def extract_mixed_spans(docs: DataFrame, mix: SourceMix) -> DataFrame:
    """Return ``slot``, ``offset``, ``doc_id`` and ``text`` for each span in the mix, with words joined by spaces.

    Duplicate rows are detected from the mix's metadata, so texts are normally shuffled only for the join with spans.
    """
    span_struct = F.struct("slot", "offset", "start", "length")
    doc_spans = mix.spans.groupBy(*DOCUMENT_KEY, "source_number", "source_offset").agg(
        F.collect_list(span_struct).alias("spans")
    )
    texts = select_kept_documents(
        docs.select("doc_id", "text"), mix.documents.withColumn("kept", F.lit(True))
    )
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    spans = texts.join(
        doc_spans.hint("merge"), document_join_condition(texts, doc_spans)
    ).select(texts["doc_id"], words, "spans")
    text = F.array_join(
        F.slice("words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")),
        " ",
    )
    return spans.select("doc_id", "words", F.inline("spans")).select(
        "slot", "offset", "doc_id", text.alias("text")
    )


def resample_documents(docs: DataFrame, mix: SourceMix) -> DataFrame:
    """Repeat each row as many times as it appears in the mix, preserving all columns.

    Texts are never truncated: the document at a source's quota boundary is rounded to the nearest number of copies.
    """
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    copy_counts = (
        mix.usage()
        .filter(F.col("size") > 0)
        .groupBy(*DOCUMENT_KEY)
        .agg(copies)
        .filter(F.col("copies") > 0)
    )
    joined = docs.join(
        copy_counts.hint("merge"), document_join_condition(docs, copy_counts)
    )
    return joined.select(
        F.inline(F.array_repeat(F.struct(docs["*"]), copy_counts["copies"]))
    )
