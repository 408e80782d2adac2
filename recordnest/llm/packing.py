"""Pack document pieces into as few training sequences as possible, using a single plan for the whole corpus.

Spark computes a histogram of piece lengths, which has at most ``capacity`` entries, and
:mod:`recordnest.llm.patterns` builds a packing plan from it. Spark then ranks the pieces of each length, and
each piece's rank determines its sequence and offset. The result is independent of the input partitioning.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordnest.llm.batches import materialize_in_small_batches
from recordnest.llm.patterns import PackingPattern, plan_patterns
from recordnest.llm.spread import integer_divide, with_shuffled_offset
from recordnest.llm.tokens import tokenize_into_pieces

RUN_COLUMNS = (
    "_length",
    "_first_rank",
    "_end_rank",
    "_copies",
    "_first_sequence",
    "_first_offset",
)


def _iter_ranked_runs(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``RUN_COLUMNS`` tuple for each run, assigning it the next range of ranks for its piece length."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += pattern.sequences


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to materialized :func:`tokenize_into_pieces` output."""
    run_type = pa.struct(dict.fromkeys(RUN_COLUMNS, pa.int64()))
    runs = pa.array(
        _iter_ranked_runs(
            plan_patterns(_compute_length_histogram(pieces, capacity), capacity)
        ),
        run_type,
    )
    # Safe to broadcast: the capacity bounds the number of runs, regardless of the number of pieces.
    plan = F.broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_struct_array(runs))
    )
    ranked = with_shuffled_offset(
        pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank"
    )
    rank_in_run = F.col("_rank") - F.col("_first_rank")
    length = F.col("length")
    in_run = (
        (length == F.col("_length"))
        & (rank_in_run >= 0)
        & (F.col("_rank") < F.col("_end_rank"))
    )
    return ranked.join(plan, in_run).select(
        *pieces.columns,
        (
            F.col("_first_sequence") + integer_divide(rank_in_run, F.col("_copies"))
        ).alias("sequence_id"),
        (F.col("_first_offset") + rank_in_run % F.col("_copies") * length).alias(
            "offset"
        ),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize full texts with :func:`tokenize_into_pieces` and assign each piece a ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` are split. Null or blank text produces a single ``end_id`` token.
    Duplicate rows and rows with null ids are packed normally, equal-length pieces are shuffled deterministically,
    and empty input returns no rows. If ``keep_ids`` is false, only the layout is returned, without token ids.
    """
    pieces = tokenize_into_pieces(docs, tokenizer_file, capacity, end_id, keep_ids)
    return pack_pieces(materialize_in_small_batches(pieces, "pieces"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
