"""Exact top-k search by integer inner product, with block-max pruning.

Each vector component is treated as a term. A block is a range of documents that stores each term's maximum
and minimum weight; combined with a query, these give an upper bound on every score in the block. A query
visits blocks in descending order of bound, scores them from the forward index, and stops when the next bound
is below its k-th score. Similar queries share a scan, so a block is read once and scored with a single matrix
product, while each query tracks its own bounds and k-th score.

Neither input has to fit in memory. Spark hash-partitions documents into index segments and queries into
batches, each task searches one segment for one batch, and the per-segment top-k results are merged per query.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.operators.keyed import top_n_per_key

# Maximum blocks scored per step. Steps grow up to this size, and bounds are checked before each one.
BLOCKS_PER_STEP = 256
# Number of queries that share a scan, and the approximate limit on scores held in memory per step.
QUERIES_PER_SCAN = 32
SCORES_PER_STEP = 32_768
# Below this squared norm, the inner product of any two vectors fits in a long.
MAX_SQUARED_NORM = 9e18
# Sentinel for an empty top-k slot, lower than any real score.
NO_SCORE = -np.iinfo(np.int64).max


def _argsort_by_extreme_terms(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the indices that sort vectors by argmax, then argmin, then id."""
    return np.lexsort((ids, vectors.argmin(axis=1), vectors.argmax(axis=1)))


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    rows: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into the given ``rows`` of the top-k id and score matrices, preserving their shape."""
    num_queries, k = ids.shape
    rows = np.append(np.arange(num_queries).repeat(k), rows)
    ids = np.append(ids, new_ids)
    scores = np.append(scores, new_scores)
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]


class BlockIndex(NamedTuple):
    """Block-max index holding each block's document ids, non-padding mask, vectors and per-term maxima and minima."""

    ids: np.ndarray
    real: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> Self:
        """Sort documents by argmax and argmin to tighten the bounds, then split them into blocks."""
        order = _argsort_by_extreme_terms(ids, vectors)
        positions = np.arange(-(-len(ids) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        doc_indices = order[np.minimum(positions, len(ids) - 1)]
        forward = vectors[doc_indices]
        return cls(
            ids[doc_indices],
            positions < len(ids),
            forward,
            forward.max(axis=1),
            forward.min(axis=1),
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | int | None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` documents, and the number of blocks scored.

        ``queries`` is a vector or a matrix of vectors, each with its own excluded id. For a matrix, results have one
        row per query, padded with ``NO_SCORE``, and blocks are ordered by their highest bound across all queries.
        """
        if queries.ndim == 1:
            (ids,), (scores,), num_visited = self.search(queries[None], k, excluded_ids)
            return ids[scores > NO_SCORE], scores[scores > NO_SCORE], num_visited
        bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        pending_blocks = np.argsort(-bounds.max(axis=0))
        scores = np.full((len(queries), min(k, self.ids.size)), NO_SCORE)
        ids = np.zeros_like(scores)
        kth_scores = scores[:, -1:]
        num_visited = 0
        max_step = min(
            SCORES_PER_STEP // (len(queries) * self.ids.shape[1]), BLOCKS_PER_STEP
        )
        while len(pending_blocks):
            step = max(min(2 * num_visited, max_step), 1)
            blocks = pending_blocks[:step]
            pending_blocks = pending_blocks[step:]
            active_rows = np.flatnonzero((bounds[:, blocks] >= kth_scores).any(axis=1))
            products = (
                queries[active_rows]
                @ self.forward[blocks].reshape(-1, queries.shape[1]).T
            )
            hits = np.flatnonzero(
                (products >= kth_scores[active_rows]) & self.real[blocks].ravel()
            )
            rows = active_rows[hits // products.shape[1]]
            new_ids = self.ids[blocks].take(hits % products.shape[1])
            new_scores = products.take(hits).astype(np.int64)
            is_candidate = (new_scores > scores[rows, -1]) | (new_ids < ids[rows, -1])
            if excluded_ids is not None:
                is_candidate &= new_ids != np.take(excluded_ids, rows)
            ids, scores = _merge_top_k(
                ids,
                scores,
                rows[is_candidate],
                new_ids[is_candidate],
                new_scores[is_candidate],
            )
            kth_scores = scores[:, -1:].astype(queries.dtype)
            num_visited = num_visited + len(blocks)
            pending_blocks = pending_blocks[
                (bounds >= kth_scores).any(axis=0)[pending_blocks]
            ]
        return ids, scores, num_visited


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad the vectors to a common width, using the fastest dtype that keeps all inner products exact."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in vectors]
    values = [column.flatten().to_numpy() for column in vectors]
    width = max(int(array.max(initial=1)) for array in lengths)
    score_bound = (
        width
        * max(
            max(int(array.max(initial=0)), -int(array.min(initial=0)))
            for array in values
        )
        ** 2
    )
    dtype = (
        np.float32
        if score_bound < 1 << 24
        else np.float64 if score_bound < 1 << 53 else object
    )
    matrices = [np.zeros((len(array), width), dtype) for array in lengths]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values):
        matrix[np.arange(width) < row_lengths[:, None]] = flat_values
    return matrices


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Materialize one ``vector`` per ``vec_id``, quantizing each ``embedding`` component x to floor(``scale`` * x).

    Rows are dropped if the id or embedding is null, a component is null or non-finite, or the norm is large
    enough for a score to overflow a long. For duplicate ids, the lexicographically largest vector is kept.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_embeddings = embeddings.filter(
        F.isnotnull("vec_id") & (squared_norm < MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda component: F.floor(component))
    return materialize(
        valid_embeddings.groupBy("vec_id").agg(F.max(vector).alias("vector")), "vectors"
    )


def top_inner_products(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    *,
    exclude_own: bool = False,
    block_rows: int = 16,
    segment_rows: int = 16_384,
    batch_rows: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format produced by :func:`quantize`. Ties are broken by ascending id, shorter vectors
    are zero-padded, and the result is empty if either input is. ``exclude_own`` skips the document with the query's
    id. The three size parameters bound per-task memory and do not affect the result.
    """
    if min(k, block_rows, segment_rows, batch_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")

    def search_segment(batch: pa.Table, segment: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(batch) and len(segment):
            query_vectors, doc_vectors = _to_padded_matrices(batch, segment)
            index = BlockIndex.build(
                segment["vec_id"].to_numpy(), doc_vectors, block_rows
            )
            del doc_vectors  # The index has its own copy.
            query_ids = batch["vec_id"].to_numpy()
            order = _argsort_by_extreme_terms(query_ids, query_vectors)
            for group in np.split(
                order, range(QUERIES_PER_SCAN, len(order), QUERIES_PER_SCAN)
            ):
                ids, scores, _ = index.search(
                    query_vectors[group], k, query_ids[group] if exclude_own else None
                )
                rows, cols = np.nonzero(scores > NO_SCORE)
                hits.append(
                    np.stack(
                        [query_ids[group][rows], ids[rows, cols], scores[rows, cols]]
                    )
                )
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

    def fan_out(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    batches = queries.count() // batch_rows + 1
    segments = documents.count() // segment_rows + 1
    probes = queries.select(
        "vec_id",
        "vector",
        hash_bucket(batches).alias("batch"),
        fan_out(segments).alias("segment"),
    )
    docs = documents.select(
        "vec_id",
        "vector",
        fan_out(batches).alias("batch"),
        hash_bucket(segments).alias("segment"),
    )
    cogrouped = probes.groupBy("batch", "segment").cogroup(
        docs.groupBy("batch", "segment")
    )
    hits = cogrouped.applyInArrow(
        search_segment, "query_id long, vec_id long, score long"
    )
    top_hits = top_n_per_key(hits, "query_id", [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
