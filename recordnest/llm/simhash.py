"""Find near-duplicates using SimHash fingerprints and a grid index over their per-segment bit counts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one count by
one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance. Any two grid points
within distance ``d`` have a grid cell within half that distance of both. The range join therefore replicates
each distinct fingerprint to its neighboring cells and verifies the candidate pairs within each cell.

The grid is fine enough that random collisions stay rare up to tens of billions of fingerprints. Duplicates and
near-duplicates cannot create a hot cell, however many there are: duplicates share one fingerprint, and each
cell receives only the few points adjacent to it.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.llm.batches import materialize_in_small_batches
from recordnest.llm.spread import salted_left_join
from recordnest.llm.verdicts import (
    document_sort_key,
    document_key_columns,
    select_kept_documents,
)
from recordnest.llm.words import iter_arrow_values, iter_text_chunks, encode_utf8
from recordnest.operators.components import connected_components

HASH_SEED = 42
# Selects the low bit of each two-bit segment.
EVEN_BITS_MASK = 0x5555_5555_5555_5555


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles of a text, one chunk at a time."""
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*[words[start:] for start in range(shingle_words)])
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield [b" ".join(words)]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_votes = np.zeros(64, np.int64)
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 of more than half of the shingles,
    including duplicates. A text shorter than one shingle is treated as a single shingle; null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value, shingle_words)
                for value in iter_arrow_values(texts)
            ],
            pa.int64(),
        )

    return simhash(encode_utf8(text))


def _segment_counts(bits: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01, 11), so that one grid step flips one bit."""
    low = bits.bitwiseAND(EVEN_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(EVEN_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _explode_neighbor_cells(points: DataFrame, radius: int) -> DataFrame:
    """Emit one row per point and grid ``cell`` within a Manhattan distance of ``radius``."""
    masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(64), distance)
    ]
    exploded = points.withColumn(
        "move", F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    )
    cell = F.col("counts").bitwiseXOR(F.col("move"))
    is_unary = (
        F.shiftrightunsigned(cell, 1)
        .bitwiseAND(F.bitwise_not(cell))
        .bitwiseAND(EVEN_BITS_MASK)
        == 0
    )
    return exploded.filter(is_unary).select(cell.alias("cell"), "fingerprint")


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert batches sorted by cell (the first column) to (columns, rows) matrices without splitting a cell."""
    carryover = []
    for batch in batches:
        columns = np.hstack(
            [*carryover, np.array([column.to_numpy() for column in batch.columns])]
        )
        last_cell_start = np.searchsorted(columns[0], columns[0, -1])
        yield columns[:, :last_cell_start]
        carryover = [columns[:, last_cell_start:]]
    yield from carryover


def _find_verified_pairs(
    cells: np.ndarray, counts: np.ndarray, hashes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the fingerprint pairs in each cell that pass the Manhattan prefilter and the Hamming distance check."""
    pairs, left = [], np.arange(len(cells))
    for offset in count(1):
        left = left[left + offset < len(cells)]
        left = left[cells[left] == cells[left + offset]]
        candidates = left[
            np.bitwise_count(counts[left] ^ counts[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
            <= max_distance
        ]
        pairs.append(hashes[np.stack([matches, matches + offset])])
        if not len(left):
            return np.hstack(pairs)


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Replace pairs with one edge from each non-root node to its component's root, preserving connectivity."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.any(np.diff(endpoint_roots := roots[endpoints], axis=0)):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    Each ``fingerprint`` is replicated to about 49 cells for a distance of 1 or 2, and about 1,200 for 3 or 4.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_cell(batches):
            star_edges = _to_star_edges(
                _find_verified_pairs(*columns.view(np.uint64), max_distance)
            )
            yield pa.record_batch(list(star_edges.astype(np.int64)), names=["a", "b"])

    counts = _segment_counts(F.col("fingerprint")).alias("counts")
    points = fingerprints.select("fingerprint").distinct().select("fingerprint", counts)
    cells = (
        _explode_neighbor_cells(points, (max_distance + 1) // 2)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.select("cell", counts, "fingerprint").mapInArrow(
        generate_edges, "a long, b long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is
    the smallest id in the connected component, and that document is kept. Null, empty and blank texts share
    fingerprint 0. A component's id is null only if all its document ids are null. Duplicate rows get identical
    results, and empty input returns no rows.
    """
    hashes = docs.select(
        *document_key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    hashes = materialize_in_small_batches(hashes, "fingerprints")
    components = connected_components(
        find_near_duplicate_edges(hashes, max_distance)
    ).toDF("fingerprint", "component")
    members = salted_left_join(hashes, components, "fingerprint", spread_by="doc_id")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "members",
    )
    representatives = members.groupBy("component").agg(
        F.min(document_sort_key()).alias("first")
    )
    return salted_left_join(
        members, representatives, "component", spread_by="doc_id"
    ).select(
        *hashes.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == document_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`."""
    return select_kept_documents(
        docs, find_near_duplicate_groups(docs, shingle_words, max_distance)
    )
