"""Find near-duplicate items by the Jaccard similarity of their token sets.

Tokens are hashed to 64 bits and identical sets are deduplicated. MinHash LSH then generates candidate pairs,
and each candidate is verified against the full sets. Oversized buckets are neither truncated nor compared
pairwise: they are split by prefix filtering on their rarest tokens, which adds no false negatives.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.operators.keyed import lookup_join

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For a pair exactly at the threshold: the probability of colliding in a given band, and in no band.
BAND_COLLISION_PROBABILITY = 0.2
FALSE_NEGATIVE_RATE = 0.002
# Buckets with more sets than this are split before generating pairs.
CROWDED_BUCKET = 100
# Pairs that still share a join key are distributed across tasks in tiles of about this many rows.
TILE_ROWS = 500
# Keeps floating-point error from excluding a count that meets its bound exactly.
TOLERANCE = 1e-9


def _compute_lsh_buckets(tokens_col: str, threshold: float) -> Column:
    """Compute one bucket id per MinHash band for each non-empty set of token hashes."""
    rows_per_band = max(
        1, int(math.log(BAND_COLLISION_PROBABILITY) / math.log(threshold))
    )
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold**rows_per_band)
    )
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(num_bands, rows_per_band), dtype=np.uint64
    ) | np.uint64(1)

    def hash_batch(token_sets: pa.Array) -> pa.Array:
        hashes = token_sets.flatten().to_numpy().view(np.uint64)
        sizes = token_sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        buckets = [
            sum(np.minimum.reduceat(hashes * factor, starts) for factor in band)
            for band in multipliers
        ]
        offsets = np.arange(len(token_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(buckets).view(np.int64).ravel()
        )

    return F.arrow_udf(hash_batch, "array<bigint>")(tokens_col)


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep the buckets that can produce a pair, and add their anchor count as ``size``."""
    counts_df = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.count_if("is_anchor").alias("size")
    )
    sizes_df = counts_df.filter((F.col("count") > 1) & (F.col("size") > 0)).drop(
        "count"
    )
    return lookup_join(members, sizes_df, "bucket", "inner")


def _apply_prefix_filter(
    members: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Re-bucket sets by their least frequent tokens within the bucket (prefix filtering; Xiao et al., 2008).

    With tokens ordered by frequency, the rarest token shared by two similar sets is in the prefix of both, and in
    an even shorter prefix of the smaller set. A set is an anchor for the tokens in its shorter prefix, and only
    pairs with an anchor need to be generated.
    """

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return (
            F.col("token_count") - F.col("rarity") + 1
            >= F.col("token_count") * min_overlap_ratio - TOLERANCE
        )

    tokens_df = members.join(sets_df, "set_id").select(
        "bucket",
        "set_id",
        F.size("tokens").alias("token_count"),
        F.explode("tokens").alias("token"),
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("bucket", "set_id").orderBy("count", "token")
    )
    is_anchor = is_in_prefix(2 * threshold / (1 + threshold))
    return (
        lookup_join(
            tokens_df, tokens_df.groupBy("bucket", "token").count(), ["bucket", "token"]
        )
        .withColumn("rarity", frequency_rank)
        .filter(is_in_prefix(threshold))
        .select(
            "set_id",
            F.xxhash64("bucket", "token").alias("bucket"),
            is_anchor.alias("is_anchor"),
        )
    )


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a salted join on ``key``, deriving the tile count from ``size``, the right side's row count per key."""
    num_tiles = F.ceil(F.col("size") / TILE_ROWS)
    left_df = left_df.withColumn("tile", F.pmod(F.xxhash64(spread_by), num_tiles))
    right_df = right_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop("size")
    return left_df.join(right_df, [key, "tile"])


def _generate_candidate_pairs(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs of sets that share a bucket."""
    members = sets_df.select(
        "set_id", F.explode("buckets").alias("bucket"), F.lit(True).alias("is_anchor")
    )
    members = materialize(_filter_candidate_buckets(members), "buckets")
    is_oversized = F.col("size") > CROWDED_BUCKET
    if not members.filter(is_oversized).isEmpty():
        rebucketed_df = materialize(
            _apply_prefix_filter(members.filter(is_oversized), sets_df, threshold),
            "buckets",
        )
        members = members.filter(~is_oversized).unionByName(
            _filter_candidate_buckets(rebucketed_df)
        )
    anchors_df = members.filter("is_anchor").select(
        "bucket", "size", F.col("set_id").alias("anchor")
    )
    return (
        _tiled_join(members, anchors_df, "bucket", spread_by="set_id")
        .filter((F.col("set_id") < F.col("anchor")) | ~F.col("is_anchor"))
        .select(
            F.least("set_id", "anchor").alias("set_a"),
            F.greatest("set_id", "anchor").alias("set_b"),
        )
        .distinct()
    )


def _find_similar_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs that meet ``threshold``. A set shared by several items is also paired with itself."""
    self_pairs_df = sets_df.filter(F.col("size") > 1).select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b")
    )
    shared_count = F.col("shared_count")
    total_size = F.size("tokens_a") + F.size("tokens_b")
    return (
        _generate_candidate_pairs(sets_df, threshold)
        .unionByName(self_pairs_df)
        .join(
            sets_df.select(
                F.col("set_id").alias("set_a"), F.col("tokens").alias("tokens_a")
            ),
            "set_a",
        )
        .join(
            sets_df.select(
                F.col("set_id").alias("set_b"),
                F.col("tokens").alias("tokens_b"),
                "size",
            ),
            "set_b",
        )
        .withColumn("shared_count", F.size(F.array_intersect("tokens_a", "tokens_b")))
        .filter(shared_count >= total_size * (threshold / (1 + threshold)) - TOLERANCE)
        .withColumn("similarity", shared_count / (total_size - shared_count))
    )


def _expand_to_item_pairs(
    set_pairs_df: DataFrame, item_sets_df: DataFrame
) -> DataFrame:
    """Expand each pair of sets into the corresponding pairs of items."""
    left_df = set_pairs_df.join(
        item_sets_df.select(F.col("set_id").alias("set_a"), "item"), "set_a"
    )
    right_df = item_sets_df.select(
        F.col("set_id").alias("set_b"), F.col("item").alias("other"), "size"
    )
    return (
        _tiled_join(left_df, right_df, "set_b", spread_by="item")
        .filter((F.col("set_a") != F.col("set_b")) | (F.col("item") < F.col("other")))
        .select(
            F.least("item", "other").alias("item_a"),
            F.greatest("item", "other").alias("item_b"),
            "shared_count",
            "similarity",
        )
    )


def find_similar_pairs(
    items: DataFrame, item: str, tokens: Column | str, threshold: float
) -> DataFrame:
    """Find pairs of items whose ``tokens`` have a Jaccard similarity of at least ``threshold``.

    Expects one row per item. Returns ``item_a``, ``item_b`` (the greater of the two), ``shared_count`` and
    ``similarity``. A pair exactly at the threshold is missed with probability ``FALSE_NEGATIVE_RATE``;
    the probability drops sharply as similarity increases.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    hashes = F.sort_array(
        F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))
    )
    digest = F.struct(*[F.xxhash64(F.lit(seed), "tokens") for seed in (1, 2)])
    hashed_df = items.select(
        F.col(item).alias("item"), hashes.alias("tokens")
    ).withColumn("digest", digest)
    hashed_df = materialize(hashed_df, "items")
    sets_df = (
        hashed_df.filter(F.size("tokens") > 0)
        .groupBy("digest", "tokens")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "set_id": F.monotonically_increasing_id(),
                "buckets": _compute_lsh_buckets("tokens", threshold),
            }
        )
    )
    # Materializing also keeps the nondeterministic set ids stable across task retries.
    sets_df = materialize(sets_df, "sets")
    return _expand_to_item_pairs(
        _find_similar_sets(sets_df, threshold), hashed_df.join(sets_df, "digest")
    )
