"""The bucketing phase of the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

As in the paper, each set is first embedded as a fixed-size sketch of MinHash tokens. Each bucket samples an average
of 1 / threshold token positions, and sets that share a sampled token go to the same child bucket. A pair at the
threshold therefore shares one child bucket on average, while less similar pairs are quickly separated.

A bucket stops splitting when it is small, or so homogeneous that splitting would only duplicate it. Independent
repetitions are run until a pair at the threshold shares a leaf with the target probability.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsky.llm.words import mix64
from fairsky.session import checkpointed

SKETCH_SIZE = 128

# Several levels are expanded between shuffles. Buckets still large at the last level get an all-pairs comparison.
_LEVELS_PER_STEP = 3
_MAX_STEPS = 10
# A bucket is homogeneous once its mean similarity to a random pivot set reaches this fraction of the threshold.
_HOMOGENEITY_THRESHOLD = 0.7

_PERMUTATIONS = mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)


def compute_minhash_sketches(
    shingles: np.ndarray, offsets: np.ndarray
) -> list[bytes | None]:
    """Compute a MinHash sketch (one byte per token) for each set of shingle hashes, or None for an empty set."""
    non_empty = np.diff(offsets) > 0
    hashes32 = (shingles >> 32).astype(np.uint32)
    starts = offsets[:-1][non_empty]
    min_hashes = np.stack(
        [np.minimum.reduceat(hashes32 * factor, starts) for factor in _PERMUTATIONS],
        axis=1,
    )
    sketches = iter(mix64(min_hashes.astype(np.uint64)).astype(np.uint8))
    return [
        next(sketches).tobytes() if has_shingles else None for has_shingles in non_empty
    ]


def min_matching_tokens(threshold: float, miss_rate: float) -> int:
    """Return the matching-token count that a pair at the threshold reaches with probability >= 1 - `miss_rate`."""
    n = SKETCH_SIZE
    binomial_pmf = [
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n + 1)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate, side="right"))


def required_repetitions(threshold: float, depth: int, miss_rate: float) -> int:
    """Return the repetitions needed to miss a pair at the threshold with probability <= `miss_rate` at `depth`."""
    extra_prob, n_children = math.modf(1 / threshold)
    survival = 1.0
    for _ in range(depth):
        survival = 1 - (1 - threshold * survival) ** n_children * (
            1 - extra_prob * threshold * survival
        )
    return (
        1 if survival >= 1 else math.ceil(math.log(miss_rate) / math.log(1 - survival))
    )


def build_leaf_buckets(
    sets: DataFrame, threshold: float, miss_rate: float, leaf_size: int, seed: int
) -> DataFrame:
    """Split sets (`set_id`, `sketch`) into leaf buckets with at least two members.

    Returns `path`, `size`, `anchor` (the bucket's minimum set id) and `set_id`. Deeper splitting is more likely to
    separate a similar pair, so repetitions are added as the observed depth grows.
    """
    leaves = []
    n_completed = 0
    depth = 2 * _LEVELS_PER_STEP
    while n_completed < (
        n_required := required_repetitions(threshold, depth, miss_rate)
    ):
        runs = sets.select(
            "set_id",
            "sketch",
            F.explode(F.sequence(F.lit(n_completed), F.lit(n_required - 1))).alias(
                "path"
            ),
        )
        step_leaves = _split_buckets(
            runs.withColumn("path", F.xxhash64(F.lit(seed), "path")),
            sets,
            threshold,
            leaf_size,
        )
        leaves += step_leaves
        n_completed = n_required
        depth = max(depth, len(step_leaves) * _LEVELS_PER_STEP)
    return reduce(DataFrame.union, leaves)


def _split_buckets(
    members: DataFrame, sets: DataFrame, threshold: float, leaf_size: int
) -> list[DataFrame]:
    """Split buckets iteratively and return the leaves produced at each step.

    Only ids are shuffled; sketches are joined back for large buckets only.
    """
    leaves = []
    columns = ["path", "size", "anchor", "set_id"]
    for _ in range(_MAX_STEPS):
        members = _extend_paths(members, threshold).select("path", "set_id")
        pivot = F.min_by("set_id", F.xxhash64("path", "set_id")).alias("pivot")
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("set_id").alias("anchor"), pivot
        )
        buckets = checkpointed(buckets.filter("size > 1"))
        members = checkpointed(members.join(buckets, "path"))
        leaves.append(members.filter(F.col("size") <= leaf_size).select(*columns))
        if not buckets.filter(F.col("size") > leaf_size).count():
            return leaves
        oversized = _with_pivot_similarity(
            members.filter(F.col("size") > leaf_size), sets
        )
        is_homogeneous = F.col("likeness") >= _HOMOGENEITY_THRESHOLD * threshold
        leaves[-1] = leaves[-1].union(oversized.filter(is_homogeneous).select(*columns))
        members = oversized.filter(~is_homogeneous)
        if not members.count():
            return leaves
    leaves[-1] = leaves[-1].union(members.select(*columns))
    return leaves


def _extend_paths(members: DataFrame, threshold: float) -> DataFrame:
    """Extend each member's path with sketch tokens at positions sampled by hashing the current path."""
    extra_prob, n_children = math.modf(1 / threshold)
    for _ in range(_LEVELS_PER_STEP):
        extra_child = (
            F.pmod(F.xxhash64("path"), F.lit(2**20)) < extra_prob * 2**20
        ).cast("int")
        members = members.withColumn(
            "child", F.explode(F.sequence(F.lit(1), int(n_children) + extra_child))
        )
        token = _sketch_token(
            "sketch", F.pmod(F.hash("path", "child"), F.lit(SKETCH_SIZE))
        )
        members = members.select(
            "set_id", "sketch", F.xxhash64("path", "child", token).alias("path")
        )
    return members


def _with_pivot_similarity(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's `sketch` and its bucket's mean estimated similarity to the pivot (`likeness`)."""
    members = checkpointed(members.join(sets.select("set_id", "sketch"), "set_id"))
    pivots = members.filter("set_id = pivot").selectExpr("path", "sketch AS other")
    positions = F.sequence(F.lit(0), F.lit(SKETCH_SIZE - 1))
    n_matches = F.size(
        F.filter(
            positions,
            lambda pos: _sketch_token("sketch", pos) == _sketch_token("other", pos),
        )
    )
    scores = checkpointed(
        members.join(pivots, "path").select(
            "path", (n_matches / SKETCH_SIZE).alias("likeness")
        )
    )
    bucket_similarity = checkpointed(
        scores.groupBy("path").agg(F.avg("likeness").alias("likeness"))
    )
    return checkpointed(members.join(bucket_similarity, "path"))


def _sketch_token(sketch: str, position: Column) -> Column:
    return F.substring(sketch, position + 1, 1)
