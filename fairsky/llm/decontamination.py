"""Benchmark contamination detection with SimHash, using only built-in DataFrame functions.

A window is a contiguous sequence of a document's word shingles with the same length as a benchmark item (truncated
at the end of the text). Its similarity to an item is the weighted Jaccard index of their shingle multisets. Shingles
are IDF-weighted across items, so shared templates contribute little. Shingles in no item get the maximum weight.

1. Scan the documents once, keeping shingles that occur in the benchmark (hits). Later steps use only these hits.
2. Use prefix sums to compute the SimHash of the hits in each window with enough hit weight to reach the threshold.
   Windows start at hits, because advancing a window to its first hit never lowers its similarity.
3. Use multi-index hashing (Norouzi et al., 2012) to pair windows with same-length items within the Hamming radius.
4. Verify the candidate pairs by exact similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.llm.frames import (
    DOCUMENT_KEY,
    MAX_ID,
    document_key,
    with_document_key,
    text_or_empty,
)
from fairsky.session import checkpointed

# Each long packs three 21-bit counters, so 21 longs hold the vote counts for all 63 fingerprint bits.
FINGERPRINT_BITS = 63
_LANE_BITS = 21
_LANE_MASK = 1 | 1 << _LANE_BITS | 1 << 2 * _LANE_BITS

MAX_SHINGLE_WEIGHT = 8
_MIN_SEGMENT_SIZE = 1024
_SEGMENT_KEY = [*DOCUMENT_KEY, "zone"]
_CANDIDATE_COLUMNS = [*DOCUMENT_KEY, "item", "start_word", "hamming", "window_weight"]

JoinHint = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity thresholds and join settings for matching windows to benchmark items.

    An exact match has Hamming distance 0, and a match at similarity 0.8 about 7 +- 2.5, which `radius` must cover.
    Tables derived from the benchmark hold a few numbers per row and are broadcast if their row count is at most
    `broadcast_rows`. Larger tables use a sort-merge join.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 15
    broadcast_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.radius <= FINGERPRINT_BITS
        ):
            raise ValueError(f"unusable search settings: {self}")

    def hint_for(self, n_rows: int) -> JoinHint:
        """Choose a broadcast or sort-merge join hint based on the row count."""
        return (
            F.broadcast
            if n_rows <= self.broadcast_rows
            else lambda df: df.hint("merge")
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best-matching window for each document and benchmark item (`item_id`, `text`) found in it.

    Columns: doc_id, item_id, start_word (zero-based; ties go to the earliest window), hamming, similarity.
    Case and punctuation are ignored. A text shorter than the shingle size forms a single shingle, so it only matches
    a text with the same words. Null texts and texts without words never match. Null ids are preserved, duplicate
    rows in either input count once, and other columns are ignored.
    """
    leaks = _match_benchmark_items(docs, benchmark, config)
    doc_id = F.nullif(F.col("doc_order"), F.lit(MAX_ID)).alias("doc_id")
    return leaks.select(doc_id, "item_id", "start_word", "hamming", "similarity")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item (see `find_leaks`), preserving all columns."""
    leaked_keys = checkpointed(
        _match_benchmark_items(docs, benchmark, config).select(*DOCUMENT_KEY).distinct()
    )
    return (
        with_document_key(docs)
        .join(config.hint_for(leaked_keys.count())(leaked_keys), DOCUMENT_KEY, "anti")
        .select("row.*")
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, hint: JoinHint = lambda df: df
) -> DataFrame:
    """Join each `fingerprint` once with every `item_fingerprint` of the same `length` within `radius` bits.

    Fingerprints are split into radius // 2 + 1 blocks, so a matching pair has a block that differs by at most one
    bit. Items are indexed by each block's value and all its single-bit flips. A pair is kept only for its first
    matching block, which avoids a `distinct`.
    """
    n_blocks = radius // 2 + 1
    bounds = list(
        pairwise(FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1))
    )
    masks = [(1 << stop) - (1 << start) for start, stop in bounds]
    probes = [
        f"struct({mask}L AS mask, (item_fingerprint & {mask}L) ^ {flip}L AS bits)"
        for mask, (start, stop) in zip(masks, bounds)
        for flip in [0, *(1 << bit for bit in range(start, stop))]
    ]
    index = items.selectExpr("*", f"inline(array({', '.join(probes)}))")
    blocks = windows.withColumn("mask", F.explode(F.lit(masks))).withColumn(
        "bits", F.expr("fingerprint & mask")
    )
    first_match_cases = " ".join(
        f"WHEN bit_count(differing & {mask}L) <= 1 THEN {mask}L" for mask in masks
    )
    return (
        blocks.join(hint(index), ["length", "mask", "bits"])
        .withColumn("differing", F.expr("fingerprint ^ item_fingerprint"))
        .withColumn("hamming", F.bit_count("differing"))
        .filter(f"hamming <= {radius} AND mask = CASE {first_match_cases} END")
        .drop("mask", "bits", "differing")
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    item_texts = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    counts = _explode_shingles(
        item_texts, ["item", "item_id"], config.shingle_words
    ).groupBy("item", "item_id", "length", "shingle")
    counts = checkpointed(counts.agg(F.count("*").alias("in_item")))
    n_rows, n_items, max_length = counts.agg(
        F.count("*"), F.count_distinct("item"), F.max("length")
    ).first()
    max_length = max_length or 1
    segment_size = max(_MIN_SEGMENT_SIZE, max_length)
    # Lower the maximum weight if an item exceeds about 131,000 words, so the prefix sums cannot overflow the counters.
    max_weight = min(
        MAX_SHINGLE_WEIGHT, (2**_LANE_BITS - 1) // (segment_size + max_length)
    )
    if max_weight < 1:
        raise ValueError(
            "a benchmark item has over a million words; split it into passages"
        )

    hint = config.hint_for(n_rows)
    idf = F.round(F.lit(max_weight) - F.log2(F.count("*"))).cast("long")
    weights = checkpointed(
        counts.groupBy("shingle").agg(F.greatest(idf, F.lit(1)).alias("weight"))
    )
    items = checkpointed(_fingerprint_items(counts.join(hint(weights), "shingle")))
    # Safe to collect: one row per distinct item length, so at most `max_length` rows.
    min_weights = items.groupBy("length").agg(F.min("item_weight")).collect() or [
        (1, 1)
    ]

    doc_shingles = _explode_shingles(
        docs.select(*document_key(), "text"), DOCUMENT_KEY, config.shingle_words
    )
    segments = checkpointed(
        _segment_hits(
            doc_shingles.join(hint(weights), "shingle"), segment_size, max_length
        )
    )
    windows = _fingerprint_windows(
        segments, min_weights, segment_size, max_weight, config.threshold
    )
    index_hint = config.hint_for(n_items * (FINGERPRINT_BITS + config.radius // 2 + 1))
    candidates = join_within_hamming_radius(
        windows,
        items.select("item", "length", "item_fingerprint"),
        config.radius,
        index_hint,
    )
    intersections = _compute_intersection_weight(
        candidates, segments, hint(counts.select("item", "shingle", "in_item"))
    )
    best_match = F.max(
        F.struct(
            "similarity",
            (-F.col("start_word")).alias("earliness"),
            "start_word",
            "hamming",
        )
    )
    return (
        intersections.join(hint(items.select("item", "item_id", "item_weight")), "item")
        .withColumn(
            "similarity", F.expr("shared / (window_weight + item_weight - shared)")
        )
        .filter(F.col("similarity") >= config.threshold)
        .groupBy(*DOCUMENT_KEY, "item", "item_id")
        .agg(best_match.alias("best"))
        .select(*DOCUMENT_KEY, "item_id", "best.*")
    )


def _explode_shingles(
    texts: DataFrame, key_columns: list[str], shingle_words: int
) -> DataFrame:
    """Return one row per shingle: key columns, text `length` in shingles, word offset (`at`) and hash (`shingle`)."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    return (
        texts.select(*key_columns, words.alias("words"))
        .withColumn(
            "length",
            F.expr(
                f"greatest(size(words) - {shingle_words - 1}, least(size(words), 1))"
            ),
        )
        .withColumn(
            "at", F.explode(F.expr("if(length > 0, sequence(0, length - 1), NULL)"))
        )
        .withColumn(
            "shingle",
            F.xxhash64(
                *(
                    F.get("words", F.col("at") + offset)
                    for offset in range(shingle_words)
                )
            ),
        )
        .drop("words")
    )


def _simhash_votes(weight: Column) -> list[Column]:
    """Build packed vote counters that hold `weight` for each set bit of the shingle hash."""
    return [
        F.shiftrightunsigned("shingle", bit).bitwiseAND(_LANE_MASK) * weight
        for bit in range(_LANE_BITS)
    ]


def _simhash_fingerprint(votes: list[Column], total_weight: Column) -> Column:
    """Build a fingerprint by setting each bit whose votes exceed half the total weight.

    Adding the bias sets a counter's most significant bit exactly when it holds a majority.
    """
    msb = _LANE_BITS - 1
    bias = (F.lit(2**msb - 1) - F.shiftright(total_weight, 1)) * _LANE_MASK
    majority_bits = (
        F.shiftright(vote + bias, msb - bit).bitwiseAND(_LANE_MASK << bit)
        for bit, vote in enumerate(votes)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), majority_bits)


def _fingerprint_items(shingles: DataFrame) -> DataFrame:
    weight = F.col("in_item") * F.col("weight")
    fingerprint = _simhash_fingerprint(
        [F.sum(vote) for vote in _simhash_votes(weight)], F.sum(weight)
    )
    per_item = shingles.groupBy("item", "item_id", "length")
    return per_item.agg(
        F.sum(weight).alias("item_weight"), fingerprint.alias("item_fingerprint")
    )


def _segment_hits(hits: DataFrame, segment_size: int, max_length: int) -> DataFrame:
    """Group each document's hits into segments and compute prefix sums of their votes and weights.

    Segments overlap so that each contains all hits of any window that starts in it.
    """
    segment_ids = F.expr(
        f"sequence(greatest(at - {max_length - 1}, 0) div {segment_size}, at div {segment_size})"
    )
    window_spec = (
        Window.partitionBy(*_SEGMENT_KEY)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = F.array(
        *(
            F.sum(vote).over(window_spec)
            for vote in [*_simhash_votes(F.col("weight")), F.col("weight")]
        )
    )
    # `hits_up_to[p]` is the number of hits at most p words after the segment's first hit.
    hits_up_to = "flatten(transform(hits, (hit, i) -> array_repeat(i + 1, coalesce(get(hits, i + 1).at - hit.at, 1))))"
    return (
        hits.withColumn("zone", F.explode(segment_ids))
        .withColumn("sums", prefix_sums)
        .groupBy(*_SEGMENT_KEY, F.col("length").alias("text_length"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("at", "shingle", "weight", "sums"))
            ).alias("hits")
        )
        .selectExpr(
            *_SEGMENT_KEY,
            "text_length",
            "hits.at AS places",
            "hits.shingle AS shingles",
            "hits.weight AS weights",
            f"concat(array(array_repeat(0L, {_LANE_BITS + 1})), hits.sums) AS sums",
            f"{hits_up_to} AS hits_up_to",
        )
    )


def _fingerprint_windows(
    segments: DataFrame,
    min_weights: list,
    segment_size: int,
    max_weight: int,
    threshold: float,
) -> DataFrame:
    """Compute SimHash fingerprints for windows with enough hit weight to reach the threshold.

    Hit weight is checked against both the window's total weight and the minimum weight of items of the same length.
    """
    min_ratio = threshold * (1 - 1e-9)
    size_structs = ", ".join(
        f"struct({length} AS length, {weight * min_ratio}D AS needed)"
        for length, weight in min_weights
    )
    feasible_sizes = f"filter(array({size_structs}), size -> size.needed <= element_at(sums, -1)[{_LANE_BITS}])"
    last_word_offset = (
        "least(start_word + length - 1 - places[0], size(hits_up_to) - 1)"
    )
    vote_columns = [f"votes_{counter}" for counter in range(_LANE_BITS)]
    *vote_sums, weight = (
        F.get("after", counter) - F.get("before", counter)
        for counter in range(_LANE_BITS + 1)
    )
    n_misses = F.expr("least(length, text_length - start_word) - (stop - first)")
    return (
        segments.withColumn("sizes", F.expr(feasible_sizes))
        .select("*", F.posexplode("places").alias("first", "start_word"))
        .filter(f"start_word div {segment_size} = zone")
        .select("*", F.inline("sizes"))
        .withColumn("stop", F.expr(f"hits_up_to[{last_word_offset}]"))
        .withColumns({"before": F.expr("sums[first]"), "after": F.expr("sums[stop]")})
        .withColumn("hit_weight", weight)
        .withColumn("window_weight", F.col("hit_weight") + n_misses * max_weight)
        .filter(
            F.col("hit_weight")
            >= F.greatest("needed", F.col("window_weight") * min_ratio)
        )
        # A generator gives the vote sums their own codegen method; a single combined method is too large to compile.
        .select("*", F.inline(F.array(F.struct(*vote_sums))).alias(*vote_columns))
        .withColumn(
            "fingerprint",
            _simhash_fingerprint(list(map(F.col, vote_columns)), F.col("hit_weight")),
        )
        .select(
            *_SEGMENT_KEY,
            "start_word",
            "length",
            "first",
            "stop",
            "window_weight",
            "fingerprint",
        )
    )


def _compute_intersection_weight(
    candidates: DataFrame, segments: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute the weight of the multiset intersection between each candidate window and its item."""
    return (
        candidates.join(
            segments.select(*_SEGMENT_KEY, "shingles", "weights"), _SEGMENT_KEY
        )
        .withColumn("hit", F.explode(F.expr("sequence(first, stop - 1)")))
        .groupBy(
            *_CANDIDATE_COLUMNS,
            F.expr("shingles[hit]").alias("shingle"),
            F.expr("weights[hit]").alias("weight"),
        )
        .agg(F.count("*").alias("in_window"))
        .join(item_shingles, ["item", "shingle"])
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.sum(F.least("in_window", "in_item") * F.col("weight")).alias("shared"))
    )
