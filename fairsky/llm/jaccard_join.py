"""Document self-join on the Jaccard similarity of word shingles, with near-duplicate clustering.

1. Deduplicate identical texts into one shingle set, so any number of exact duplicates takes a single row.
2. Split the sets into buckets with the Chosen Path algorithm.
3. Generate candidate pairs by comparing all sketches in each bucket, using bounded-size tiles for large buckets.
4. Verify each candidate pair by computing its exact similarity from the full texts.

Candidate pairs are never materialized as rows. Sets that share buckets are assigned to common blocks, and the
candidates between two blocks are packed into arrays, so a text is shuffled once per tile (block pair) rather than
once per candidate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsky.llm.chosen_path import (
    SKETCH_SIZE,
    build_leaf_buckets,
    min_matching_tokens,
    compute_minhash_sketches,
)
from fairsky.llm.components import find_connected_components
from fairsky.llm.frames import MAX_ID, digest, document_key, text_or_empty
from fairsky.llm.tasks import map_batches, map_rows, split_batches
from fairsky.llm.words import sizes_to_offsets, shingle_hashes
from fairsky.operators.partitioning import spread, repartition_small_scan
from fairsky.session import checkpointed

_BATCH_BYTES = 1 << 19
_DEDUP_KEY = ["digest", "doc_order"]
_TILE_KEY = ["low_block", "high_block"]


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity, recall and partitioning settings for the Jaccard join.

    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. There are no false positives. Buckets of up to `bucket_sets` sets are compared without further
    splitting. A block holds about that many sets or `block_bytes` of text, whichever limit is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_sets: int = 512
    block_bytes: int = 4_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(f"unusable join settings: {self}")


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning doc_id, class_id, n_links and n_copies for each input row.

    `class_id` is the minimum doc_id in the connected component (null if all its ids are null). `n_links` counts the
    other rows at or above the similarity threshold, and `n_copies` counts those with identical text. Similarity
    ignores case and punctuation. A text shorter than the shingle width forms a single shingle; a text without words,
    such as a null or empty one, matches only identical texts. Duplicate rows match each other. Other input columns
    are ignored.
    """
    rows, sets, edges = _run_similarity_join(docs, join)
    degrees = edges.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    summary = _with_cluster(sets, edges).join(degrees, "set_id", "left")
    summary = summary.selectExpr(
        "digest",
        f"nullif(class_order, {MAX_ID}) AS class_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "copies - 1 AS n_copies",
    )
    return rows.join(checkpointed(summary), "digest").select(
        "doc_id", "class_id", "n_links", "n_copies"
    )


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return similar pairs of distinct texts as (doc_id, other_id, similarity), with doc_id <= other_id.

    Each text is identified by its minimum doc_id.
    """
    _, sets, edges = _run_similarity_join(docs, join)
    ids = sets.selectExpr("set_id", f"nullif(doc_order, {MAX_ID}) AS doc_id")
    pairs = edges.select(
        "set_id",
        F.inline(F.arrays_zip("partners", "similarities")).alias(
            "partner", "similarity"
        ),
    )
    doc_pairs = pairs.join(ids, "set_id").join(
        ids.toDF("partner", "other_id"), "partner"
    )
    return doc_pairs.select("doc_id", "other_id", "similarity")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one row with the minimum doc_id per `cluster_near_duplicates` cluster, preserving all columns."""
    _, sets, edges = _run_similarity_join(docs, join)
    duplicate_sets = find_connected_components(
        edges.selectExpr("set_id AS a", "leader AS b")
    ).selectExpr("node AS set_id")
    canonical_keys = sets.join(duplicate_sets, "set_id", "anti").select(*_DEDUP_KEY)
    # Spark also applies this one-row window limit before the shuffle, so duplicate rows do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*_DEDUP_KEY).orderBy("doc_order")
    )
    deduped = (
        docs.select(*_dedup_key(), F.struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return deduped.join(canonical_keys.hint("merge"), _DEDUP_KEY, "semi").select(
        "row.*"
    )


def _dedup_key() -> list[Column]:
    return [digest(text_or_empty()).alias("digest"), document_key()[0]]


def _run_similarity_join(
    docs: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sketched rows, their distinct sets (ids ordered by minimum doc_id), and each set's edges per tile."""
    texts = docs.select(F.col("doc_id").cast("long"), *_dedup_key(), "text")
    schema = "doc_id long, digest binary, doc_order long, n_bytes int, sketch binary"
    texts_with_size = repartition_small_scan(texts).withColumn(
        "n_bytes", F.octet_length(text_or_empty())
    )
    rows = checkpointed(
        map_batches(
            texts_with_size, partial(_sketch_batches, join.shingle_words), schema
        )
    )
    sets = rows.groupBy("digest", "sketch", "n_bytes").agg(
        F.min("doc_order").alias("doc_order"), F.count("*").alias("copies")
    )
    sets = checkpointed(
        sets.orderBy("doc_order", "digest").withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )

    # Allocate most of the false-negative budget to bucketing, since a lenient sketch filter is cheap.
    miss_rate = 0.99 * (1 - join.recall)
    sketch_miss_rate = 0.01 * (1 - join.recall)
    leaves = build_leaf_buckets(
        sets.filter("sketch IS NOT NULL"),
        join.threshold,
        miss_rate,
        join.bucket_sets,
        join.seed,
    )
    compare = partial(
        _compare_sketches, min_matching_tokens(join.threshold, sketch_miss_rate)
    )
    tiles = _build_bucket_tiles(
        leaves, _assign_blocks(leaves, sets, join), join.bucket_sets
    )
    schema = "low_block long, high_block long, lefts array<long>, rights array<long>, pairs binary"
    candidates = checkpointed(map_rows(tiles, compare, schema).distinct())
    return rows, sets, _verify_candidates(candidates, sets, texts, join)


def _sketch_batches(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches, _BATCH_BYTES):
        sketches = compute_minhash_sketches(
            *shingle_hashes(batch["text"].to_pylist(), width)
        )
        yield dict(zip(batch.column_names, batch.columns), sketch=sketches)


def _assign_blocks(
    leaves: DataFrame, sets: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Group sets by anchor and hash-partition each group into as few bounded-size blocks as possible.

    A set's anchor is the minimum set id across its buckets.
    """
    members = checkpointed(
        leaves.groupBy("set_id")
        .agg(F.min("anchor").alias("anchor"))
        .join(sets, "set_id")
    )
    block_fraction = F.greatest(
        F.col("n_bytes") / join.block_bytes, F.lit(1 / join.bucket_sets)
    )
    block_counts = checkpointed(
        members.groupBy("anchor").agg(F.ceil(F.sum(block_fraction)).alias("n_blocks"))
    )
    block_id = F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), F.col("n_blocks")))
    return members.join(block_counts, "anchor").select(
        "set_id", "sketch", block_id.alias("block")
    )


def _build_bucket_tiles(
    leaves: DataFrame, blocks: DataFrame, bucket_sets: int
) -> DataFrame:
    """Collect each leaf bucket's members into one row, or one row per pair of slices for a large bucket.

    Blocks never span slices, so all of a bucket's candidates between two blocks are packed together.
    """
    return (
        leaves.join(blocks, "set_id")
        .withColumn("n_slices", F.ceil(F.col("size") / bucket_sets))
        .withColumn("slice", F.pmod("block", "n_slices"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_slices - 1)")))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .transform(spread, "path", "low", "high")
        .groupBy("path", "low", "high")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("block", "set_id", "slice", "sketch"))
            ).alias("members")
        )
        .selectExpr(
            "low",
            "high",
            "members.block",
            "members.set_id",
            "members.slice",
            "members.sketch",
        )
    )


def _compare_sketches(agreement: int, tiles: Iterator[dict]) -> Iterator[tuple]:
    """Yield each block pair that has candidates, with the set ids on each side and a bit matrix of candidate pairs."""
    for tile in tiles:
        blocks = np.array(tile["block"])
        ids = np.array(tile["set_id"])
        slices = np.array(tile["slice"])
        sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(
            -1, SKETCH_SIZE
        )
        left_idx = np.flatnonzero(slices == tile["low"])
        right_idx = np.flatnonzero(slices == tile["high"])
        candidate_mask = np.zeros((len(ids), len(ids)), bool)
        right_sketches = sketches[right_idx]
        for start in range(0, len(left_idx), 16):
            chunk = left_idx[start : start + 16, None]
            candidate_mask[chunk, right_idx] = (sketches[chunk] == right_sketches).sum(
                axis=2, dtype=np.uint8
            ) >= agreement
        np.fill_diagonal(candidate_mask, False)
        if candidate_mask.any():
            candidate_mask |= candidate_mask.T
            yield from _split_by_block_pair(candidate_mask, blocks, ids)


def _split_by_block_pair(
    candidate_mask: np.ndarray, blocks: np.ndarray, ids: np.ndarray
) -> Iterator[tuple]:
    block_ids, starts = np.unique(blocks, return_index=True)
    has_candidates = np.logical_or.reduceat(
        np.logical_or.reduceat(candidate_mask, starts), starts, axis=1
    )
    members = np.split(np.arange(len(ids)), starts[1:])
    for i, j in zip(*np.nonzero(has_candidates)):
        if i <= j:
            pairs = candidate_mask[members[i][:, None], members[j]]
            row_mask = pairs.any(axis=1)
            col_mask = pairs.any(axis=0)
            left_ids = ids[members[i][row_mask]]
            right_ids = ids[members[j][col_mask]]
            packed = np.packbits(pairs[row_mask][:, col_mask]).tobytes()
            yield int(block_ids[i]), int(
                block_ids[j]
            ), left_ids.tolist(), right_ids.tolist(), packed


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, texts: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Co-partition texts and candidates by tile, then verify the candidates by exact similarity.

    Each pair belongs to one tile, so it is counted once even if several buckets generated it.
    """
    ids = F.array_distinct(F.flatten(F.collect_list(F.concat("lefts", "rights"))))
    tile_sets = (
        candidates.groupBy(*_TILE_KEY)
        .agg(ids.alias("ids"))
        .select(*_TILE_KEY, F.explode("ids").alias("set_id"))
    )
    tile_sets = checkpointed(
        tile_sets.join(sets.select("set_id", "copies", *_DEDUP_KEY), "set_id")
    )
    members = texts.join(tile_sets.hint("shuffle_hash"), _DEDUP_KEY).select(
        *_TILE_KEY, "set_id", "copies", "text"
    )
    tile_rows = members.distinct().unionByName(candidates, allowMissingColumns=True)
    schema = "set_id long, n_links long, leader long, partners array<long>, similarities array<double>"
    return checkpointed(
        map_rows(
            spread(tile_rows, *_TILE_KEY).sortWithinPartitions(*_TILE_KEY),
            partial(_verify_tiles, join),
            schema,
        )
    )


def _verify_tiles(join: JaccardJoinConfig, rows: Iterator[dict]) -> Iterator[tuple]:
    """Verify each tile's candidates and yield one tuple per set with a match.

    Each tuple holds the set id, the number of matching rows, the minimum set id of its connected component within
    the tile, and the ids and similarities of matching sets with a higher id.
    """
    for _, tile in groupby(rows, itemgetter(*_TILE_KEY)):
        tile = list(tile)
        members = sorted(
            (row for row in tile if row["pairs"] is None), key=itemgetter("set_id")
        )
        ids, copy_counts = (
            np.array([row[name] for row in members]) for name in ("set_id", "copies")
        )
        candidate_mask = np.zeros((len(ids), len(ids)), bool)
        for row in tile:
            if row["pairs"] is not None:
                left_idx = ids.searchsorted(row["lefts"])
                right_idx = ids.searchsorted(row["rights"])
                bits = np.unpackbits(
                    np.frombuffer(row["pairs"], np.uint8),
                    count=len(left_idx) * len(right_idx),
                )
                candidate_mask[left_idx[:, None], right_idx] |= bits.view(bool).reshape(
                    len(left_idx), -1
                )
        texts = [row["text"] for row in members]
        similarity = _exact_similarities(
            texts, np.triu(candidate_mask | candidate_mask.T, 1), join.shingle_words
        )
        upper_matches = similarity >= join.threshold
        adjacency = upper_matches | upper_matches.T
        root_ids = ids[_label_components(adjacency)]
        n_links = adjacency @ copy_counts
        for i in np.flatnonzero(n_links):
            yield ids[i], n_links[i], root_ids[i], ids[upper_matches[i]], similarity[
                i, upper_matches[i]
            ]


def _exact_similarities(
    texts: list[str], candidate_mask: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with the Jaccard similarity of each pair in `candidate_mask`, and 0 elsewhere."""
    sets = [_sorted_unique(shingle_hashes([text], width)[0]) for text in texts]
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(sizes)
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    similarity = np.zeros(candidate_mask.shape)
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        token_mask = np.zeros(len(vocabulary), np.uint8)
        end = offsets[i + 1]
        token_mask[tokens[offsets[i] : end]] = 1
        intersection = np.add.reduceat(
            token_mask.take(tokens[end:]), offsets[i + 1 : -1] - end, dtype=np.int32
        )
        similarity[i, i + 1 :] = intersection / (
            sizes[i] + sizes[i + 1 :] - intersection
        )
    return similarity * candidate_mask


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the minimum node index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
    return labels


def _with_cluster(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `class_order`, the minimum `doc_order` in each set's connected component."""
    roots = find_connected_components(edges.selectExpr("set_id AS a", "leader AS b"))
    roots_with_order = roots.join(
        sets.selectExpr("set_id AS root", "doc_order AS root_order"), "root"
    )
    duplicate_sets = roots_with_order.selectExpr("node AS set_id", "root_order")
    return sets.join(duplicate_sets, "set_id", "left").withColumn(
        "class_order", F.coalesce("root_order", "doc_order")
    )
