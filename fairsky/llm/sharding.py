"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start evenly distributed, then move iteratively to the shard that holds most of their edge weight.
Quotas limit moves to what swaps and spare capacity allow. Unlinked documents skip propagation and fill the remaining
capacity, so shard row counts differ by at most one, even if a single group spans many shards.

Only shards x shards count matrices are collected to the driver. High-degree nodes are salted in joins, and moves and
slots are numbered over range partitions, so no task holds a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.llm.frames import digest, with_row_number, text_or_empty
from fairsky.llm.words import sizes_to_offsets
from fairsky.operators.partitioning import skew_aware_lookup_join
from fairsky.session import checkpointed
from fairsky.sources.warehouse import scratch_tables

MAX_STEPS = 8

# When splitting an oversized group, leave headroom in each shard for the small groups assigned to it.
_STAR_CAPACITY_FRACTION = 0.75


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Assign every row of `docs` a shard and a slot.

    Returns doc_id, n_bytes and text_crc32 (of the UTF-8 text), shard, and slot (zero-based within each shard).

    Exact duplicates are linked, with null text treated as empty. Every duplicate group has the same total weight, so
    small groups stay together when capacity is limited. `links` (doc_id, other_id, weight) adds extra edges, such as
    hyperlinks or near-duplicate pairs; they attach to the first row of each id, and unknown or null ids are ignored.
    Duplicate rows and rows with null ids each get their own slot. Other columns are ignored.
    """
    text = text_or_empty()
    metadata_cols = [
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.crc32(text).alias("text_crc32"),
    ]
    rows = checkpointed(
        docs.select("doc_id", *metadata_cols, digest(text).alias("digest"))
    )
    rows = checkpointed(with_row_number(rows, [], ["doc_id", "digest"], "node"))
    edges = _build_duplicate_edges(
        rows, _balanced_shard_sizes(rows.count(), n_shards).max(initial=1)
    )
    if links is not None:
        nodes = checkpointed(rows.groupBy("doc_id").agg(F.min("node").alias("node")))
        link_edges = links.select("doc_id", "other_id", "weight").join(nodes, "doc_id")
        edges = edges.union(
            link_edges.join(nodes.toDF("other_id", "other"), "other_id").select(
                *edges.columns
            )
        )
    assignments = partition_graph(rows.select("node"), edges, n_shards, max_steps)
    return rows.join(assignments, "node").select(
        "doc_id", "n_bytes", "text_crc32", "shard", "slot"
    )


def partition_graph(
    nodes: DataFrame, edges: DataFrame, n_shards: int, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Assign each distinct `node` a shard and slot, aiming for a low cut weight over `edges` (node, other, weight).

    Edges are undirected and both endpoints must be in `nodes`. Self-loops and edges without a positive weight are
    ignored.
    """
    edges = edges.filter("node != other AND weight > 0").selectExpr(
        "node", "other", "double(weight) AS weight"
    )
    edges = checkpointed(edges.union(edges.select("other", "node", "weight")))
    capacity = _balanced_shard_sizes(nodes.count(), n_shards)

    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    numbered = with_row_number(degrees, [], [F.xxhash64("node"), "node"], "turn")
    labels = checkpointed(
        numbered.select(
            "node", "degree", (F.col("turn") % n_shards).cast("int").alias("shard")
        )
    )
    load = _balanced_shard_sizes(labels.count(), n_shards)
    with scratch_tables(nodes.sparkSession) as materialize:
        for step in range(max_steps):
            moves, quotas = _select_moves_within_quota(
                _propose_moves(edges, labels, step), capacity - load
            )
            if not quotas.any():
                break
            with_targets = labels.join(moves.select("node", "target"), "node", "left")
            labels = materialize(
                with_targets.select(
                    "node", "degree", F.coalesce("target", "shard").alias("shard")
                )
            )
            load += quotas.sum(axis=0) - quotas.sum(axis=1)
        linked = with_row_number(
            labels.select("node", "shard"), ["shard"], ["node"], "slot"
        )
    return linked.union(
        _fill_free_slots(
            nodes.select("node").join(linked, "node", "anti"), load, capacity
        )
    )


def compute_move_quotas(
    requested: np.ndarray, spare_capacity: np.ndarray
) -> np.ndarray:
    """Compute how many `requested[from, to]` moves fit without any shard's net inflow exceeding `spare_capacity`.

    Moves in opposite directions cancel out and are always allowed. The remaining moves into overloaded shards are
    scaled down proportionally until no shard is over capacity, which also permits moves around longer cycles.
    """
    swaps = np.minimum(requested, requested.T)
    one_way = requested - swaps
    while (
        (inflow := one_way.sum(axis=0))
        > (max_inflow := spare_capacity + one_way.sum(axis=1))
    ).any():
        one_way = np.floor(
            one_way * np.minimum(max_inflow / np.maximum(inflow, 1), 1)
        ).astype(np.int64)
    return swaps + one_way


def _build_duplicate_edges(rows: DataFrame, shard_size: int) -> DataFrame:
    """Link duplicates to their group's first node as a star graph. Split oversized groups into stars that fit a shard."""
    groups = checkpointed(
        rows.groupBy("digest").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    n_stars = F.expr(
        f"if(copies > {shard_size}, ceil(copies / {_STAR_CAPACITY_FRACTION * shard_size}D), 1)"
    )
    duplicates = skew_aware_lookup_join(
        rows.select("node", "digest"), groups, ["digest"], ["node"]
    )
    duplicates = checkpointed(
        duplicates.withColumn("star", F.pmod(F.xxhash64("node"), n_stars))
    )
    hubs = checkpointed(
        duplicates.groupBy("digest", "star").agg(F.min("node").alias("other"))
    )
    star_edges = skew_aware_lookup_join(duplicates, hubs, ["digest", "star"], ["node"])
    return star_edges.selectExpr("node", "other", "1 / (copies - 1) AS weight")


def _balanced_shard_sizes(n_rows: int, n_shards: int) -> np.ndarray:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    return n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)


def _propose_moves(edges: DataFrame, labels: DataFrame, step: int) -> DataFrame:
    """Return moves with a positive edge weight `gain`, unless a higher-priority neighbour would leave the `target`.

    Two neighbours moving to each other's shard at once would only swap places, so one move is deferred. Priority is
    by degree on even steps and pseudo-random on odd ones, so a hub blocked by capacity cannot starve its neighbours.
    """
    weights = skew_aware_lookup_join(
        edges,
        labels.selectExpr("node AS other", "shard AS target"),
        ["other"],
        ["node"],
    )
    weights = weights.groupBy("node", "target").agg(
        F.sum(F.col("weight").cast("decimal(28, 12)")).alias("pull")
    )
    best_target = F.max(
        F.struct(
            "pull", F.xxhash64("node", "target", F.lit(step)).alias("lot"), "target"
        )
    )
    current_weight = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("pull")).otherwise(0)
    )
    priority = F.struct(
        (F.col("degree") * (1 - step % 2)).alias("rank"),
        F.xxhash64("node", F.lit(step)),
    )
    candidates = checkpointed(
        weights.join(labels, "node")
        .groupBy("node", "shard", "degree")
        .agg(best_target.alias("best"), current_weight.alias("at_home"))
        .select(
            "node",
            "shard",
            "best.target",
            F.expr("best.pull - at_home AS gain"),
            priority.alias("precedence"),
        )
        .filter("gain > 0")
    )
    if not candidates.count():
        return candidates
    neighbour_moves = skew_aware_lookup_join(edges, candidates, ["node"], ["other"])
    neighbour_moves = neighbour_moves.groupBy(
        F.col("other").alias("node"), F.col("shard").alias("target")
    )
    conflicts = neighbour_moves.agg(F.max("precedence").alias("rival"))
    unblocked = candidates.join(conflicts, ["node", "target"], "left").filter(
        "rival IS NULL OR rival < precedence"
    )
    return checkpointed(unblocked.select("node", "shard", "target", "gain"))


def _select_moves_within_quota(
    moves: DataFrame, spare_capacity: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the highest-gain moves within each shard pair's quota, along with the quota matrix."""
    requested = np.zeros((len(spare_capacity), len(spare_capacity)), np.int64)
    for shard, target, count in moves.groupBy("shard", "target").count().collect():
        requested[shard, target] = count
    quotas = compute_move_quotas(requested, spare_capacity)
    if (quotas == requested).all():
        return moves, quotas
    ranked = with_row_number(
        moves, ["shard", "target"], [F.desc("gain"), "node"], "turn"
    )
    return (
        ranked.filter(
            F.col("turn")
            < F.lit(quotas.ravel())[
                F.col("shard") * len(spare_capacity) + F.col("target")
            ]
        ),
        quotas,
    )


def _fill_free_slots(
    nodes: DataFrame, load: np.ndarray, capacity: np.ndarray
) -> DataFrame:
    """Assign nodes to the remaining free slots, in hash order so that document sizes are evenly distributed."""
    free_offsets = sizes_to_offsets(capacity - load)
    row_idx = F.col("turn")
    shard = F.size(F.filter(F.lit(free_offsets[1:]), lambda bound: bound <= row_idx))
    assigned = with_row_number(
        nodes, [], [F.xxhash64("node"), "node"], "turn"
    ).withColumn("shard", shard)
    return assigned.select(
        "node",
        "shard",
        (row_idx + F.lit(load - free_offsets[:-1])[F.col("shard")]).alias("slot"),
    )
