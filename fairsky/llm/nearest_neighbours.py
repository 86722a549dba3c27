"""Approximate nearest neighbour search by Euclidean distance, over a sharded index of robust-pruned graphs.

Vectors (`vec_id`, `embedding`) are hash-partitioned on the whole row into bounded-size shards, so dense regions and
heavily duplicated vectors do not cause skew. Queries are sent to every shard in bounded-size blocks, and Spark merges
the per-shard results with a per-query top-k limit that it also applies before the shuffle.

Rows with a null id are excluded, as are vectors that are null, empty, all zero or contain a null or non-finite
component. Duplicate rows count once. Vectors are only compared with vectors of the same dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsky.llm.pruned_graph import beam_search, build_graph
from fairsky.llm.tasks import distribute_package
from fairsky.llm.words import sizes_to_offsets, concat_ranges
from fairsky.operators.partitioning import spread
from fairsky.operators.ranking import get_top_n_per_group
from fairsky.session import checkpointed

QUERY_BLOCK_ROWS = 20_000

# Maps (shard points, shard graph, query vectors) to the candidate nodes for each query, padded with -1.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndexConfig:
    """Index build settings: shard size, node degree, construction beam width and pruning relaxation factor."""

    shard_rows: int = 4096
    degree: int = 32
    build_beam: int = 48
    alpha: float = 1.2
    seed: int = 0


def build_index(
    vectors: DataFrame, config: GraphIndexConfig = GraphIndexConfig()
) -> DataFrame:
    """Index all valid vectors, with one row per distinct vector per shard. The result can be saved as a regular table.

    Columns: dimension, shard, node, vec_ids (ascending), embedding, neighbours (nodes in the same shard, or -1).
    """
    distribute_package(vectors.sparkSession)
    vectors = checkpointed(_filter_valid_vectors(vectors))
    n_shards = max(1, math.ceil(vectors.count() / config.shard_rows))

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        points, node_idx, counts = np.unique(
            _to_matrix(rows["embedding"]),
            axis=0,
            return_inverse=True,
            return_counts=True,
        )
        scaled = _scale_vectors(points, points)
        graph = build_graph(
            scaled, config.degree, config.build_beam, config.alpha, config.seed
        )
        return pa.table(
            {
                "dimension": pa.repeat(key[0], len(points)),
                "shard": pa.repeat(key[1], len(points)),
                "node": np.arange(len(points), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    sizes_to_offsets(counts), ids[np.lexsort((ids, node_idx.ravel()))]
                ),
                "embedding": list(points),
                "neighbours": list(graph.astype(np.int32)),
            }
        )

    sharded = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_shards)).cast("int")
    )
    schema = "dimension int, shard int, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"
    partitioned_by_shard = sharded.repartitionById(n_shards, "shard")
    return checkpointed(
        partitioned_by_shard.groupBy("dimension", "shard").applyInArrow(
            build_shard, schema
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 64
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query by running a beam search on every shard.

    Columns: query_id, rank (one-based), vec_id, score.

    The score is the exact distance in double precision, and ties go to the smaller vec_id. A query's own vec_id is
    excluded from its results. If several queries share an id, the lexicographically smallest vector is used.
    """

    def generate_candidates(
        points: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return beam_search(
            _scale_vectors(points, points),
            graph,
            _scale_vectors(query_vectors, points),
            max(beam, k + 1),
        )

    return _search_shards(index, queries, k, generate_candidates)


def exact_search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run a brute-force version of `search`, comparing each query block with every vector in every shard."""

    def generate_candidates(
        points: np.ndarray, graph: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(points)), (len(query_vectors), len(points))
        )

    return _search_shards(index, queries, k, generate_candidates)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 64
) -> float:
    """Return recall@k: the fraction of the true `k` nearest neighbours that `search` finds, or 1 if there are none."""
    approx_results = (
        search(index, queries, k, beam)
        .select("query_id", "vec_id", F.lit(True).alias("found"))
        .distinct()
    )
    joined = exact_search(index, queries, k).join(
        approx_results, ["query_id", "vec_id"], "left"
    )
    n_true, n_found = joined.agg(F.count("*"), F.count("found")).first()
    return n_found / n_true if n_true else 1.0


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    generate_candidates: CandidateGenerator,
) -> DataFrame:
    distribute_package(index.sparkSession)
    queries = checkpointed(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("asked"))
    )
    n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return schema.empty_table()
        nodes = nodes.sort_by("node")
        query_vectors = _to_matrix(block["asked"])
        results = []
        points = _to_matrix(nodes["embedding"])
        ids_by_node = nodes["vec_ids"].combine_chunks()
        ids = ids_by_node.values.to_numpy()
        offsets = ids_by_node.offsets.to_numpy()
        candidates_by_query = generate_candidates(
            points, _to_matrix(nodes["neighbours"]), query_vectors
        )
        for query_id, query, candidates in zip(
            block["query_id"].to_numpy(), query_vectors, candidates_by_query
        ):
            candidates = candidates[candidates >= 0]
            n_ids = offsets[candidates + 1] - offsets[candidates]
            vec_ids = ids[concat_ranges(offsets[candidates], n_ids)]
            scores = np.repeat(
                np.sqrt(np.square(points[candidates] - query).sum(axis=1)), n_ids
            )
            order = np.lexsort((vec_ids, scores))
            top_k_idx = order[vec_ids[order] != query_id][:k]
            results.append(
                (
                    np.full(len(top_k_idx), query_id),
                    vec_ids[top_k_idx],
                    scores[top_k_idx],
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)], schema=schema
        )

    key = ["dimension", "shard", "block"]
    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    query_blocks = queries.selectExpr(
        "vec_id AS query_id",
        "asked",
        "size(asked) AS dimension",
        f"explode(sequence(0, {last_shard})) AS shard",
        f"pmod(hash(vec_id), {n_blocks}) AS block",
    )
    cogrouped = (
        spread(shards, *key)
        .groupBy(*key)
        .cogroup(spread(query_blocks, *key).groupBy(*key))
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = get_top_n_per_group(
        shard_results, ["query_id"], ["score", "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return (
        vectors.selectExpr(
            "CAST(vec_id AS long) AS vec_id",
            "CAST(embedding AS array<double>) AS embedding",
        )
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .distinct()
        .withColumn("dimension", F.size("embedding"))
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _scale_vectors(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Scale vectors by the shard's median max-norm so that squared distances neither overflow nor underflow."""
    return np.clip(vectors / np.median(np.abs(points).max(axis=1)), -1e100, 1e100)
