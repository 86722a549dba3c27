"""SentencePiece encoding by sampling distinct segmentations without replacement, and decoding.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top k samples k of them without
replacement (Kool et al., 2019). An A* search finds those k without enumerating the rest (Maddison et al., 2014): each
priority queue entry is a set of paths with a common prefix, scored by the highest perturbed value in that set.

All randomness derives from the seed and the row's key, so results are deterministic across partitionings and retries.
Rows are encoded map-side, without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsky.llm.frames import text_or_empty
from fairsky.llm.piece_lattice import (
    FRAGMENT_END,
    Lattice,
    PieceVocabulary,
    vocabulary_for,
)
from fairsky.llm.tasks import map_batches, distribute_package, split_batches
from fairsky.llm.words import mix64, sizes_to_offsets
from fairsky.operators.partitioning import repartition_small_scan

_BATCH_BYTES = 1 << 20


class Sample(NamedTuple):
    """Distinct paths through one text's lattice, with their log-probabilities and log inclusion probabilities."""

    paths: list[np.ndarray]
    log_probs: np.ndarray
    log_inclusions: np.ndarray


class _Branch(NamedTuple):
    """The paths that share the first `depth` edges of path `parent` and whose next edge is not in `barred`."""

    cost: float
    parent: int
    depth: int
    barred: tuple[int, ...]


def sample_segmentations(
    docs: DataFrame, model_file: str, k: int = 3, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample `k` distinct segmentations of each row's full text, or all of them if there are fewer than `k`.

    Segmentations are sampled in proportion to their probability to the power `alpha`. Returns one row per input row
    with columns doc_id, segmentations (arrays of ids; the first is an ordinary sample), n_tokens (of the first),
    log_probs, log_inclusions and round_trip. Weighting each segmentation by exp(log_prob - log_inclusion) gives
    unbiased estimates of expectations. `round_trip` is true if every segmentation decodes to the original text; it
    is false only where the model's own normalisation is lossy.

    Null and empty texts produce a single empty segmentation. Sampling is keyed on doc_id, so duplicate rows get
    identical results and all null ids share one key. Other columns are ignored.
    """
    if k < 1 or alpha < 0:
        raise ValueError("k must be positive and alpha must not be negative")
    model_bc = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches, _BATCH_BYTES):
            keys = batch["key"].to_numpy().view(np.uint64)
            columns = _encode(
                vocabulary_for(model_bc.value),
                batch["text"].to_pylist(),
                keys,
                k,
                alpha,
            )
            yield {"doc_id": batch["doc_id"], **columns}

    texts = docs.select(
        "doc_id",
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
        text_or_empty().alias("text"),
    )
    output_schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, segmentations array<array<int>>, n_tokens long, "
        "log_probs array<double>, log_inclusions array<double>, round_trip boolean"
    )
    return map_batches(repartition_small_scan(texts), encode, output_schema)


def decode_ids(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """Decode a column of id arrays to text. Null arrays stay null; null and unknown ids decode as the unknown piece."""
    distribute_package(spark)
    model_bc = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def decode(id_arrays: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary_for(model_bc.value).decode(
            id_arrays.flatten().fill_null(-1).to_numpy(), offsets
        )
        return pa.array(
            texts, pa.string(), mask=id_arrays.is_null().to_numpy(zero_copy_only=False)
        )

    return decode(ids)


def sample_paths(lattice: Lattice, keys: np.ndarray, k: int) -> Iterator[Sample]:
    """Yield the Gumbel top-k paths for each text in the lattice, seeded by one unsigned 64-bit key per text."""
    draws = [lattice.draw(mix64(keys + np.uint64(draw_idx))) for draw_idx in range(k)]
    path_offsets = [
        positions.searchsorted(lattice.text_offsets).tolist() for _, positions in draws
    ]
    for text_idx, key in enumerate(keys.tolist()):
        spans = (
            slice(offsets[text_idx], offsets[text_idx + 1]) for offsets in path_offsets
        )
        text_draws = (
            (edges[span], positions[span])
            for (edges, positions), span in zip(draws, spans)
        )
        yield _gumbel_top_k_search(lattice, text_draws, k, np.random.default_rng(key))


def _encode(
    vocabulary: PieceVocabulary,
    texts: list[str],
    keys: np.ndarray,
    k: int,
    alpha: float,
) -> dict:
    lattice = Lattice(vocabulary, texts, alpha)
    paths, log_probs, log_inclusions = zip(*sample_paths(lattice, keys, k))
    flat_paths = [path for text_paths in paths for path in text_paths]
    piece_ids = lattice.pieces[np.concatenate(flat_paths)]
    sizes = np.array([len(path) for path in flat_paths])
    row_offsets = sizes_to_offsets([len(text_paths) for text_paths in paths])
    path_offsets = sizes_to_offsets(sizes)
    decoded = vocabulary.decode(piece_ids, path_offsets)
    return {
        "segmentations": pa.ListArray.from_arrays(
            row_offsets, pa.ListArray.from_arrays(path_offsets, piece_ids)
        ),
        "n_tokens": sizes[row_offsets[:-1]],
        "log_probs": list(log_probs),
        "log_inclusions": list(log_inclusions),
        "round_trip": [
            set(decoded[start:stop]) == {text}
            for text, start, stop in zip(texts, row_offsets, row_offsets[1:])
        ],
    }


def _gumbel_top_k_search(
    lattice: Lattice,
    draws: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
    rng: np.random.Generator,
) -> Sample:
    """Run the A* search: repeatedly pop the best branch, find its best path and push the branches that diverge from it.

    Because the heuristic is exact, a branch's best path is an ordinary sample from that branch and inherits its
    perturbed score. After the fragment where it diverges, the path can therefore reuse one of the independent
    `draws`. Costs are negated scores.
    """
    queue = [_Branch(-rng.gumbel(), 0, 0, ())]
    paths = []
    log_probs = []
    for edges, positions in draws:
        if not queue:
            break
        cost, parent, depth, excluded = heapq.heappop(queue)
        if excluded:
            prefix = _sample_branch_path(lattice, paths[parent], depth, excluded, rng)
            edges = np.concatenate(
                [
                    prefix,
                    edges[
                        positions.searchsorted(
                            positions[0] + lattice.sizes[prefix].sum()
                        ) :
                    ],
                ]
            )
        prefix_log_probs = np.zeros(len(edges) + 1)
        lattice.log_odds[edges].cumsum(out=prefix_log_probs[1:])
        log_masses = prefix_log_probs[depth:-1] + lattice.log_others[edges[depth:]]
        if excluded:
            other_edges = _allowed_edges(
                lattice, lattice.sources[edges[depth]], (*excluded, edges[depth])
            )
            log_masses[0] = prefix_log_probs[depth] + np.logaddexp.reduce(
                lattice.log_odds[other_edges]
            )
        costs = np.log(rng.standard_exponential(len(log_masses))) - log_masses
        # Only the best k - len(paths) branches can still be popped or set the inclusion threshold.
        for _ in range(min(k - len(paths), len(costs))):
            step = int(costs.argmin())
            if costs[step] < np.inf:
                new_excluded = (
                    *(excluded if step == 0 else ()),
                    int(edges[depth + step]),
                )
                heapq.heappush(
                    queue,
                    _Branch(
                        np.logaddexp(cost, costs[step]),
                        len(paths),
                        depth + step,
                        new_excluded,
                    ),
                )
                costs[step] = np.inf
        paths.append(edges)
        log_probs.append(prefix_log_probs[-1])

    log_probs = np.array(log_probs)
    margins = log_probs + (queue[0].cost if queue else np.inf)
    log_inclusions = np.log(-np.expm1(-np.exp(margins.clip(-40, 40))))
    return Sample(paths, log_probs, np.minimum(log_inclusions, margins))


def _sample_branch_path(
    lattice: Lattice,
    path: np.ndarray,
    depth: int,
    excluded: tuple[int, ...],
    rng: np.random.Generator,
) -> np.ndarray:
    """Keep the first `depth` edges of `path` and sample the rest of the fragment, avoiding `excluded` edges."""
    node, suffix = lattice.sources[path[depth]], []
    while node != FRAGMENT_END:
        edges = _allowed_edges(lattice, node, excluded)
        suffix.append(
            edges[(lattice.log_odds[edges] + rng.gumbel(size=len(edges))).argmax()]
        )
        node = lattice.targets[suffix[-1]]
    return np.concatenate([path[:depth], suffix])


def _allowed_edges(lattice: Lattice, node: int, excluded: tuple[int, ...]) -> list[int]:
    return [
        edge
        for edge in range(*lattice.first_edges[node : node + 2].tolist())
        if edge not in excluded
    ]
