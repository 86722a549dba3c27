"""Vamana graph for one index shard, built by greedy search and robust pruning (Subramanya et al., 2019).

Search and pruning are vectorised over batches of nodes. A graph is stored as a matrix with one adjacency list per
row, padded with -1.
"""

from __future__ import annotations

import numpy as np

_BATCH = 256
_ENTRY_POINTS = 16


def build_graph(
    points: np.ndarray, degree: int, beam: int, alpha: float, seed: int
) -> np.ndarray:
    """Refine a random graph in two passes, relaxing the pruning rule by `alpha` in the second.

    An extra last column links the nodes in a ring, so that every node stays reachable after pruning.
    """
    n, rng = len(points), np.random.default_rng(seed)
    graph = rng.integers(n, size=(n, degree))
    for relaxation in (1.0, alpha):
        for nodes in np.array_split(rng.permutation(n), min(n, 4)):
            candidates = beam_search(
                points, graph, points[nodes], beam, keep_trail=True
            )
            graph[nodes] = robust_prune(
                points, nodes, np.hstack([candidates, graph[nodes]]), degree, relaxation
            )
            targets, sources = _reverse_edge_candidates(nodes, graph[nodes], 2 * degree)
            graph[targets] = robust_prune(
                points,
                targets,
                np.hstack([sources, graph[targets]]),
                degree,
                relaxation,
            )
    return np.column_stack([graph, np.roll(np.arange(n), -1)])


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    keep_trail: bool = False,
) -> np.ndarray:
    """Return the `beam` nearest nodes found for each query, padded with -1.

    Each step expands the nearest unexpanded node in the beam. With `keep_trail`, the first nodes expanded are
    appended to the result: they lie on the search path from the entry points, so they provide long-range edges.
    """
    entry_points = np.arange(0, len(points), -(-len(points) // _ENTRY_POINTS))
    results = []
    for start in range(0, len(queries), _BATCH):
        batch = queries[start : start + _BATCH]
        rows = np.arange(len(batch))[:, None]
        # The padding value -1 indexes the extra sentinel column.
        visited = np.zeros((len(batch), len(points) + 1), bool)
        visited[:, -1] = True
        nodes = np.full((len(batch), beam), -1)
        distances = np.full((len(batch), beam), np.inf)
        unexpanded = np.zeros(nodes.shape, bool)
        search_path = np.full((len(batch), 8 * keep_trail), -1)
        candidates = np.tile(entry_points, (len(batch), 1))
        step = 0
        while True:
            candidates = _deduplicate_candidates(candidates)
            is_new = ~visited[rows, candidates]
            visited[rows, candidates] = True
            diffs = points[candidates[is_new]] - np.repeat(
                batch, is_new.sum(axis=1), axis=0
            )
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)
            distances = np.hstack([distances, candidate_distances])
            best = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            nodes = np.hstack([nodes, candidates])[rows, best]
            unexpanded = np.hstack([unexpanded, is_new])[rows, best]
            distances = distances[rows, best]
            if not unexpanded.any():
                break
            nearest = unexpanded.argmax(axis=1)[:, None]
            expanded = nodes[rows, nearest]
            unexpanded[rows, nearest] = False
            search_path[:, step : step + 1] = expanded
            candidates, step = graph[expanded[:, 0]], step + 1
        results.append(np.hstack([nodes, search_path]))
    return np.vstack(results)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its row of `candidates`, nearest first.

    A candidate is pruned if a selected neighbour is `alpha` times closer to it than the node is. Candidates that pass
    the strict rule (alpha = 1) are selected first, so edges within a dense cluster cannot displace those leaving it.
    """
    selected = np.full((len(nodes), degree), -1)
    for start in range(0, len(nodes), _BATCH):
        sources = nodes[start : start + _BATCH, None]
        targets = _deduplicate_candidates(candidates[start : start + _BATCH])
        targets = np.sort(targets, axis=1)[
            :, -(targets >= 0).sum(axis=1).max(initial=1) :
        ]
        diffs = points[targets] - points[sources]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        sq_norms = np.einsum("ijk,ijk->ij", diffs, diffs)
        distances = np.where((targets >= 0) & (targets != sources), sq_norms, np.inf)
        dist_to_selected = np.full(targets.shape, np.inf)
        n_selected = np.zeros(len(sources), int)
        for relaxation in sorted({1.0, alpha}):
            while True:
                eligible_distances = np.where(
                    relaxation**2 * dist_to_selected > distances, distances, np.inf
                )
                rows = np.flatnonzero(
                    (eligible_distances.min(axis=1) < np.inf) & (n_selected < degree)
                )
                if not len(rows):
                    break
                nearest = eligible_distances[rows].argmin(axis=1)
                selected[start + rows, n_selected[rows]] = targets[rows, nearest]
                n_selected[rows] += 1
                distances[rows, nearest] = np.inf
                dist_to_nearest = (
                    sq_norms[rows]
                    + sq_norms[rows, nearest, None]
                    - 2 * dot_products[rows, nearest]
                )
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], dist_to_nearest
                )
    return selected


def _deduplicate_candidates(candidates: np.ndarray) -> np.ndarray:
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    return candidates


def _reverse_edge_candidates(
    nodes: np.ndarray, neighbours: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets and, for each, up to `limit` source nodes as reverse-edge candidates."""
    sources = np.repeat(nodes, (neighbours >= 0).sum(axis=1))
    targets = neighbours[neighbours >= 0]
    order = np.argsort(targets, kind="stable")
    unique_targets, group_starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    column = np.arange(len(order)) - group_starts[row]
    candidates = np.full((len(unique_targets), limit), -1)
    candidates[row[column < limit], column[column < limit]] = sources[order][
        column < limit
    ]
    return unique_targets, candidates
