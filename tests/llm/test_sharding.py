"""Tests that shards are balanced, slots are contiguous, and label propagation co-locates linked documents."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis.extra.numpy import arrays
from hypothesis.strategies import integers

from fairsky.llm.sharding import compute_move_quotas, shard_documents
from tests.building import table
from tests.llm.corpus import make_corpus_df, sort_rows, with_colliding_columns


def assert_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(assignments)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_colocates_duplicates_and_splits_skewed_group(spark, as_if_large):
    texts = [f"group {group}" for group in range(20) for _ in range(2 + group % 4)]
    texts += ["hot"] * 200 + [f"single {i}" for i in range(333)]
    assignments = shard_documents(make_corpus_df(spark, texts), 8).collect()
    assert_balanced_and_contiguous(assignments, 8)
    shard_counts = defaultdict(Counter)
    for row in assignments:
        shard_counts[texts[row.doc_id]][row.shard] += 1
    assert all(len(shard_counts[f"group {group}"]) == 1 for group in range(20))
    assert sum(count for _, count in shard_counts["hot"].most_common(4)) > 160


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(1)
    edges = [
        (node, rng.randrange(node % 4, 200, 4)) for node in range(200) for _ in range(6)
    ]
    links = [
        {"doc_id": a, "other_id": b, "weight": 1.0}
        for a, b in [*edges, (0, None), (0, 999)]
    ]
    links = table(spark, "doc_id long, other_id long, weight double", links)
    assignments = shard_documents(
        make_corpus_df(spark, map(str, range(200))), 4, links
    ).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.35 * len(edges)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "é"), (1, "é"), (1, "x" * 2_000_000), (None, None), (None, ""), (2, "y")],
    ],
)
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    assignments = shard_documents(
        with_colliding_columns(make_corpus_df(spark, rows)), 40
    ).collect()
    assert_balanced_and_contiguous(assignments, 40)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (i, len(b), zlib.crc32(b)) for i, b in encoded
    )


@given(
    arrays(np.int64, (4, 4), elements=integers(0, 500)),
    arrays(np.int64, 4, elements=integers(0, 50)),
)
def test_move_quotas_respect_shard_capacity(requested_moves, free_capacity):
    quotas = compute_move_quotas(requested_moves, free_capacity)
    assert (np.minimum(requested_moves, requested_moves.T) <= quotas).all() and (
        quotas <= requested_moves
    ).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= free_capacity).all()
