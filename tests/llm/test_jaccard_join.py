"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from fairsky.llm.chosen_path import min_matching_tokens, required_repetitions
from fairsky.llm.components import find_connected_components
from fairsky.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from fairsky.llm.words import shingle_hashes
from tests.building import table
from tests.llm.corpus import (
    make_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    shingles,
    with_colliding_columns,
)

SMALL_TASK_JOIN = JaccardJoinConfig(bucket_sets=8, block_bytes=5000)


def make_near_duplicate_corpus():
    """Generate a large near-duplicate cluster, a chain of edits, texts sharing only a passage, and edge cases."""
    base = generate_text(200, 1)
    passage = generate_text(80, 2)
    chain = [generate_text(150, 3)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 2, seed))
    texts = [replace_random_words(base, seed % 6, seed) for seed in range(70)] + chain
    texts += [f"{passage} {generate_text(60, 100 + seed)}" for seed in range(60)]
    texts += [
        base.upper(),
        "One, two.",
        "one two",
        "two one",
        None,
        "",
        "",
        "?!",
        "?!",
        "...",
    ]
    random.Random(0).shuffle(texts)
    return texts


def find_edges_brute_force(texts):
    sets = [set(shingles(text)) for text in texts]
    edges = {}
    for a, b in combinations(range(len(texts)), 2):
        is_identical = (texts[a] or "") == (texts[b] or "")
        similarity = (
            1.0
            if is_identical
            else len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)
        )
        if similarity >= 0.8:
            edges[a, b] = similarity
    return edges


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


@pytest.mark.parametrize(
    "join", [JaccardJoinConfig(), SMALL_TASK_JOIN], ids=["whole", "tiled"]
)
def test_clusters_and_edge_counts_match_brute_force(spark, as_if_large, join):
    texts = make_near_duplicate_corpus()
    edges = find_edges_brute_force(texts)
    actual = (
        cluster_near_duplicates(make_corpus_df(spark, texts), join)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_links for row in actual] == [
        sum(doc_id in edge for edge in edges) for doc_id in range(len(texts))
    ]
    assert [row.class_id for row in actual] == find_component_roots(len(texts), edges)


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    bases = [generate_text(104, seed) for seed in range(300)]
    truncated = [base.rsplit(" ", 20 + i % 2)[0] for i, base in enumerate(bases)]
    pairs = find_similar_pairs(make_corpus_df(spark, bases + truncated)).collect()
    assert set(map(tuple, pairs)) <= {(i, i + 300, 0.8) for i in range(0, 300, 2)}
    assert len(pairs) == 150


def test_keeps_one_row_per_cluster_regardless_of_ids_and_columns(spark):
    long_text = generate_text(150_000, 1)
    short_text = generate_text(100, 2)
    unique_text = generate_text(100, 3)
    expected = [
        (1, long_text),
        (3, short_text),
        (3, unique_text),
        (None, generate_text(100, 4)),
        (6, None),
    ]
    duplicates = [
        (2, replace_random_words(long_text, 50, 0)),
        (3, short_text),
        (None, short_text),
        (4, replace_random_words(short_text, 1, 0)),
        (7, ""),
    ]
    docs_df = with_colliding_columns(make_corpus_df(spark, duplicates + expected))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_empty_or_single_row_input_has_no_edges(spark, texts):
    assert list(
        map(tuple, cluster_near_duplicates(make_corpus_df(spark, texts)).collect())
    ) == [(0, 0, 0, 0)] * len(texts)


def test_connected_components_of_long_chains_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(120), 120)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], other) for other in nodes[61:100]),
        (nodes[101], nodes[102]),
    ]
    roots = find_connected_components(
        table(spark, "a long, b long", [{"a": a, "b": b} for a, b in edges])
    ).collect()
    assert sort_rows(roots) == sort_rows(
        p for p in enumerate(find_component_roots(120, edges)) if p[0] != p[1]
    )


def test_shingle_hashes_are_equal_iff_shingles_are_equal():
    texts = [
        "a b c d e f",
        "",
        "B, c; D e F a",
        None,
        "a b",
        "ab",
        "ÄÖ 日本 a b c d e",
        "!",
        "b a",
    ]
    hashes, offsets = shingle_hashes(texts, 5)
    all_shingles = [shingle for text in texts for shingle in shingles(text)]
    assert list(offsets[1:] - offsets[:-1]) == [len(shingles(text)) for text in texts]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
        < len(all_shingles)
    )


def test_deeper_splits_and_higher_recall_require_more_repetitions():
    assert (
        required_repetitions(1.0, 9, 0.01)
        == 1
        < required_repetitions(0.8, 3, 0.01)
        < required_repetitions(0.8, 9, 0.01)
    )
    assert required_repetitions(0.8, 9, 0.01) < required_repetitions(0.8, 9, 0.0001)
    assert (
        min_matching_tokens(0.8, 0.0001)
        < min_matching_tokens(0.8, 0.01)
        < min_matching_tokens(1.0, 0.01)
        == 128
    )
