"""Tests for benchmark leak detection, checked against a brute-force sliding window scan."""

import math
import random
from collections import Counter

import pytest

from fairsky.llm.decontamination import (
    MAX_SHINGLE_WEIGHT,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tests.building import table
from tests.llm.corpus import (
    make_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    shingles,
    with_colliding_columns,
)

TEMPLATE = generate_text(9, 500)
BENCHMARK_ITEMS = [
    generate_text(14, 100),
    generate_text(59, 101),
    generate_text(140, 102),
    *(f"{TEMPLATE} {generate_text(n, 100 + n)}" for n in (20, 30)),
]


def compute_max_similarities(texts, items):
    item_freqs = Counter(shingle for item in items for shingle in set(shingles(item)))

    def sum_weights(bag):
        return sum(
            n * max(1, round(MAX_SHINGLE_WEIGHT - math.log2(item_freqs[shingle] or 1)))
            for shingle, n in bag.items()
        )

    similarities = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item in enumerate(Counter(shingles(item)) for item in items):
            windows = (
                Counter(doc_shingles[i : i + item.total()])
                for i in range(len(doc_shingles))
            )
            similarities[doc_id, item_id] = max(
                (sum_weights(bag & item) / sum_weights(bag | item) for bag in windows),
                default=0,
            )
    return similarities


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_leaks_and_similarities_match_brute_force(spark, broadcast_rows):
    items = [*BENCHMARK_ITEMS, "la " * 12, "two words"]
    passages = [
        replace_random_words(item, n_edits, n_edits)
        for item in BENCHMARK_ITEMS
        for n_edits in (0, 1, 2, 6)
    ]
    texts = [
        f"{generate_text(30, seed)} {passage} {generate_text(20, seed + 50)}"
        for seed, passage in enumerate(passages)
    ]
    texts += [
        BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
        f"{generate_text(5, 1)} {BENCHMARK_ITEMS[1].rsplit(' ', 4)[0]}",
        f"{generate_text(1000, 2)} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[0]}",
        f"{TEMPLATE} {generate_text(40, 3)}",
        "la " * 40,
        "Two words!",
        "not just two words but more",
        None,
        "",
        "?!",
    ]
    expected = {
        pair: value
        for pair, value in compute_max_similarities(texts, items).items()
        if value >= 0.8
    }
    config = LeakSearchConfig(broadcast_rows=broadcast_rows)
    leaks = find_leaks(
        make_corpus_df(spark, texts), make_corpus_df(spark, items, "item_id"), config
    ).collect()
    assert {
        (leak.doc_id, leak.item_id): leak.similarity for leak in leaks
    } == pytest.approx(expected)
    assert len(leaks) == len(expected) and min(expected.values()) < 0.9
    assert {(leak.start_word, leak.hamming) for leak in leaks if leak.doc_id == 22} == {
        (1000, 0),
        (1140, 0),
    }


@pytest.mark.parametrize("radius", [0, 3, 15])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(63) for _ in range(4)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), n % (radius + 3)))
        for n in range(600)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    windows_df = table(
        spark,
        "length int, fingerprint long",
        [{"length": 1, "fingerprint": fp} for fp in fingerprints],
    )
    items_df = table(
        spark,
        "length int, item_fingerprint long",
        [{"length": 1, "item_fingerprint": c} for c in centres],
    )
    actual = (
        join_within_hamming_radius(windows_df, items_df, radius)
        .select("fingerprint", "item_fingerprint")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (fp, c)
        for fp in fingerprints
        for c in centres
        if (fp ^ c).bit_count() <= radius
    )


def test_drops_only_contaminated_rows_regardless_of_ids_and_columns(spark):
    clean = [
        (1, generate_text(50, 1)),
        (1, generate_text(50, 1)),
        (2, None),
        (None, ""),
        (3, generate_text(50, 2)),
    ]
    contaminated = [
        (3, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (4, BENCHMARK_ITEMS[0]),
        (4, BENCHMARK_ITEMS[0]),
        (5, f"{generate_text(200_000, 3)} {BENCHMARK_ITEMS[1]}"),
    ]
    docs_df = with_colliding_columns(make_corpus_df(spark, clean + contaminated))
    items_df = make_corpus_df(
        spark,
        [
            (None, BENCHMARK_ITEMS[0]),
            (7, BENCHMARK_ITEMS[1]),
            (7, BENCHMARK_ITEMS[1]),
            (8, None),
            (9, ""),
        ],
        "item_id",
    )
    result_df = drop_contaminated(docs_df, with_colliding_columns(items_df))
    assert result_df.columns == docs_df.columns
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(clean)


@pytest.mark.parametrize(
    ("texts", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert find_leaks(
        make_corpus_df(spark, texts), make_corpus_df(spark, items, "item_id")
    ).isEmpty()
