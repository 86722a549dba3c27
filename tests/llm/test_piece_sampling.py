"""Tests for segmentation sampling, checked against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fairsky.llm import queries
from fairsky.llm.piece_lattice import Lattice, vocabulary_for
from fairsky.llm.piece_sampling import decode_ids, sample_paths, sample_segmentations
from fairsky.llm.words import mix64
from tests.building import table
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return vocabulary_for(Path(model_file).read_bytes())


def compute_segmentation_probs(processor, vocabulary, text, alpha):
    def enumerate_paths(suffix):
        splits = [
            (processor.piece_to_id(suffix[:size]), suffix[size:])
            for size in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, rest in splits
                if piece_id
                for tail in enumerate_paths(rest)
            ]
            if suffix
            else [()]
        )

    paths = enumerate_paths(processor.normalize(text))
    weights = [
        math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in paths
    ]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def samples(vocabulary, text, n_keys, k, alpha):
    lattice = Lattice(vocabulary, [text] * n_keys, alpha)
    for sample in sample_paths(lattice, mix64(np.arange(n_keys, dtype=np.uint64)), k):
        yield [tuple(lattice.pieces[path].tolist()) for path in sample.paths], sample


def test_large_k_returns_every_segmentation_once_with_its_probability(
    library, vocabulary
):
    expected = compute_segmentation_probs(library, vocabulary, "there  is", 0.5)
    ((paths, sample),) = samples(vocabulary, "there  is", 1, len(expected) + 5, 0.5)
    assert len(paths) == len(expected) > 100
    assert dict(zip(paths, np.exp(sample.log_probs))) == pytest.approx(expected)
    assert not sample.log_inclusions.any()


def test_samples_without_replacement_and_gives_unbiased_estimates(library, vocabulary):
    probs = compute_segmentation_probs(library, vocabulary, "on a", 0.1)
    n_keys = 12_000
    first_draw_freqs = Counter()
    second_draw_freqs = Counter()
    estimates = Counter()
    for paths, sample in samples(vocabulary, "on a", n_keys, 4, 0.1):
        first_draw_freqs[paths[0]] += 1 / n_keys
        second_draw_freqs[paths[1]] += 1 / n_keys
        estimates.update(
            dict(zip(paths, np.exp(sample.log_probs - sample.log_inclusions) / n_keys))
        )
    second_draw_probs = {
        b: sum(probs[a] * probs[b] / (1 - probs[a]) for a in probs if a != b)
        for b in probs
    }
    assert dict(first_draw_freqs) == pytest.approx(probs, abs=0.015)
    assert dict(second_draw_freqs) == pytest.approx(second_draw_probs, abs=0.015)
    assert dict(estimates) == pytest.approx(probs, abs=0.015)


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, model_file, library
):
    rows = [
        (0, None),
        (1, ""),
        (2, " two  spaces\n\tand\x00 "),
        (3, "日本語 😀 ﷽ <s> word"),
        (4, generate_text(100_000, 0)),
    ]
    rows += [
        (5, "ab" * 3000),
        (6, generate_text(50, 1)),
        (6, generate_text(50, 1)),
        (7, generate_text(50, 1)),
        (None, "no id"),
        (8, "7"),
    ]
    docs_df = with_colliding_columns(make_corpus_df(spark, rows))
    texts = dict(rows)
    encoded = sample_segmentations(docs_df, model_file).collect()
    assert len(encoded) == len(rows) and all(row.round_trip for row in encoded)
    for row in encoded:
        assert (
            len(set(map(tuple, row.segmentations)))
            == len(row.log_probs)
            == (1 if row.doc_id in (0, 1, 8) else 3)
        )
        assert all(
            library.decode(ids) == (texts[row.doc_id] or "")
            for ids in row.segmentations
        )
        assert all(-math.inf < score <= 0 for score in row.log_inclusions)
    first_samples = {row.doc_id: row.segmentations[0] for row in encoded}
    assert first_samples[6] != first_samples[7]
    assert sort_rows(
        sample_segmentations(docs_df.repartition(11), model_file).collect()
    ) == sort_rows(encoded)
    assert (
        sample_segmentations(docs_df.filter("doc_id = 7"), model_file, seed=1)
        .first()
        .segmentations[0]
        != first_samples[7]
    )


def test_flags_literal_whitespace_marker_and_handles_empty_input(spark, model_file):
    assert (
        not sample_segmentations(make_corpus_df(spark, ["a▁b"]), model_file)
        .first()
        .round_trip
    )
    assert sample_segmentations(make_corpus_df(spark, []), model_file).isEmpty()


def test_decoding_matches_sentencepiece(spark, model_file, library):
    id_arrays = [
        library.encode(" Grüße  😀\n"),
        [1, *library.encode("hi"), 2],
        [],
        None,
        [99_999, None],
    ]
    df = table(spark, "ids array<int>", [{"ids": ids} for ids in id_arrays])
    texts = [
        row[0]
        for row in df.select(decode_ids(spark, F.col("ids"), model_file)).collect()
    ]
    assert texts == [" Grüße  😀\n", "hi", "", None, "⁇  ⁇ "]
