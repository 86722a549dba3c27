"""Tests for the built-in corpus queries on full stored tables, checked against plain Python implementations."""

import math
import zlib
from collections import Counter
from urllib.parse import urlsplit

import pytest

from fairsky.llm import queries


@pytest.fixture
def stored(spark, tiny_data):
    return lambda name: queries.read_corpus_table(spark, tiny_data, name).collect()


def test_finds_every_verbatim_benchmark_item(spark, tiny_data, stored):
    docs = stored("documents")
    items = stored("benchmark")
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    leaks = queries.benchmark_leaks(spark, tiny_data).collect()
    assert (
        expected
        and {(leak.doc_id, leak.item_id) for leak in leaks if leak.similarity == 1}
        == expected
    )


def test_shards_are_balanced_with_correct_document_metadata(spark, tiny_data, stored):
    assignments_df = queries.balanced_shards(spark, tiny_data)
    assert [dtype for _, dtype in assignments_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = assignments_df.collect()
    texts = {doc.doc_id: doc.text.encode() for doc in stored("documents")}
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(texts[doc_id]) + 16, zlib.crc32(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_nearest_embeddings_match_brute_force(spark, tiny_data, stored):
    vectors = {row.vec_id: row.embedding for row in stored("embeddings")}
    expected = []
    for query in sorted(vec_id for vec_id in vectors if vec_id % 100 == 0):
        neighbours = sorted(
            (math.dist(vectors[query], vectors[other]), other)
            for other in vectors
            if other != query
        )
        expected += [
            (query, rank, other, pytest.approx(dist))
            for rank, (dist, other) in enumerate(neighbours[:10], start=1)
        ]
    assert (
        sorted(map(tuple, queries.nearest_embeddings(spark, tiny_data).collect()))
        == expected
    )


def test_url_parsing_matches_urlsplit(spark, tiny_data, stored):
    urls = {page.page_id: urlsplit(page.url) for page in stored("pages")}
    verdicts = queries.url_verdicts(spark, tiny_data).collect()
    assert sorted(row[:3] for row in verdicts) == [
        (page_id, urls[page_id].netloc.lower(), urls[page_id].path)
        for page_id in sorted(urls)
    ]
    assert {row.verdict for row in verdicts} == {"allow", "block"}
