"""Exact round-trip tests for token files, using the tokenizers library as the reference."""

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairsky.llm import queries
from fairsky.llm.byte_bpe import CachingEncoder
from fairsky.llm.plane_format import PlaneReader, PlaneWriter
from fairsky.llm.token_files import TokenFileLayout, read_token_files, write_token_files
from tests.llm.corpus import make_corpus_df, generate_text, with_colliding_columns

EDGE_CASE_STRINGS = [
    *"aZ1 .'\n\t\r\x00\x1c\x7f\x85\xa0é\u2003\u3000—日😀",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    encoder = CachingEncoder(Path(queries.get_tokenizer_path(name)).read_text("utf-8"))
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join)
            | st.text(),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize(
    "layout",
    [TokenFileLayout(), TokenFileLayout(plane_bits=1, chunk_ids=1001, file_ids=50)],
    ids=["bytes", "bits"],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, many_partitions, tmp_path, layout
):
    rows = [
        (-5, generate_text(700_000, 0)),
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
    ]
    rows += [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(3, 60)),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "token files")
    encode = load_reference_encoder(queries.BYTE_BPE_FILE)
    docs_df = with_colliding_columns(make_corpus_df(spark, reversed(rows)))
    manifest_df = write_token_files(
        docs_df,
        queries.get_tokenizer_path(queries.BYTE_BPE_FILE),
        output_dir,
        70_000,
        layout,
    )
    stored = read_token_files(spark, output_dir).orderBy("start").toArrow().to_pydict()
    assert stored["doc_id"] == [doc_id for doc_id, _ in rows]
    assert stored["ids"] == [[*encode(text), 70_000] for _, text in rows]
    assert stored["start"] == list(accumulate(stored["n_tokens"][:-1], initial=0))
    assert (
        manifest_df.count() > 1
        and manifest_df.selectExpr("8 * sum(n_bytes) / sum(n_ids)").first()[0] < 17
    )


def test_empty_table_writes_no_files(spark, tmp_path):
    tokenizer_path = queries.get_tokenizer_path(queries.BYTE_BPE_FILE)
    assert write_token_files(
        make_corpus_df(spark, []), tokenizer_path, str(tmp_path), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_corrupt_chunk_is_detected_and_other_chunks_stay_readable():
    stream = pa.BufferOutputStream()
    token_ids = np.arange(0, 60_000, 60, dtype=np.uint32)
    writer = PlaneWriter(stream, id_bits=16, plane_bits=8, chunk_ids=100, level=1)
    writer.add(pa.array([7]), token_ids, np.array([1000]))
    writer.finish()
    # Simulate corruption by flipping one bit in the first chunk.
    corrupted = bytearray(stream.getvalue())
    corrupted[40] ^= 1
    reader = PlaneReader(pa.BufferReader(corrupted))
    assert reader.read(150, 1000).tolist() == token_ids[150:].tolist()
    with pytest.raises(ValueError, match="chunk 0"):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(corrupted[:-1]))


def test_full_table_digests_match_reference_tokenizer(spark, tiny_data):
    encode = load_reference_encoder(queries.BYTE_BPE_FILE)
    offset = 0
    expected = []
    for doc in (
        queries.read_corpus_table(spark, tiny_data, "documents")
        .orderBy("doc_id")
        .collect()
    ):
        token_ids = np.array([*encode(doc.text), 2], "<u4")
        expected.append((doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_file_digests(spark, tiny_data).collect()))
        == expected
    )
