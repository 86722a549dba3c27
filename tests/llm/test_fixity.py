"""Tests for WARC round trips and replica audits. All pages and data corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import shutil
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsky.llm.fixity import (
    audit_replicas,
    audit_trees,
    find_differing_leaves,
    build_merkle_trees,
    write_merkle_tree,
)
from fairsky.llm.warc import read_warc, scan_records, write_warc
from tests.building import table
from tests.llm.corpus import sort_rows, generate_text, with_colliding_columns

CAPTURED_AT = datetime(2025, 1, 2, tzinfo=timezone.utc)


def write_pages(spark, output_dir, rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    pages_df = table(spark, "page_id long, url string, html string", records)
    return write_warc(
        with_colliding_columns(pages_df).repartition(3), str(output_dir), CAPTURED_AT
    )


def record(content):
    """Build a gzipped WARC record at compression level 0, so equal-length contents give equal-length records."""
    return gzip.compress(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(content), content),
        0,
        mtime=0,
    )


def plain_record(content):
    digest = base64.b32encode(hashlib.sha1(content).digest())
    header = b"WARC/1.0\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d" % (
        digest,
        len(content),
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, content)


def run_audit(spark, base_dir, **replicas):
    for name, files in replicas.items():
        (base_dir / name).mkdir()
        for file, records in files.items():
            (base_dir / name / f"{file}.warc.gz").write_bytes(b"".join(records))
    findings = audit_replicas(
        spark, {name: str(base_dir / name) for name in replicas}
    ).collect()
    return {
        (row.file[0], row.offset // len(A), row.replica, row.status, row.repair_from)
        for row in findings
    }


A, B, C, X = map(record, (b"a", b"b", b"c", b"x"))
CORRUPTED_RECORD = B[:30] + b"?" + B[31:]


def test_warc_round_trips_edge_case_pages(spark, tmp_path):
    rows = [
        (1, "http://example.org/é", "<p>ü\r\n\r\n"),
        (2, None, None),
        (None, "", ""),
        (3, "x", generate_text(300_000, 0)),
    ]
    index = write_pages(
        spark, tmp_path / "with space", [*rows, rows[0], (4, "a b\r\nc: d", "")]
    ).collect()
    records = read_warc(spark, str(tmp_path / "with space")).collect()
    expected = [
        (url, (html or "").encode())
        for _, url, html in [*rows, rows[0], (4, "a%20b%0D%0Ac:%20d", "")]
    ]
    assert sort_rows((row.url, bytes(row.content)) for row in records) == sort_rows(
        expected
    )
    assert sort_rows(row[:3] for row in records) == sort_rows(row[:3] for row in index)
    assert gzip.decompress(
        (tmp_path / "with space" / index[0].file).read_bytes()
    ).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_pages(spark, tmp_path / "with space", rows)


@settings(database=None, deadline=None)
@given(
    st.integers(0, 3 * len(A)),
    st.integers(0, 80),
    st.binary(max_size=20) | st.just(b"\x1f\x8b\x08" * 4000),
)
def test_scan_covers_every_byte_and_recovers_after_corruption(
    start, n_deleted, inserted
):
    original = A + B + C
    corrupted = original[:start] + inserted + original[start + n_deleted :] + X
    records = list(scan_records(io.BytesIO(corrupted)))
    assert [r.offset for r in records] == [
        0,
        *(r.offset + r.length for r in records[:-1]),
    ]
    assert records[-1].content == b"x" and sum(r.length for r in records) == len(
        corrupted
    )


@settings(database=None, deadline=None)
@given(
    st.integers(0, 300),
    st.integers(0, 80),
    st.binary(max_size=20) | st.just(b"WARC/" * 2000),
)
def test_uncompressed_scan_covers_every_byte(start, n_deleted, inserted):
    original = b"".join(map(plain_record, (b"a", b"b", b"c")))
    corrupted = (
        original[:start] + inserted + original[start + n_deleted :] + plain_record(b"x")
    )
    records = list(scan_records(io.BytesIO(corrupted), compressed=False))
    assert [r.offset for r in records] == [
        0,
        *(r.offset + r.length for r in records[:-1]),
    ]
    assert records[-1].content == b"x" and sum(r.length for r in records) == len(
        corrupted
    )


def test_reads_mixed_compressed_and_uncompressed_archives(spark, tmp_path):
    nested = plain_record(b"inner")
    bad_digest = plain_record(b"right").replace(b"right", b"wrong")
    bad_length = plain_record(b"y").replace(b"Length: 1", b"Length: 99999999999")
    parts = [
        plain_record(nested),
        bad_digest,
        plain_record(b""),
        bad_length,
        plain_record(b"z"),
        plain_record(b"cut")[:-5],
    ]
    (tmp_path / "p.warc").write_bytes(b"".join(parts))
    (tmp_path / "q.warc.gz").write_bytes(A)
    records = read_warc(spark, str(tmp_path)).orderBy("file", "offset").collect()
    assert [row.content for row in records] == [
        nested,
        None,
        b"",
        None,
        b"z",
        None,
        b"a",
    ]
    assert [row.length for row in records] == list(map(len, [*parts, A]))


def test_stored_merkle_tree_detects_archive_changes(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    tree_paths = {name: str(tmp_path / name) for name in ("then", "now")}
    archive_dir.mkdir()
    (archive_dir / "p.warc.gz").write_bytes(A + B + C)
    (archive_dir / "q.warc.gz").write_bytes(A)
    root_hash = write_merkle_tree(spark, str(archive_dir), tree_paths["then"])
    assert audit_trees(spark, dict.fromkeys("ab", tree_paths["then"])).isEmpty()

    (archive_dir / "p.warc.gz").write_bytes(A + CORRUPTED_RECORD)
    assert write_merkle_tree(spark, str(archive_dir), tree_paths["now"]) != root_hash
    assert set(
        map(
            tuple,
            audit_trees(spark, tree_paths)
            .select("file", "offset", "replica", "status")
            .collect(),
        )
    ) == {
        ("p.warc.gz", len(A), "now", "damaged"),
        ("p.warc.gz", 2 * len(A), "now", "missing"),
    }


def test_audit_locates_record_with_single_bit_flip(spark, tmp_path):
    rows = [
        (page_id, f"http://example.org/{page_id}", generate_text(300, page_id))
        for page_id in range(600)
    ]
    target = (
        write_pages(spark, tmp_path / "first", rows).filter("offset > 70000").first()
    )
    shutil.copytree(tmp_path / "first", tmp_path / "second")
    replicas = {name: str(tmp_path / name) for name in ("first", "second")}
    assert audit_replicas(spark, replicas).isEmpty()

    file_bytes = bytearray((tmp_path / "first" / target.file).read_bytes())
    file_bytes[target.offset + 100] ^= 1
    (tmp_path / "first" / target.file).write_bytes(file_bytes)
    (finding,) = audit_replicas(spark, replicas).drop("record_id").collect()
    assert tuple(finding) == (
        *target[:3],
        "first",
        "damaged",
        f"http://example.org/{target.page_id}",
        "second",
    )
    assert find_differing_leaves(build_merkle_trees(spark, replicas), 2).count() == 2


def test_majority_vote_identifies_faulty_replica(spark, tmp_path, as_if_large):
    baseline = {"p": [A, B, C], "q": [A, B], "r": [A], "s": [A, B], "t": [A, A, B]}
    replica_one = baseline | {"p": [A, X, C], "q": [A]}
    replica_two = baseline | {"p": [A, B, C, X], "s": [B, A], "t": [A, X, B]}
    replica_three = {
        "p": [A, B, C],
        "q": [CORRUPTED_RECORD, B],
        "s": [A, B],
        "t": [A, A, B],
    }
    assert run_audit(
        spark, tmp_path, one=replica_one, two=replica_two, three=replica_three
    ) == {
        ("p", 1, "one", "altered", "two"),
        ("p", 3, "two", "unexpected", None),
        ("q", 0, "three", "damaged", "one"),
        ("q", 1, "one", "missing", "two"),
        ("r", 0, "three", "missing", "one"),
        ("s", 0, "two", "moved", "one"),
        ("s", 1, "two", "moved", "one"),
        ("t", 1, "two", "altered", "one"),
    }


def test_empty_archive_only_matches_other_empty_archives(spark, tmp_path):
    assert write_pages(spark, tmp_path / "none", []).isEmpty()
    assert audit_replicas(spark, dict.fromkeys("ab", str(tmp_path / "none"))).isEmpty()
    assert run_audit(spark, tmp_path, one={}, two={"p": [A]}) == {
        ("p", 0, "one", "missing", "two")
    }
    assert (
        write_merkle_tree(spark, str(tmp_path / "none"), str(tmp_path / "tree")) is None
    )
    assert audit_trees(spark, dict.fromkeys("ab", str(tmp_path / "tree"))).isEmpty()
