"""A file format for token ids that uses byte-plane or bit-plane compression.

Ids are split into fixed-length chunks. Each chunk is transposed into planes, each holding the same byte (or bit) of
every id, and each plane is one zstandard frame: high-order planes are nearly constant and compress far better than
whole ids would. The chunk index lets a reader fetch any range of ids without reading the rest.

    frames, in chunk order
    chunk index     per chunk: the CRC-32 of its ids, and the size of each frame     (unsigned 32-bit)
    document index  per document: doc_id, null flag (1 if null), and token count     (signed 64-bit)
    trailer         see `_TRAILER`

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard

from fairsky.llm.words import sizes_to_offsets

_MAGIC = b"PLANES01"
# Fields: id count, document count, ids per chunk, bits per plane, plane count, magic bytes.
_TRAILER = struct.Struct("<QQIBB8s")


def to_planes(ids: np.ndarray, plane_bits: int, n_planes: int) -> list[bytes]:
    """Transpose ids into byte planes or packed bit planes, least significant first."""
    planes = (
        (ids >> plane_idx * plane_bits).astype(np.uint8)
        for plane_idx in range(n_planes)
    )
    return [
        (plane if plane_bits == 8 else np.packbits(plane & 1)).tobytes()
        for plane in planes
    ]


def from_planes(planes: list[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct ids from their planes; the inverse of `to_planes`."""
    ids = np.zeros(n_ids, "<u4")
    for i, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        ids |= (
            values if plane_bits == 8 else np.unpackbits(values, count=n_ids)
        ).astype("<u4") << i * plane_bits
    return ids


class PlaneWriter:
    """Streams documents into one file, buffering at most one chunk of ids plus the indexes."""

    def __init__(
        self,
        stream: pa.NativeFile,
        id_bits: int,
        plane_bits: int,
        chunk_ids: int,
        level: int,
    ) -> None:
        self._stream = stream
        self._plane_bits = plane_bits
        self._chunk_ids = chunk_ids
        self._n_planes = -(-id_bits // plane_bits)
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = np.zeros(0, "<u4")
        self._chunks = []
        self._documents = []
        self.n_ids = self.n_documents = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0).to_numpy(), is_null, sizes]).astype(
                "<i8"
            )
        )
        self.n_ids, self.n_documents = self.n_ids + len(ids), self.n_documents + len(
            sizes
        )
        self._pending = np.concatenate([self._pending, ids], dtype="<u4")
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial chunk, then write the indexes and trailer."""
        if len(self._pending):
            self._write_chunk()
        self._stream.write(np.array(self._chunks, "<u4").tobytes())
        for doc_entries in self._documents:
            self._stream.write(doc_entries.tobytes())
        layout = self._chunk_ids, self._plane_bits, self._n_planes
        self._stream.write(_TRAILER.pack(self.n_ids, self.n_documents, *layout, _MAGIC))

    def _write_chunk(self) -> None:
        ids, self._pending = (
            self._pending[: self._chunk_ids],
            self._pending[self._chunk_ids :],
        )
        frames = [
            self._compressor.compress(plane)
            for plane in to_planes(ids, self._plane_bits, self._n_planes)
        ]
        self._stream.write(b"".join(frames))
        self._chunks.append([zlib.crc32(ids), *map(len, frames)])


class PlaneReader:
    """Random-access reader for one token file. Exposes `doc_ids` and each document's token `offsets`."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _TRAILER.size
        if index_end < 0 or not (
            trailer := file.read_at(_TRAILER.size, index_end)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self._n_ids, n_documents, self._chunk_ids, self._plane_bits, n_planes, _ = (
            _TRAILER.unpack(trailer)
        )
        chunk_index_size = -(-self._n_ids // self._chunk_ids) * 4 * (1 + n_planes)
        doc_index_size = 24 * n_documents
        indexes = file.read_at(
            chunk_index_size + doc_index_size,
            index_end - chunk_index_size - doc_index_size,
        )
        self._chunks = np.frombuffer(indexes[:chunk_index_size], "<u4").reshape(
            -1, 1 + n_planes
        )
        self._file, self._chunk_starts = file, sizes_to_offsets(
            self._chunks[:, 1:].sum(axis=1, dtype=np.int64)
        )
        doc_ids, null_flags, sizes = (
            np.frombuffer(indexes[chunk_index_size:], "<i8").reshape(-1, 3).T
        )
        self.doc_ids = pa.array(doc_ids, mask=null_flags == 1)
        self.offsets = sizes_to_offsets(sizes)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read a non-empty range of ids from the chunks that overlap it. Raise ValueError if a chunk is corrupt."""
        first_chunk, offset = divmod(start, self._chunk_ids)
        chunks = [
            self._read_chunk(chunk_idx)
            for chunk_idx in range(first_chunk, -(-stop // self._chunk_ids))
        ]
        return np.concatenate(chunks)[offset : offset + stop - start]

    def _read_chunk(self, chunk_idx: int) -> np.ndarray:
        checksum, *frame_sizes = self._chunks[chunk_idx].tolist()
        self._file.seek(self._chunk_starts[chunk_idx])
        try:
            planes = [
                zstandard.decompress(self._file.read(size)) for size in frame_sizes
            ]
        except zstandard.ZstdError as error:
            raise ValueError(f"chunk {chunk_idx} is damaged") from error
        ids = from_planes(
            planes,
            self._plane_bits,
            min(self._chunk_ids, self._n_ids - chunk_idx * self._chunk_ids),
        )
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"chunk {chunk_idx} is damaged")
        return ids
