"""Vectorized text normalization, word shingling and byte buffer conversion on flat numpy arrays.

A word is a lowercased run of letters, marks and digits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The first four Unicode planes contain all letters and digits.
_CODE_POINT_LIMIT = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS_LENGTH = 1 << 20


class NormalizedTexts(NamedTuple):
    """Concatenated texts as code points, with 0 as the separator around and between words."""

    codes: np.ndarray
    text_starts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the zero-copy inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def normalize_texts(texts: Sequence[str | None]) -> NormalizedTexts:
    """Lowercase the texts and replace non-word characters with 0."""
    texts = [text or "" for text in texts]
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    return NormalizedTexts(
        _normalization_table().take(codes, mode="clip"),
        sizes_to_offsets([len(text) + 1 for text in texts]),
    )


def shingle_hashes(
    texts: Sequence[str | None], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every run of `shingle_size` words, and the offsets of each text's hashes.

    A shorter text produces one shingle of all its words; a text without words produces none.
    """
    normalized = normalize_texts(texts)
    word_starts = np.flatnonzero(np.diff(normalized.codes != 0))[::2] + 1
    n_words = np.diff(np.searchsorted(word_starts, normalized.text_starts))
    # Zero-pad after each text so that shingles do not cross text boundaries.
    padded_offsets = sizes_to_offsets(n_words + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = _word_hashes(
        normalized.codes, word_starts
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = (
            hashes * np.uint64(_HASH_BASE) + padded[shift : shift + padded_offsets[-1]]
        )
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
    ), sizes_to_offsets(n_shingles)


def _word_hashes(codes: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes modulo 2^64 over the whole array, then rebase each to the start of its word."""
    powers, inverses = (
        _cached_hash_powers()
        if len(codes) <= _CACHED_POWERS_LENGTH
        else _hash_powers(len(codes))
    )
    return mix64(
        np.add.reduceat(codes * powers[: len(codes)], word_starts)
        * inverses[word_starts]
    )


def _hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _cached_hash_powers() -> list[np.ndarray]:
    return _hash_powers(_CACHED_POWERS_LENGTH)


@cache
def _normalization_table() -> np.ndarray:
    characters = map(chr, range(_CODE_POINT_LIMIT + 1))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
            for c in characters
        ],
        np.uint32,
    )
