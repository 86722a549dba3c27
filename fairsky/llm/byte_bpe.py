"""Tokenization with a `tokenizers` vocabulary, using a cache to avoid re-encoding repeated words.

The default byte-level pre-tokenizer always splits at certain boundaries, such as the space before a word. Texts
are split at those boundaries, each distinct fragment is encoded once per worker, and the token ids are concatenated.
The result is identical to encoding the full text. Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fairsky.llm.words import to_byte_buffer, from_byte_buffer, sizes_to_offsets

# The cache is cleared once it exceeds this size. Each entry has about 150 bytes of overhead on top of its text.
_CACHE_BYTES = 160_000_000
_ENTRY_BYTES = 150
_FRAGMENTS_PER_CALL = 4096


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table of bit flags for each byte value.

    Flags: 1 = ASCII letter or digit, 2 = ASCII punctuation or line feed, 4 = never starts a whitespace character.
    """
    classes = np.zeros(256, np.uint8)
    classes[list((string.ascii_letters + string.digits).encode())] |= 1
    classes[list((string.punctuation + "\n").encode())] |= 2
    # All non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
    classes[
        [byte for byte in range(0x21, 0x100) if byte not in (0xC2, 0xE1, 0xE2, 0xE3)]
    ] |= 4
    return classes


_BYTE_CLASSES = _build_byte_classes()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return this worker's cached encoder for a tokenizer's JSON definition."""
    return CachingEncoder(definition)


class CachingEncoder:
    """Encodes texts without adding special tokens. Special-token strings in the input are treated as plain text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuttable = _uses_default_pretokenizer(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        if self._cuttable:
            # Byte-level tokens use one character per byte, so string length equals byte length.
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat uint32 array of token ids and each text's offset into it."""
        if not self._cuttable:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
                [len(row) for row in ids]
            )
        data, text_offsets = to_byte_buffer(texts)
        classes = _BYTE_CLASSES[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & (classes[1:] & 4 > 0)
        is_boundary[1:-1] |= (classes[:-1] & 1 > 0) & (classes[1:] & 2 > 0)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(fragments.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        packed, offsets = to_byte_buffer(encoded.take(fragments.indices))
        return (
            packed.view(np.uint32),
            offsets[boundaries.searchsorted(text_offsets)] // 4,
        )

    def _look_up(self, fragments: np.ndarray) -> list[bytes]:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, fragments))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), _FRAGMENTS_PER_CALL):
            batch_indices = miss_indices[start : start + _FRAGMENTS_PER_CALL]
            for i, ids in zip(
                batch_indices, self._encode_new(fragments[batch_indices])
            ):
                encoded[i] = self._known[fragments[i]] = ids
        return encoded

    def _encode_new(self, fragments: np.ndarray) -> np.ndarray:
        """Encode fragments as one pre-tokenized sequence, then split the token ids per fragment by byte offset."""
        words = [fragment.decode() for fragment in fragments]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        byte_offsets = sizes_to_offsets(list(map(len, fragments)))
        self._known_bytes += (
            _ENTRY_BYTES * len(words) + int(byte_offsets[-1]) + ids.nbytes
        )
        offsets = sizes_to_offsets(self._token_bytes[ids]).searchsorted(byte_offsets)
        return from_byte_buffer(ids, 4 * offsets).to_numpy(zero_copy_only=False)


def _uses_default_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
