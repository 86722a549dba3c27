"""Segmentation lattice for a batch of texts over a SentencePiece vocabulary.

A byte pair that occurs in no piece is always a token boundary, so a text's lattice is a chain of independent
fragments, mostly words. Fragments are deduplicated per batch and processed together with vectorised operations.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fairsky.llm.words import to_byte_buffer, from_byte_buffer, mix64, sizes_to_offsets

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "

FRAGMENT_END = -1


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> PieceVocabulary:
    """Return the vocabulary for a serialised model, cached per worker."""
    return PieceVocabulary(model)


class PieceVocabulary:
    """A model's pieces stored as a byte trie, with a log-probability for each piece.

    Unigram scores are already log-probabilities. BPE scores are only ranks, so BPE piece probabilities are
    derived from the merge order using Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.vocab_size())
        self._surfaces = pa.array(
            [self._surface(piece_id) for piece_id in all_ids], pa.large_binary()
        )
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        surfaces = self._surfaces.to_pylist()
        normal_ids = [
            i
            for i in all_ids
            if surfaces[i] and not (processor.is_byte(i) or processor.is_unknown(i))
        ]

        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(all_ids), scores.min())
        self.log_probabilities[normal_ids] = scores

        # Out-of-vocabulary characters use byte fallback, or the unknown piece if the model has no byte pieces.
        self.fallback_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        utf8_sizes = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
        )
        self.fallback_sizes = np.where(
            self.fallback_pieces == processor.unk_id(), utf8_sizes, 1
        )
        self.is_character = np.array(
            [len(processor.id_to_piece(piece_id)) == 1 for piece_id in all_ids]
        )
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in normal_ids})

    def normalize(self, texts: list[str]) -> pa.Array:
        """Apply the model's normalisation and replace its whitespace markers with plain spaces."""
        return pa.array(
            [
                self._processor.normalize(text).replace(_SPACE_MARK, " ")
                for text in texts
            ],
            pa.string(),
        )

    def decode(self, piece_ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode concatenated id sequences into texts. Out-of-vocabulary ids decode as the unknown piece."""
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self._surfaces)),
            piece_ids,
            self._processor.unk_id(),
        )
        data, byte_offsets = to_byte_buffer(self._surfaces.take(piece_ids))
        parts = (
            data[start:stop].tobytes()
            for start, stop in pairwise(byte_offsets[offsets].tolist())
        )
        return [
            part.decode(errors="replace").removeprefix(self._prefix) for part in parts
        ]

    def _surface(self, piece_id: int) -> bytes:
        processor = self._processor
        if processor.is_byte(piece_id):
            return bytes([int(processor.id_to_piece(piece_id)[1:-1], 16)])
        if processor.is_control(piece_id) or processor.is_unused(piece_id):
            return b""
        text = (
            _UNKNOWN_SURFACE
            if processor.is_unknown(piece_id)
            else processor.id_to_piece(piece_id)
        )
        return text.replace(_SPACE_MARK, " ").encode()

    def _build_trie(self, surface_to_id: dict[bytes, int]) -> None:
        """Build the byte trie. State 0 is the root, and a transition to state 0 means no match."""
        prefixes = sorted(
            {
                surface[:size]
                for surface in surface_to_id
                for size in range(len(surface) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.steps = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.steps[
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        ] = range(1, len(states))
        self.state_pieces = np.array(
            [surface_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.breaks = np.ones((256, 256), bool)
        self.breaks[:, 0x80:0xC0] = False
        for prefix in prefixes:
            if len(prefix) > 1:
                self.breaks[prefix[-2], prefix[-1]] = False


class Lattice:
    """A segmentation lattice whose nodes are byte positions in the distinct fragments.

    The outgoing edges of node n run from `first_edges[n]` to `first_edges[n + 1]`. Edges are described by `pieces`,
    `sizes`, `sources` and `targets`. `log_odds` is the log-probability of taking an edge from its source node when
    whole paths are sampled in proportion to their probability to the power `alpha`; `log_others` is the
    log-probability of taking any other edge from that node.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, texts: list[str], alpha: float
    ) -> None:
        data, self.text_offsets = to_byte_buffer(vocabulary.normalize(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.breaks.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        fragments = from_byte_buffer(data, self._cuts).dictionary_encode()
        data, offsets = to_byte_buffer(fragments.dictionary)

        # Number nodes by the bytes remaining in their fragment, so edges only point to earlier layers of nodes.
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        nodes = np.zeros(len(data) + 1, np.int64)
        remaining = remaining[positions]
        nodes[positions] = np.arange(len(data))
        self._first_nodes = nodes[offsets[:-1]][fragments.indices.to_numpy()]
        self._find_edges(vocabulary, data, positions, remaining)
        is_internal = self.sizes < remaining[self.sources]
        self.targets = np.where(
            is_internal,
            nodes.take(positions[self.sources] + self.sizes, mode="clip"),
            FRAGMENT_END,
        )
        self._weigh_edges(
            alpha * vocabulary.log_probabilities[self.pieces],
            sizes_to_offsets(np.bincount(remaining)[1:]),
        )

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text using its seed. Return the concatenated edges and their starting byte offsets."""
        sampled = np.full(self.text_offsets[-1], -1, np.int32)
        nodes = self._first_nodes
        positions = self._cuts[:-1]
        n_fragments = np.diff(self._cuts.searchsorted(self.text_offsets))
        salts = np.repeat(seeds - self.text_offsets[:-1].astype(np.uint64), n_fragments)
        while len(nodes):
            edges = self.first_edges[nodes]
            uniforms = (mix64(salts + positions.view(np.uint64)) >> 11).view(
                np.int64
            ) / 2**53
            pending = np.flatnonzero(uniforms >= self._odds[edges])
            while len(pending):
                uniforms[pending] -= self._odds[edges[pending]]
                edges[pending] += 1
                pending = pending[uniforms[pending] >= self._odds[edges[pending]]]
            sampled[positions], nodes = edges, self.targets[edges]
            active = np.flatnonzero(nodes != FRAGMENT_END)
            nodes = nodes[active]
            positions = positions[active] + self.sizes[edges[active]]
            salts = salts[active]
        positions = np.flatnonzero(sampled >= 0)
        return sampled[positions].astype(np.int64), positions

    def _find_edges(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> None:
        """Traverse the trie from all nodes at once. Each node's edges are stored longest (most likely) first."""
        nodes, states, matches = (
            np.arange(len(positions)),
            np.zeros(len(positions), np.int64),
            [],
        )
        has_character = np.zeros(len(positions), bool)
        size = 1
        while len(nodes):
            states = vocabulary.steps.take(
                states * 256 + data[positions[nodes] + (size - 1)]
            ).astype(np.int64)
            piece_ids = vocabulary.state_pieces[states]
            matched = np.flatnonzero(piece_ids >= 0)
            sources, piece_ids = nodes[matched], piece_ids[matched]
            matches.append((sources, piece_ids, size))
            has_character[sources[vocabulary.is_character[piece_ids]]] = True
            active = np.flatnonzero(
                (states > 0) & (nodes >= remaining.searchsorted(size + 1))
            )
            nodes = nodes[active]
            states = states[active]
            size = size + 1
        oov_nodes = np.flatnonzero(~has_character)
        lead_bytes = data[positions[oov_nodes]]
        matches = [
            *reversed(matches),
            (
                oov_nodes,
                vocabulary.fallback_pieces[lead_bytes],
                vocabulary.fallback_sizes[lead_bytes],
            ),
        ]

        degrees = np.bincount(
            np.concatenate([sources for sources, _, _ in matches]),
            minlength=len(positions),
        )
        self.first_edges, self.sources = sizes_to_offsets(degrees), np.repeat(
            np.arange(len(positions)), degrees
        )
        self.pieces, self.sizes = np.empty((2, len(self.sources)), np.int32)
        next_slots = self.first_edges.copy()
        for sources, piece_ids, size in matches:
            slots = next_slots[sources]
            self.pieces[slots], self.sizes[slots], next_slots[sources] = (
                piece_ids,
                size,
                slots + 1,
            )

    def _weigh_edges(self, scores: np.ndarray, layer_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm.

        A node's backward score, the log mass of all paths to the fragment end, is an exact heuristic for the search.
        """
        backward_scores = np.zeros(len(self.first_edges))
        for start, stop in pairwise(layer_offsets.tolist()):
            edge_offsets = self.first_edges[start : stop + 1]
            edges = slice(edge_offsets[0], edge_offsets[-1])
            scores[edges] += backward_scores[self.targets[edges]]
            backward_scores[start:stop] = np.logaddexp.reduceat(
                scores[edges], edge_offsets[:-1] - edge_offsets[0]
            )
        self.log_odds = scores - backward_scores[self.sources]
        self._odds = np.exp(self.log_odds)
        self.log_others = np.log(np.maximum(1 - self._odds, 2.0**-60))
        self.log_others[self.first_edges[:-1][np.diff(self.first_edges) == 1]] = -np.inf
        # Each node's last edge absorbs any floating-point rounding error.
        self._odds[self.first_edges[1:] - 1] = np.inf
