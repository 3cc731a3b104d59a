"""Sample from the lattice of all SentencePiece segmentations of a text (Kudo, 2018).

Forward filtering sums the weights of all segmentations up to each position. Backward sampling then
starts at the end and samples each piece in proportion to its forward weight. This yields an exact
sample from the distribution over complete segmentations.

A piece cannot span two characters if the byte pair at their boundary never occurs in the vocabulary.
Texts are split into short runs at these boundaries, and each slice of texts shares one lattice per
distinct run.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillworks.llm.batches import (
    lengths_to_offsets,
    unflatten,
    flatten,
    to_list_array,
    concat_ranges,
    iter_slices,
)

# Longer runs, such as a repeated character, are split into chunks of this many characters to bound
# the lattice size. No text is lost, but segmentations that cross a split are excluded.
MAX_RUN_LENGTH = 4096

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_RUN_START = -1

# Input bytes per lattice. A lattice uses roughly 300 times as much memory as its input runs.
_LATTICE_BYTES = 64 << 10


class _Lattice(NamedTuple):
    """Edges sorted by end position, then length. Positions are identified by their longest edge."""

    piece: np.ndarray
    chance: np.ndarray
    origin: np.ndarray
    run_end: np.ndarray


class SentencePieceModel:
    """A SentencePiece model with byte fallback. Normalization is skipped to keep encoding lossless.

    A segmentation's weight is the product of its piece probabilities raised to the power ``alpha``:
    0 samples uniformly, and larger values favor the most likely segmentation. Unigram models provide
    the probabilities. BPE models provide only ranks, so probabilities are derived using Zipf's law.
    """

    def __init__(self, model_path: str, alpha: float):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_texts = {
            piece: model.id_to_piece(piece).replace(SPACE_MARKER, " ")
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        piece_bytes = {piece: text.encode() for piece, text in piece_texts.items()}
        fallback_bytes = {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        surfaces = [
            piece_bytes.get(piece) or fallback_bytes.get(piece, b"") for piece in ids
        ]

        self.leads_with_space = model.encode("a", out_type=str)[0].startswith(
            SPACE_MARKER
        )
        self.log_weights = alpha * _log_probabilities(
            np.array(model.get_score(list(ids))), list(piece_texts)
        )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array(list(map(len, surfaces)))
        self._is_character = np.array(
            [len(piece_texts.get(piece, "")) == 1 for piece in ids]
        )
        self._is_inner_pair = _is_continuation_byte(np.arange(1 << 16))
        self._is_inner_pair[
            [a << 8 | b for text in piece_bytes.values() for a, b in pairwise(text)]
        ] = True
        self._trie_steps, self._piece_at = _build_suffix_trie(piece_bytes)

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text. Each result depends only on the text and its seed."""
        data, offsets = flatten(texts)
        if self.leads_with_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        run_offsets = self._cuts(data, offsets)

        # Shift each RNG stream so positions are relative to the start of the text, not the slice.
        streams = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _SPLITMIX[0]
        runs = unflatten(data, run_offsets)
        piece_by_end = np.full(len(data) + 1, -1, np.int32)
        for run_slice in iter_slices(runs):
            ends = run_offsets[1:][run_slice]
            text_indices = offsets.searchsorted(ends) - 1
            for end, piece in self._sample_runs(
                runs[run_slice], ends, streams[text_indices]
            ):
                piece_by_end[end] = piece
        ends = np.flatnonzero(piece_by_end >= 0)
        return to_list_array(
            piece_by_end[ends], np.searchsorted(ends, offsets, "right")
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes. Nulls and control ids produce no bytes."""
        data, piece_offsets = flatten(self.surfaces.take(ids.flatten()))
        decoded = unflatten(
            data,
            piece_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self.leads_with_space:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
        return decoded.cast(pa.binary())

    @cached_property
    def _trie(self) -> np.ndarray:
        """Transition table from ``state << 8 | byte`` to the next state, or 0. Built once per task."""
        table = np.zeros(
            len(self._piece_at) << 8, np.min_scalar_type(len(self._piece_at))
        )
        table[self._trie_steps] = np.arange(1, len(self._piece_at))
        return table

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_inner_pair[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(run_offsets) > MAX_RUN_LENGTH):
            char_starts = np.flatnonzero(
                ~_is_continuation_byte(data[run_offsets[run] : run_offsets[run + 1]])
            )
            is_boundary[run_offsets[run] + char_starts[::MAX_RUN_LENGTH]] = True
        return np.flatnonzero(is_boundary)

    def _sample_runs(
        self, runs: pa.Array, ends: np.ndarray, streams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Forward-filter each distinct run once, then sample a segmentation for each occurrence."""
        encoded_runs = runs.dictionary_encode()
        run_ids = encoded_runs.indices.to_numpy()
        for run_slice in iter_slices(encoded_runs.dictionary, _LATTICE_BYTES):
            lattice = self._filter_forward(encoded_runs.dictionary[run_slice])
            occurrences = np.flatnonzero(
                (run_slice.start <= run_ids) & (run_ids < run_slice.stop)
            )
            last_edges = lattice.run_end[run_ids[occurrences] - run_slice.start]
            yield from self._sample_backward(
                lattice, last_edges, ends[occurrences], streams[occurrences]
            )

    def _sample_backward(
        self,
        lattice: _Lattice,
        edges: np.ndarray,
        ends: np.ndarray,
        streams: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample each run's pieces from last to first, yielding end offsets and piece ids."""
        while len(edges):
            edges = _sample_edges(lattice.chance, edges, _uniform(streams, ends))
            pieces = lattice.piece[edges]
            yield ends, pieces
            edges = lattice.origin[edges]
            ends = ends - self._lengths[pieces]
            active = np.flatnonzero(edges != _RUN_START)
            edges = edges[active]
            ends = ends[active]
            streams = streams[active]

    def _filter_forward(self, runs: pa.Array) -> _Lattice:
        data, offsets = flatten(runs)
        # Order positions by depth within their run, so each depth takes one vectorized step.
        depth = concat_ranges(1, np.diff(offsets))
        last_byte = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        depth = depth[last_byte]
        position_after = np.empty_like(last_byte)
        position_after[last_byte] = np.arange(len(data))

        ends, pieces = self._edges(data, last_byte, depth)
        lengths = self._lengths[pieces]
        origins = np.where(
            lengths == depth[ends],
            _RUN_START,
            position_after[last_byte[ends] - lengths],
        )
        edge_offsets = lengths_to_offsets(np.bincount(ends, minlength=len(data)))
        reachable = np.flatnonzero(np.diff(edge_offsets))
        first_edge = np.append(edge_offsets[reachable], len(ends))

        # The extra trailing entry is the sentinel indexed by _RUN_START.
        log_forward = np.zeros(len(data) + 1)
        log_weights = self.log_weights[pieces]
        depth_offsets = np.flatnonzero(np.diff(depth[reachable], prepend=0, append=0))
        for low, high in pairwise(depth_offsets.tolist()):
            edges = slice(first_edge[low], first_edge[high])
            log_weights[edges] += log_forward[origins[edges]]
            log_forward[reachable[low:high]] = np.logaddexp.reduceat(
                log_weights[edges], first_edge[low:high] - edges.start
            )

        edge_probs = np.exp(log_weights - log_forward[ends])
        # The shortest edge absorbs any probability mass left over from rounding error.
        edge_probs[first_edge[:-1]] = np.inf
        longest_edge = np.append(edge_offsets[1:] - 1, _RUN_START)
        run_ends = position_after[offsets[1:] - 1]
        return _Lattice(
            pieces, edge_probs, longest_edge[origins], longest_edge[run_ends]
        )

    def _edges(
        self, data: np.ndarray, last_byte: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find all pieces ending at each position. Out-of-vocabulary characters use byte fallback."""
        matched_ends, matched_pieces = [], []
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        for lookback in count():
            states = self._trie[states << 8 | data[last_byte[ends] - lookback]].astype(
                np.int64
            )
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            matched_ends.append(ends[matched])
            matched_pieces.append(pieces[matched])
            active = np.flatnonzero((states != 0) & (depth[ends] > lookback + 1))
            ends, states = ends[active], states[active]
            if not len(ends):
                break
        ends = np.concatenate(matched_ends)
        pieces = np.concatenate(matched_pieces)

        char_indices = np.cumsum(~_is_continuation_byte(data))[last_byte]
        in_vocab = np.zeros(len(data) + 1, bool)
        in_vocab[char_indices[ends[self._is_character[pieces]]]] = True
        fallback = np.flatnonzero(~in_vocab[char_indices])
        ends = np.concatenate([fallback, ends])
        pieces = np.concatenate([self._byte_ids[data[last_byte[fallback]]], pieces])
        sort_order = np.argsort(ends, kind="stable")
        return ends[sort_order], pieces[sort_order]


def _is_continuation_byte(byte: np.ndarray) -> np.ndarray:
    return byte & 0xC0 == 0x80


def _log_probabilities(scores: np.ndarray, ranked_ids: list[int]) -> np.ndarray:
    if (scores != scores.round()).any():
        return scores
    zipf = 1 / np.arange(1, len(ranked_ids) + 1)
    log_probs = np.zeros(len(scores))
    log_probs[ranked_ids] = np.log(zipf / zipf.sum())
    return log_probs


def _build_suffix_trie(piece_bytes: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of reversed pieces.

    Return the incoming transition of each non-root state, and each state's piece id (-1 if none).
    """
    transitions, piece_by_state = {}, {}
    for piece, text in piece_bytes.items():
        state = 0
        for byte in reversed(text):
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        piece_by_state[state] = piece
    states = range(len(transitions) + 1)
    return np.array(list(transitions)), np.array(
        [piece_by_state.get(state, -1) for state in states], np.int32
    )


def _uniform(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each SplitMix64 stream's uniform value in [0, 1) at the given position."""
    increment, multiplier1, multiplier2 = _SPLITMIX
    bits = streams + positions.view(np.uint64) * increment
    bits = (bits ^ bits >> 30) * multiplier1
    bits = (bits ^ bits >> 27) * multiplier2
    return ((bits ^ bits >> 31) >> 11).view(np.int64) * 2.0**-53


def _sample_edges(
    edge_probs: np.ndarray, longest_edges: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Sample edges by inverse CDF, accumulating probabilities from the longest edge to the shortest."""
    edges = longest_edges.copy()
    remaining = uniform - edge_probs[longest_edges]
    active = np.flatnonzero(remaining >= 0)
    while len(active):
        edges[active] -= 1
        remaining[active] -= edge_probs[edges[active]]
        active = active[remaining[active] >= 0]
    return edges
