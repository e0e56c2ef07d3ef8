"""Viterbi segmentation of pre-tokens into vocabulary pieces, computed once per trie node."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

_CHAR_BITS = 21
# Sentinel for the root. It is not a valid code point, so no piece can match across it.
_ROOT = 2**_CHAR_BITS - 1
_UNKNOWN_PENALTY = 10.0
_UTF8_LIMITS = (0x7F, 0x7FF, 0xFFFF)
_NODE_BATCH_SIZE = 32_768


class PieceIndex:
    """A suffix index that finds vocabulary pieces ending at a position by scanning backwards."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        suffixes = sorted(
            {piece[start:] for piece in scores for start in range(len(piece))}
        )
        state_ids = {suffix: state for state, suffix in enumerate(["", *suffixes])}
        edges = np.array(
            [state_ids[s[1:]] << _CHAR_BITS | ord(s[0]) for s in suffixes], int
        )
        self._edges = np.append(np.sort(edges), np.iinfo(np.int64).max)
        self._targets = np.argsort(edges) + 1
        self._scores = np.array([scores.get(suffix, -math.inf) for suffix in state_ids])
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def ending_at(
        self, codes: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and token counts of the pieces ending at each position.

        Both arrays have one row per position and one column per piece length, longest first.
        """
        active = np.arange(len(positions))
        states = np.zeros(len(positions), int)
        scores_by_length = []
        while len(active):
            edge_keys = (
                states << _CHAR_BITS | codes[positions[active] - len(scores_by_length)]
            )
            edge_indices = np.searchsorted(self._edges, edge_keys)
            matches = np.flatnonzero(self._edges[edge_indices] == edge_keys)
            active = active[matches]
            states = self._targets[edge_indices[matches]]
            scores_by_length.append(np.full(len(positions), -math.inf))
            scores_by_length[-1][active] = self._scores[states]

        scores = np.stack(scores_by_length[::-1], axis=1)
        counts = np.ones(scores.shape, np.int8)
        is_unknown = np.isinf(scores_by_length[0])
        scores[is_unknown, -1] = self._unknown_score
        if self._byte_fallback:
            counts[is_unknown, -1] = 1 + np.searchsorted(
                _UTF8_LIMITS, codes[positions[is_unknown]]
            )
        return scores, counts


class PreTokenTrie:
    """A trie stored in flat arrays, with nodes numbered in breadth-first order.

    The sorted pre-tokens are concatenated, each preceded by the root sentinel. Each one reuses the
    nodes of its common prefix with the previous pre-token and adds a node per remaining character.
    """

    def __init__(self, pre_tokens: Sequence[str]) -> None:
        lengths = np.fromiter(map(len, pre_tokens), int) + 1
        starts = lengths.cumsum() - lengths
        chars = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.int32)
        self._codes = np.insert(chars, starts - np.arange(len(starts)), _ROOT)

        pos = np.arange(len(self._codes))
        start_pos = starts.repeat(lengths)
        prev_token_pos = pos - np.append(0, lengths[:-1]).repeat(lengths)
        is_new = (
            np.maximum.accumulate(pos * (self._codes != self._codes[prev_token_pos]))
            >= start_pos
        )
        first_occurrence = np.where(is_new, pos, prev_token_pos)
        while not is_new[first_occurrence].all():
            first_occurrence = first_occurrence[first_occurrence]

        node_positions = np.flatnonzero(is_new)
        depths = pos - start_pos
        self._places = node_positions[np.argsort(depths[node_positions], kind="stable")]
        self._depths = depths[self._places]
        node_ids = np.zeros(len(pos), int)
        node_ids[self._places] = np.arange(len(node_positions))
        self._node_at = node_ids[first_occurrence]
        self._terminals = self._node_at[starts + lengths - 1]

    def __len__(self) -> int:
        return len(self._places)

    def best_cuts(self, piece_index: PieceIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each pre-token's best segmentation.

        Ties are broken by the longest final piece.
        """
        scores = np.zeros(len(self))
        counts = np.zeros(len(self), int)
        for start in range(1, len(self), _NODE_BATCH_SIZE):
            nodes = np.arange(start, min(start + _NODE_BATCH_SIZE, len(self)))
            positions = self._places[nodes]
            piece_scores, piece_counts = piece_index.ending_at(self._codes, positions)
            lengths = np.arange(piece_scores.shape[1], 0, -1)
            ancestors = self._node_at.take(positions[:, None] - lengths, mode="clip")
            level_starts = np.flatnonzero(np.diff(self._depths[nodes])) + 1
            for low, high in pairwise([0, *level_starts.tolist(), len(nodes)]):
                best_cols = (
                    scores[ancestors[low:high]] + piece_scores[low:high]
                ).argmax(axis=1)
                best = np.arange(low, high), best_cols
                scores[start + low : start + high] = (
                    scores[ancestors[best]] + piece_scores[best]
                )
                counts[start + low : start + high] = (
                    counts[ancestors[best]] + piece_counts[best]
                )
        return counts[self._terminals], scores[self._terminals]
