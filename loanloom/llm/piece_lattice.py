"""Subword lattice search: a Viterbi forward pass, and a backward A* search for the n-best paths.

A lattice splits into independent units wherever no piece spans two adjacent bytes, roughly once per word.
A unit is encoded as symbols: its UTF-8 bytes, offset by `UNKNOWN` for out-of-vocabulary characters.
Only byte pieces match the offset symbols, and they are used solely for byte fallback.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd

from loanloom.llm.batches import sizes_to_offsets

UNKNOWN = 256
NUM_SYMBOLS = 512
# Exceeds any sum of scores. Used as the margin of a single-path unit and, negated, as a mid-character score.
INFINITE_SCORE = 1 << 60
# Units up to this length are vectorized, one symbol per step. That is not worthwhile for the few longer ones.
MAX_VECTORIZED_LENGTH = 256


@dataclass(frozen=True)
class ForwardPassResult:
    """Viterbi state for each symbol: the best path through its unit up to and including that symbol.

    `score` is the path's total score, `piece` its last piece, and `margin` its lead over the second-best path.
    """

    score: np.ndarray
    piece: np.ndarray
    margin: np.ndarray


@dataclass(frozen=True)
class Lattice:
    """A vocabulary with integer `scores`, indexed for prefix and suffix lookups.

    Trie node n + 1 is entry n of `branches`, which stores parent * NUM_SYMBOLS + symbol. `node_piece` maps
    each node to the id of the piece ending there, or -1. `suffixes` does the same for every suffix of a piece.
    """

    scores: np.ndarray
    lengths: np.ndarray
    branches: pd.Index
    node_piece: np.ndarray
    suffixes: dict[str, int]

    @classmethod
    def of(cls, symbol_strings: dict[int, str], scores: np.ndarray) -> Lattice:
        """Build a lattice from the symbol string of each usable piece."""
        nodes: dict[int, int] = {}
        terminal_nodes = {}
        lengths = np.zeros(len(scores), np.int64)
        for piece, symbol_str in symbol_strings.items():
            node = 0
            for symbol in map(ord, symbol_str):
                node = nodes.setdefault(node * NUM_SYMBOLS + symbol, len(nodes) + 1)
            terminal_nodes[node], lengths[piece] = piece, len(symbol_str)
        node_piece = np.array(
            [terminal_nodes.get(node, -1) for node in range(len(nodes) + 1)]
        )
        suffixes = {
            symbol_str[start:]: -1
            for symbol_str in symbol_strings.values()
            for start in range(len(symbol_str))
        }
        suffixes.update(
            (symbol_str, piece) for piece, symbol_str in symbol_strings.items()
        )
        return cls(scores, lengths, pd.Index(list(nodes)), node_piece, suffixes)

    def forward(self, symbols: np.ndarray, offsets: np.ndarray) -> ForwardPassResult:
        """Run the Viterbi forward pass over all units delimited by `offsets`."""
        result = ForwardPassResult(
            *(
                np.full(len(symbols), value)
                for value in (-INFINITE_SCORE, -1, INFINITE_SCORE)
            )
        )
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes)
        long_units, short_units = np.split(
            longest_first, [np.count_nonzero(sizes > MAX_VECTORIZED_LENGTH)]
        )
        for unit in long_units:
            self._forward_alone(
                symbols_to_string(symbols[offsets[unit] : offsets[unit + 1]]),
                offsets[unit],
                result,
            )
        self._forward_in_step(symbols, offsets[short_units], sizes[short_units], result)
        return result

    def _forward_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        result: ForwardPassResult,
    ) -> None:
        """Run vectorized Viterbi. Each trie traversal tracks its `unit`, `node`, and initial score and margin."""
        unit = node = base_score = base_margin = np.zeros(0, np.int64)
        best_score = np.zeros(len(starts), np.int64)
        margin = np.full(len(starts), INFINITE_SCORE)
        for step in range(sizes.max(initial=0)):
            positions = starts[: np.count_nonzero(sizes > step)] + step
            is_active = unit < len(positions)
            reachable = np.flatnonzero(best_score[: len(positions)] > -INFINITE_SCORE)
            unit = np.append(unit[is_active], reachable)
            node = np.append(node[is_active], np.zeros_like(reachable))
            base_score = np.append(base_score[is_active], best_score[reachable])
            base_margin = np.append(base_margin[is_active], margin[reachable])
            node = (
                self.branches.get_indexer(node * NUM_SYMBOLS + symbols[positions][unit])
                + 1
            )
            matched = np.flatnonzero(node)
            unit = unit[matched]
            node = node[matched]
            base_score = base_score[matched]
            base_margin = base_margin[matched]

            edges = np.flatnonzero(self.node_piece[node] >= 0)
            edge_unit = unit[edges]
            piece = self.node_piece[node[edges]]
            score = base_score[edges] + self.scores[piece]
            best_score, best_piece, margin = (
                np.full(len(positions), value)
                for value in (-INFINITE_SCORE, -1, INFINITE_SCORE)
            )
            np.maximum.at(best_score, edge_unit, score)
            score_gap = best_score[edge_unit] - score
            np.maximum.at(best_piece, edge_unit, np.where(score_gap == 0, piece, -1))
            np.minimum.at(
                margin,
                edge_unit,
                np.where(piece == best_piece[edge_unit], base_margin[edges], score_gap),
            )
            (
                result.score[positions],
                result.piece[positions],
                result.margin[positions],
            ) = (best_score, best_piece, margin)

    def _forward_alone(
        self, symbol_str: str, offset: int, result: ForwardPassResult
    ) -> None:
        best_scores, margins = [0], [INFINITE_SCORE]
        for end in range(1, len(symbol_str) + 1):
            paths = sorted(
                (best_scores[start] + score, piece, start)
                for start, piece, score in self._edges(symbol_str, end)
            )
            score, piece, start = paths.pop() if paths else (-INFINITE_SCORE, -1, 0)
            best_scores.append(score)
            margins.append(
                min(margins[start], score - paths[-1][0] if paths else INFINITE_SCORE)
            )
            result.piece[offset + end - 1] = piece
        result.score[offset : offset + len(symbol_str)] = best_scores[1:]
        result.margin[offset : offset + len(symbol_str)] = margins[1:]

    def _edges(self, symbol_str: str, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield the start, id and score of each piece that can end at `end`."""
        for start in range(end - 1, -1, -1):
            piece = self.suffixes.get(symbol_str[start:end])
            if piece is None:
                return
            if piece >= 0:
                yield start, piece, self.scores.item(piece)

    def best_paths(
        self, result: ForwardPassResult, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack each unit's best path, returning the concatenated piece ids and per-unit offsets."""
        on_path = np.zeros(len(result.piece), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            on_path[positions] = True
            positions = positions - self.lengths[result.piece[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return (
            result.piece[on_path].astype(np.int32),
            sizes_to_offsets(on_path)[offsets],
        )

    def n_best(
        self, units: Sequence[tuple[str, list[int]]], n: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the `n` best paths through a sequence of units, best first, as (score, piece ids per unit).

        Each unit is given as its symbol string and the forward score of each prefix. The search extends paths
        backward from the end. The forward score of the remaining prefix is an exact heuristic, so every dequeued
        path can be completed at its estimated score, and the queue needs at most one entry per path still to yield.
        """
        prefix_scores = sizes_to_offsets(
            [forward_scores[-1] for _, forward_scores in units]
        ).tolist()
        queue = [(-prefix_scores[-1], len(units), 0, 0, None)]
        priority = itemgetter(0, 1, 2)
        while queue:
            _, unit, end, suffix_score, path = queue.pop(0)
            if end == 0 and unit == 0:
                pieces: list[list[int]] = [[] for _ in units]
                while path:
                    piece_unit, piece, path = path
                    pieces[piece_unit].append(piece)
                n -= 1
                yield suffix_score, pieces
                continue
            if end == 0:
                unit, end = unit - 1, len(units[unit - 1][0])
            symbol_str, forward_scores = units[unit]
            for start, piece, score in self._edges(symbol_str, end):
                cost = -(
                    prefix_scores[unit] + forward_scores[start] + score + suffix_score
                )
                if len(queue) < n or cost <= queue[-1][0]:
                    insort(
                        queue,
                        (cost, unit, start, suffix_score + score, (unit, piece, path)),
                        key=priority,
                    )
                    del queue[n:]


def symbols_to_string(symbols: np.ndarray) -> str:
    """Convert a symbol array to a string with one character per symbol."""
    return symbols.astype("<u2").tobytes().decode("utf-16-le")
