"""Load a SentencePiece vocabulary and use it to segment batches of texts.

The sentencepiece package is only used to read the model file; the search is implemented in `piece_lattice`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loanloom.llm.batches import (
    to_list_array,
    from_raw_bytes,
    sizes_to_offsets,
    to_raw_bytes,
)
from loanloom.llm.piece_lattice import (
    INFINITE_SCORE,
    UNKNOWN,
    Lattice,
    symbols_to_string,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# SentencePiece's surface form for an unknown piece.
UNKNOWN_SURFACE = " ⁇ "
# Scores are fixed-point integers (millionths), so that sums and tie comparisons are exact.
SCORE_SCALE = 1e6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: each piece's bytes, and masks of in-vocabulary characters and byte pairs found within pieces."""

    surfaces: pa.Array
    known_characters: np.ndarray
    spanned_pairs: np.ndarray
    lattice: Lattice

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, by default `DEFAULT_MODEL_FILE` in the TOKENIZER_DIR directory.

        The model must be lossless: it needs byte fallback, a leading space, and no other normalization.
        A unigram model's scores are log probabilities. A BPE model has merge ranks instead, which are
        converted to probabilities using Zipf's law. Its best path decodes to the same text, but may differ
        from the segmentation that applying its merges would produce.
        """
        model = SentencePieceProcessor(
            model_file=path
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        ids = range(model.get_piece_size())
        fallback_bytes = {
            i: int(model.id_to_piece(i)[1:-1], 16) for i in ids if model.is_byte(i)
        }
        probe = "A  ﬁ\n"
        if len(fallback_bytes) < 256 or model.normalize(probe) != f" {probe}".replace(
            " ", SPACE_MARK
        ):
            raise ValueError(
                "The model must have byte fallback and leave text unnormalized"
            )
        control_ids = [i for i in ids if model.is_control(i)]
        special_ids = {
            *fallback_bytes,
            *control_ids,
            *(i for i in ids if model.is_unknown(i) or model.is_unused(i)),
        }
        texts = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in ids
            if i not in special_ids
        }
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.rint(scores)).all():
            ranks = np.arange(1, len(texts) + 1)
            scores[list(texts)] = -np.log(ranks * (1 / ranks).sum())
        scores[list(fallback_bytes)] = scores[list(texts)].min()
        return cls.of(texts, fallback_bytes, scores, control_ids)

    @classmethod
    def of(
        cls,
        texts: dict[int, str],
        fallback_bytes: dict[int, int],
        scores: np.ndarray,
        control_ids: list[int],
    ) -> PieceModel:
        """Build a model from each regular piece's text, each fallback piece's byte, and all log probabilities."""
        encoded = {i: text.encode() for i, text in texts.items()}
        surfaces = (
            encoded
            | {i: bytes([byte]) for i, byte in fallback_bytes.items()}
            | dict.fromkeys(control_ids, b"")
        )
        known_characters = np.zeros(0x110000, bool)
        spanned_pairs = np.zeros(1 << 16, bool)
        known_characters[[ord(text) for text in texts.values() if len(text) == 1]] = (
            True
        )
        spanned_pairs[
            [a << 8 | b for piece in encoded.values() for a, b in pairwise(piece)]
        ] = True
        symbol_strings = {i: piece.decode("latin-1") for i, piece in encoded.items()}
        symbol_strings |= {i: chr(UNKNOWN + byte) for i, byte in fallback_bytes.items()}
        surface_table = [
            surfaces.get(i, UNKNOWN_SURFACE.encode()) for i in range(len(scores) + 1)
        ]
        lattice = Lattice.of(
            symbol_strings, np.rint(scores * SCORE_SCALE).astype(np.int64)
        )
        return cls(
            pa.array(surface_table, pa.large_binary()),
            known_characters,
            spanned_pairs,
            lattice,
        )

    def bytes_of(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.surfaces) - 1
        data, offsets = to_raw_bytes(
            self.surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
            )
        )
        decoded = from_raw_bytes(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        stripped = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), stripped, None)


class Segmenter:
    """Split a batch of texts into units and run the forward pass once per distinct unit."""

    def __init__(self, model: PieceModel, texts: pa.Array):
        data, offsets = to_raw_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.spanned_pairs[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & _is_utf8_start_byte(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = from_raw_bytes(data, boundaries).dictionary_encode()
        self.units = units.indices.to_numpy()
        self.text_offsets = np.searchsorted(boundaries, offsets)

        data, self.unit_offsets = to_raw_bytes(units.dictionary)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = (
            data
            + UNKNOWN
            * ~model.known_characters[code_points][
                np.cumsum(_is_utf8_start_byte(data)) - 1
            ]
        )
        self.lattice = model.lattice
        self.spelling = symbols_to_string(symbols)
        self.forward = self.lattice.forward(symbols, self.unit_offsets)
        self.pieces, self.piece_offsets = self.lattice.best_paths(
            self.forward, self.unit_offsets
        )

        last_positions = self.unit_offsets[1:] - 1
        self.margins = self.forward.margin[last_positions][self.units]
        self.best_scores = np.diff(
            sizes_to_offsets(self.forward.score[last_positions][self.units])[
                self.text_offsets
            ]
        )
        self.pieces_before = sizes_to_offsets(np.diff(self.piece_offsets)[self.units])

    def best_ids(self) -> pa.ListArray:
        flat_ids = (
            to_list_array(self.piece_offsets, self.pieces).take(self.units).flatten()
        )
        return to_list_array(self.pieces_before[self.text_offsets], flat_ids)

    def alternatives(self, text_index: int, n: int) -> list[tuple[float, list]]:
        """Return the score and edits of up to `n` next-best segmentations of a text.

        These can differ from the best only in the `n` units with the smallest margins, since changing any
        other unit costs at least as much as changing one of those. The search is limited to those units.
        """
        first_unit, end_unit = self.text_offsets[text_index : text_index + 2].tolist()
        positions = [
            first_unit + pos
            for pos in _find_smallest_indices(self.margins[first_unit:end_unit], n)
        ]
        lattices, best_path = [], []
        for unit in self.units[positions].tolist():
            start, stop = self.unit_offsets[unit : unit + 2].tolist()
            lattices.append(
                (
                    self.spelling[start:stop],
                    [0, *self.forward.score[start:stop].tolist()],
                )
            )
            best_path.append(
                self.pieces[
                    self.piece_offsets[unit] : self.piece_offsets[unit + 1]
                ].tolist()
            )
        starts = (
            self.pieces_before[positions] - self.pieces_before[first_unit]
        ).tolist()
        other_units_score = self.best_scores.item(text_index) - sum(
            forward_scores[-1] for _, forward_scores in lattices
        )

        def iter_alternatives() -> Iterator[tuple[float, list]]:
            for score, path in self.lattice.n_best(lattices, n + 1):
                if edits := [
                    (start, len(old), new)
                    for start, old, new in zip(starts, best_path, path)
                    if new != old
                ]:
                    yield (other_units_score + score) / SCORE_SCALE, edits

        return list(islice(iter_alternatives(), n))


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _find_smallest_indices(margins: np.ndarray, count: int) -> list[int]:
    """Return the sorted indices of up to `count` smallest finite margins, breaking ties by lowest index."""
    remaining, indices = margins.copy(), []
    while (
        len(indices) < min(count, len(margins))
        and remaining[index := int(remaining.argmin())] < INFINITE_SCORE
    ):
        indices.append(index)
        remaining[index] = INFINITE_SCORE
    return sorted(indices)
