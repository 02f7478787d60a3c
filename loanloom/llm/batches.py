"""Working on many texts at once inside a task, with Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Working arrays take some thirty times the size of their texts, so a batch is handled in slices.
SLICE_BYTES = 2 << 20

# An odd number with evenly mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """A column function that gives whole texts or byte strings to `function`, a slice of a batch at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in slices(texts)])

    # The result is repeatable. Saying otherwise stops Catalyst from computing it again for a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of about `SLICE_BYTES` each. No text is cut."""
    part = (
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // SLICE_BYTES
    )
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]):
        yield texts[start:end]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts. A null text is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings of `data` that lie between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair."""
    mixed = first * HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32))) + second


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of some texts, end to end, as `codes` into the `vocabulary` of these texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedBatch:
        """Cut at ASCII white space. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the place of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per word for each text."""
        sums = np.zeros(len(self.counts))
        filled = self.counts > 0
        sums[filled] = np.add.reduceat(values, self.offsets[:-1][filled], dtype=float)
        return sums

    def previous(self, values: np.ndarray) -> np.ndarray:
        """For each word, the value of the word before it in the same text, or 0 for a first word."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = 0
        return shifted
