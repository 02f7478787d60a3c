"""Build word shingle sets for measuring document similarity."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    TokenizedBatch,
    to_list_array,
    combine_hashes,
    hash_strings,
    sizes_to_offsets,
    make_text_udf,
)

# Number of 64-bit words in a set's parity bitmap, which has one bit per hash bucket.
PARITY_WORDS = 16


def build_shingle_set(text: Column, width: int, hash_share: float = 1.0) -> Column:
    """Return a struct of the distinct shingle count (`size`), 64-bit hashes (`shingles`) and `parity` bitmap.

    A shingle is `width` consecutive words, with ASCII letters lowercased. A shorter text is one shingle, and
    a text without words has none. If `hash_share` is below 1, only hashes in that fraction of the hash range
    are sampled; `size` still counts them all. `parity` marks the buckets with an odd number of sampled hashes.
    """
    max_hash = np.uint64(min(int(hash_share * 2**64), 2**64 - 1))

    def shingle_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_shingles(
            TokenizedBatch.split(pc.ascii_lower(texts)), width
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][np.diff(offsets) > 0]] = True
        is_sampled = is_first & (hashes <= max_hash)
        sizes = np.diff(sizes_to_offsets(is_first)[offsets])
        hashes = hashes[is_sampled]
        offsets = sizes_to_offsets(is_sampled)[offsets]
        fields = [
            sizes,
            to_list_array(offsets, hashes.view(np.int64)),
            _compute_parity_bitmaps(hashes.view(np.int64), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "shingles", "parity"])

    return make_text_udf(
        shingle_texts, "size long, shingles array<long>, parity array<long>"
    )(text)


def symmetric_difference_lower_bound(parity: Column, other_parity: Column) -> Column:
    """Return a lower bound on the size of the symmetric difference of two shingle sets.

    Each bucket whose parity differs contains at least one shingle that is in only one of the sets.
    """
    return sum(
        F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(PARITY_WORDS)
    )


def _compute_parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    bitmap_offsets = np.arange(len(offsets)) * PARITY_WORDS
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(bitmap_offsets[:-1], np.diff(offsets)) + (hashes >> 6) % PARITY_WORDS,
        1 << hashes % 64,
    )
    return to_list_array(bitmap_offsets, bitmaps)


def _hash_shingles(words: TokenizedBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in document order, and each text's offset into them."""
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    rolling_hashes = word_hashes
    for _ in range(width - 1):
        rolling_hashes = combine_hashes(words.previous(rolling_hashes), word_hashes)
    partial_counts = np.clip(words.counts - 1, 0, width - 1)
    is_complete = np.arange(len(word_hashes)) >= np.repeat(
        words.offsets[:-1] + partial_counts, words.counts
    )
    return rolling_hashes[is_complete], sizes_to_offsets(words.counts - partial_counts)
