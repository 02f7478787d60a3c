"""Remove from each document the blocks of lines that duplicate an earlier document.

Candidate pairs are found by hashing minimal runs: the shortest runs of lines that qualify as a block. Each
pair is aligned with patience diff, and the shared blocks are removed from the later document. A line
produces at most two runs, and each run is paired only with the first document that contains it, so the
number of pairs is linear in the number of lines, regardless of how many duplicates there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.frames import (
    WHITESPACE,
    make_unique_column_name,
    bind_once,
    with_struct_fields,
    working_tables,
)
from loanloom.llm.patience import patience_diff
from loanloom.operators.skew import SALT, find_hot_keys, salted_join, salt_join_inputs
from loanloom.runtime import materialize

_DOCUMENT_KEYS = ["doc", "version"]
_RUN_KEYS = ["hash", "chars"]
_BLOCK_COLUMNS = ["first_line", "last_line", "earlier_id", "earlier_line"]
_RUNS_PER_BATCH = 10_000


def remove_aligned_blocks(
    docs: DataFrame,
    min_block_chars: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of `docs`, removing text blocks that align with a document with a smaller integer id.

    Lines are trimmed, then compared by length and 64-bit hash. A block is a run of lines that are consecutive
    in both documents and total at least `min_block_chars`, so a short line that recurs by chance is kept.
    Blank lines neither break nor start a block; those inside a block are removed with it. Unmatched regions
    are realigned, so moved or repeated blocks are removed too.

    For each line, a document is aligned with the first document containing the shortest block that starts
    there, and likewise for the shortest block that ends there. These cover every longer block, so a line is
    removed if and only if it is in a block found in any earlier document, however frequent its lines are.

    Adds `blocks` (zero-based first and last line, and location in the earlier document), `removed_lines` and
    `removed_chars`, replacing any columns with those names. Blocks may overlap; each line is counted once.

    Null and empty texts are unchanged, and a full duplicate becomes empty. Long texts are not truncated.
    Rows with a null id are excluded from matching. Rows sharing an id, identical or not, are each
    deduplicated against earlier ids and never against each other. Empty input produces an empty result.
    """
    doc_id = column(id_column).cast("long")
    text = column(text_column).cast("string")
    hashed = docs.select(
        doc_id.alias("doc"),
        F.xxhash64(text).alias("version"),
        _hash_lines(text).alias("lines"),
    )
    with working_tables(docs.sparkSession) as persist_result:
        sequences = materialize(
            hashed.dropna(subset="doc").dropDuplicates(_DOCUMENT_KEYS), "line-hashes"
        )
        pairs = materialize(
            _find_candidate_pairs(sequences, min_block_chars), "overlaps"
        )
        blocks = _find_aligned_blocks(sequences, pairs, min_block_chars)
        blocks_agg = F.sort_array(F.collect_set(F.struct(*_BLOCK_COLUMNS))).alias(
            "blocks"
        )
        doc_blocks = persist_result(
            blocks.groupBy(*_DOCUMENT_KEYS).agg(blocks_agg), "aligned-blocks"
        )

    aliases = [make_unique_column_name(docs, name) for name in doc_blocks.columns]
    doc_col, version_col, blocks_col = map(F.col, aliases)
    joined = docs.join(
        doc_blocks.toDF(*aliases),
        (doc_id == doc_col) & (F.xxhash64(text) == version_col),
        "left",
    )
    return with_struct_fields(
        joined, _strip_blocks(text, blocks_col, text_column)
    ).drop(*aliases)


def _hash_lines(text: Column) -> Column:
    """Return the line number, hash and length of each non-blank line."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return F.filter(
        F.transform(trimmed, to_line_struct), lambda line: line["chars"] > 0
    )


def _find_candidate_pairs(sequences: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each document with every `earlier_id` it should be aligned with."""
    runs = materialize(_hash_runs(sequences, min_block_chars), "run-hashes")
    run_stats = runs.groupBy(*_RUN_KEYS).agg(
        F.min("doc").alias("earlier_id"),
        F.max("doc").alias("last_id"),
        F.count("*").alias("count"),
    )
    shared_runs = materialize(
        run_stats.filter("earlier_id < last_id").drop("last_id"), "shared-runs"
    )
    duplicate_runs = salted_join(
        runs, shared_runs, _RUN_KEYS, ["doc"], counts=shared_runs
    ).filter("earlier_id < doc")
    return duplicate_runs.select(*_DOCUMENT_KEYS, "earlier_id").distinct()


def _hash_runs(sequences: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the hash and character count of each distinct minimal run in each document."""
    schema = pa.schema(
        {
            "doc": pa.int64(),
            "version": pa.int64(),
            "hashes": pa.list_(pa.int64()),
            "chars": pa.int64(),
        }
    )

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEYS))
            rows = (
                (doc_id, version, run, sum(lines.chars[start : start + len(run)]))
                for (doc_id, version), lines in zip(
                    keys, _LineSequence.of(batch["lines"], min_block_chars)
                )
                for run, start in lines.run_starts.items()
            )
            while chunk := list(islice(rows, _RUNS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema)

    runs = sequences.mapInArrow(
        extract_runs, "doc long, version long, hashes array<long>, chars long"
    )
    return runs.select(*_DOCUMENT_KEYS, F.xxhash64("hashes").alias("hash"), "chars")


def _find_aligned_blocks(
    sequences: DataFrame, pairs: DataFrame, min_block_chars: int
) -> DataFrame:
    """Align each candidate pair and return the shared blocks.

    An earlier document is sent once per salt bucket, regardless of how many documents are paired with it,
    and is sorted directly ahead of them.
    """
    output_columns = [*_DOCUMENT_KEYS, *_BLOCK_COLUMNS]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, earlier_versions = None, []
        for batch in batches:
            rows, keys = [], zip(
                *(
                    batch[name].to_pylist()
                    for name in ("earlier_id", SALT, *_DOCUMENT_KEYS)
                )
            )
            for (earlier_id, salt, doc_id, version), lines in zip(
                keys, _LineSequence.of(batch["lines"], min_block_chars)
            ):
                if (earlier_id, salt) != current_key:
                    current_key = (earlier_id, salt)
                    earlier_versions = []
                if doc_id is None:
                    earlier_versions.append(lines)
                    continue
                for earlier_version in earlier_versions:
                    blocks = lines.blocks_shared_with(earlier_version)
                    rows += [
                        (doc_id, version, first, last, earlier_id, earlier_line)
                        for first, last, earlier_line in blocks
                    ]
            if rows:
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*rows)],
                    output_columns,
                )

    pair_counts = pairs.groupBy("earlier_id").count()
    earlier = sequences.select(F.col("doc").alias("earlier_id"), "lines").join(
        pair_counts, "earlier_id", "semi"
    )
    hot_keys = find_hot_keys(pair_counts, ["earlier_id"])
    later, earlier = salt_join_inputs(
        pairs.join(sequences, _DOCUMENT_KEYS),
        earlier,
        hot_keys,
        ["earlier_id"],
        ["doc"],
    )
    partitioned = later.unionByName(earlier, allowMissingColumns=True).repartition(
        "earlier_id", SALT
    )
    ordered = partitioned.sortWithinPartitions(
        "earlier_id", SALT, F.asc_nulls_first("doc")
    )
    return ordered.mapInArrow(
        align_partition, ", ".join(f"{name} long" for name in output_columns)
    )


@dataclass
class _LineSequence:
    """The non-blank lines of one document, and the minimum block size in characters."""

    numbers: list[int]
    hashes: list[int]
    chars: list[int]
    min_chars: int

    @classmethod
    def of(cls, documents: pa.ListArray, min_chars: int) -> Iterator[_LineSequence]:
        fields = [field.to_numpy() for field in documents.values.flatten()]
        for start, end in pairwise(documents.offsets.to_pylist()):
            yield cls(*(field[start:end].tolist() for field in fields), min_chars)

    @cached_property
    def places(self) -> dict[int, list[int]]:
        positions_by_hash: dict[int, list[int]] = {}
        for pos, line_hash in enumerate(self.hashes):
            positions_by_hash.setdefault(line_hash, []).append(pos)
        return positions_by_hash

    @cached_property
    def neighbours(self) -> Counter[tuple[int, int]]:
        """The count of each bigram (pair of consecutive line hashes)."""
        return Counter(pairwise(self.hashes))

    @cached_property
    def shortest_runs(self) -> list[tuple[int, int]]:
        """The (start, end) of the shortest runs of at least `min_chars` that start or end at each line."""
        offsets = list(accumulate(self.chars, initial=0))
        num_lines = len(self.chars)
        forward = {
            (a, bisect_left(offsets, offsets[a] + self.min_chars, a + 1))
            for a in range(num_lines)
        }
        backward = {
            (bisect_right(offsets, offsets[b] - self.min_chars, 0, b) - 1, b)
            for b in range(1, num_lines + 1)
        }
        return sorted(
            (a, b) for a, b in forward | backward if a >= 0 and b <= num_lines
        )

    @cached_property
    def run_starts(self) -> dict[tuple[int, ...], int]:
        """The start of each minimal run's first occurrence, keyed by its line hashes."""
        return {
            tuple(self.hashes[start:end]): start
            for start, end in reversed(self.shortest_runs)
        }

    def blocks_shared_with(
        self, earlier: _LineSequence
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the first and last line number of each shared block, and its first line number in `earlier`."""
        aligned = list(self._aligned(earlier))
        for start, end, earlier_start in [
            *aligned,
            *self._passed_over(earlier, aligned),
        ]:
            yield self.numbers[start], self.numbers[end - 1], earlier.numbers[
                earlier_start
            ]

    def _aligned(self, earlier: _LineSequence) -> Iterator[tuple[int, int, int]]:
        """Yield the start and end of each aligned block, and its start in `earlier`.

        Alignment preserves order, so it misses moved or repeated blocks. Each unmatched span is therefore
        realigned separately, with results cached so that identical spans are aligned only once.
        """
        align = cache(earlier.runs_aligned_with)
        regions = [(0, len(self.hashes))]
        while regions:
            start, end = region = regions.pop()
            boundaries = [start]
            for offset, length, earlier_start in align(tuple(self.hashes[start:end])):
                block_start = start + offset
                block_end = start + offset + length
                if sum(self.chars[block_start:block_end]) >= self.min_chars:
                    yield block_start, block_end, earlier_start
                    boundaries += [block_start, block_end]
            for gap in map(range, boundaries[::2], [*boundaries[1::2], end]):
                spans = [
                    (a, b) for a, b in self._stretches(gap, earlier) if (a, b) != region
                ]
                regions += [
                    (a, b) for a, b in spans if sum(self.chars[a:b]) >= self.min_chars
                ]

    def _passed_over(
        self, earlier: _LineSequence, aligned: list[tuple[int, int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, start in `earlier`) for shared blocks covering the lines that `aligned` missed.

        Alignment matches each line to only one position. When lines repeat, that may be the wrong position,
        or the line may belong to two blocks.
        """
        unmatched = {
            pos
            for pos, line_hash in enumerate(self.hashes)
            if line_hash in earlier.places
        }
        unmatched.difference_update(*(range(start, end) for start, end, _ in aligned))
        if not unmatched:
            return
        for start, end in self.shortest_runs:
            earlier_start = earlier.run_starts.get(tuple(self.hashes[start:end]))
            if earlier_start is None or unmatched.isdisjoint(range(start, end)):
                continue
            earlier_end = earlier_start + end - start
            while end in unmatched and earlier.hashes[
                earlier_end : earlier_end + 1
            ] == [self.hashes[end]]:
                end, earlier_end = end + 1, earlier_end + 1
            unmatched.difference_update(range(start, end))
            yield start, end, earlier_start

    def runs_aligned_with(self, later: tuple[int, ...]) -> list[tuple[int, int, int]]:
        """Return (start in `later`, length, start in this document) for each contiguous patience diff match.

        Only this document's shared lines and their neighbours are diffed, so the cost is independent of its length.
        """
        shared_positions = (
            pos for line_hash in set(later) for pos in self.places.get(line_hash, ())
        )
        candidates = sorted(
            {i for pos in shared_positions for i in (pos - 1, pos, pos + 1)}
            - {-1, len(self.hashes)}
        )
        matches = [
            (i, candidates[j])
            for i, j in patience_diff(later, [self.hashes[pos] for pos in candidates])
        ]
        contiguous_groups = groupby(
            enumerate(matches), key=lambda item: [pos - item[0] for pos in item[1]]
        )
        runs = ([match for _, match in run] for _, run in contiguous_groups)
        return [(run[0][0], len(run), run[0][1]) for run in runs]

    def _stretches(self, gap: range, earlier: _LineSequence) -> list[list[int]]:
        """Return the [start, end] spans in `gap` whose lines occur in `earlier`, within its bigram counts."""
        spans, bigram_counts = [], Counter()
        for pos in (pos for pos in gap if self.hashes[pos] in earlier.places):
            bigram = self.hashes[pos - 1], self.hashes[pos]
            if (
                spans
                and spans[-1][1] == pos
                and bigram_counts[bigram] < earlier.neighbours[bigram]
            ):
                spans[-1][1] += 1
                bigram_counts[bigram] += 1
            else:
                spans.append([pos, pos + 1])
                bigram_counts.clear()
        return spans


def _strip_blocks(text: Column, blocks: Column, text_column: str) -> Column:
    blocks_or_empty = F.coalesce(blocks, F.array())
    removed = F.flatten(
        F.transform(
            blocks_or_empty,
            lambda block: F.sequence(block["first_line"], block["last_line"]),
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed.cast("array<int>")
        )
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    cleaned = F.when(blocks.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    removed_chars = F.when(blocks.isNull(), 0).otherwise(
        F.length(text) - F.length(cleaned)
    )
    return F.struct(
        cleaned.alias(text_column),
        blocks_or_empty.alias("blocks"),
        F.size(F.array_distinct(removed)).cast("long").alias("removed_lines"),
        removed_chars.cast("long").alias("removed_chars"),
    )
