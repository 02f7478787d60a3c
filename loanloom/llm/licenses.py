"""Find licence notices in documents, also where they were reflowed, commented out or partly reworded.

The words of all templates go into one suffix automaton. A text is streamed through it for its matching
statistics, and the long matches with each template are chained into spans that cover most of that template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanloom.functions.columns import column
from loanloom.llm.batches import (
    TokenizedBatch,
    from_raw_bytes,
    sizes_to_offsets,
    make_text_udf,
    to_raw_bytes,
)
from loanloom.llm.frames import with_struct_fields
from loanloom.llm.license_templates import TEMPLATES, LicenseTemplate
from loanloom.llm.suffix_automaton import Match, SuffixAutomaton

# Shorter templates require an exact match, since any single word may be significant.
MIN_FUZZY_TEMPLATE_WORDS = 20

_RESULT_SCHEMA = (
    "n_words long, license_spans array<struct<first_word: long, last_word: long, label: string, "
    "is_name: boolean, template: int, first_template_word: int, last_template_word: int, "
    "matched_words: int, coverage: double>>"
)

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


class LicenseSpan(NamedTuple):
    first_word: int
    last_word: int
    label: str
    is_name: bool
    template: int
    first_template_word: int
    last_template_word: int
    matched_words: int
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and `license_spans`, the zero-based word offsets and `coverage` of each template match.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. Matches of at least `min_match`
    words are chained across gaps of up to `max_gap` words in both the text and the template, and a chain is
    accepted if it covers at least `min_coverage` of the template. When notices overlap, the best match is kept,
    with ties going to the earlier template. Names are reported at every occurrence.

    Null and empty texts have no words and no spans. Long texts are never truncated. Rows are scanned
    independently, so duplicate rows get the same result and empty input produces empty output. Other columns
    pass through, including nulls, unless their names collide with the two output columns.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    arrow_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))
    scan_udf = make_text_udf(
        lambda texts: pa.array(scanner.scan(texts), arrow_type), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, scan_udf(column(text_column).cast("string")))


def _tokenize_license_text(texts: pa.Array) -> TokenizedBatch:
    data, offsets = to_raw_bytes(texts)
    return TokenizedBatch.split(
        from_raw_bytes(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.large_string())
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        batch = _tokenize_license_text(
            pa.array([template.text for template in templates], pa.string())
        )
        if not batch.counts.all():
            raise ValueError("Every template needs a word")
        self.templates = templates
        self.vocabulary = batch.vocabulary
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.automaton = SuffixAutomaton(
            [batch.codes[start:end].tolist() for start, end in pairwise(batch.offsets)]
        )
        self.short_starts = [
            tokens[0] for tokens in self.automaton.templates if len(tokens) < min_match
        ]

    def scan(self, texts: pa.Array) -> list[tuple[int, list[LicenseSpan]]]:
        """Return the word count and licence spans of each text."""
        batch = _tokenize_license_text(texts)
        tokens = (
            pc.index_in(batch.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[batch.codes]
        )
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        offsets = batch.offsets.tolist()
        for text_idx, start, end in self._stretches(tokens, batch):
            for match in self.automaton.maximal_matches(
                tokens[start:end].tolist(), self.min_match
            ):
                matches[text_idx].append(
                    match._replace(end=match.end + start - offsets[text_idx])
                )
        return list(zip(batch.counts.tolist(), map(self._spans, matches)))

    def _stretches(
        self, tokens: np.ndarray, batch: TokenizedBatch
    ) -> Iterator[tuple[int, int, int]]:
        """Return the runs of in-vocabulary tokens that could contain a match. Any other token resets the automaton."""
        in_vocab = tokens >= 0
        extends_run = in_vocab & batch.previous(in_vocab)
        starts = np.flatnonzero(in_vocab & ~extends_run)
        ends = np.flatnonzero(in_vocab & ~np.roll(extends_run, -1)) + 1
        short_start_cumsum = sizes_to_offsets(np.isin(tokens, self.short_starts))
        is_candidate = (ends - starts >= self.min_match) | (
            short_start_cumsum[ends] > short_start_cumsum[starts]
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]
        return zip(batch.owners[starts].tolist(), starts.tolist(), ends.tolist())

    def _spans(self, matches: list[Match]) -> list[LicenseSpan]:
        spans = []
        for template_idx, template_matches in groupby(
            sorted(matches), key=lambda match: match.template
        ):
            template, template_len = self.templates[template_idx], len(
                self.automaton.templates[template_idx]
            )
            if template_len < MIN_FUZZY_TEMPLATE_WORDS:
                chains = (
                    (match, match, template_len)
                    for match in template_matches
                    if match.length == template_len
                )
            else:
                chains = _chain_matches(list(template_matches), self.max_gap)
            for first, last, n_matched in chains:
                if n_matched >= self.min_coverage * template_len:
                    text_span = first.end - first.length, last.end - 1
                    template_span = (
                        template_idx,
                        first.template_end - first.length,
                        last.template_end - 1,
                    )
                    metadata = template.label, template.is_name
                    spans.append(
                        LicenseSpan(
                            *text_span,
                            *metadata,
                            *template_span,
                            n_matched,
                            n_matched / template_len,
                        )
                    )
        notices = _resolve_overlapping_notices(
            sorted(span for span in spans if not span.is_name)
        )
        return sorted([span for span in spans if span.is_name] + notices)


def _chain_matches(
    matches: list[Match], max_gap: int
) -> Iterator[tuple[Match, Match, int]]:
    """Return the first match, last match and matched word count of the best chain from each starting match.

    `matches` must belong to one template and be sorted by end offset. Chains advance in both text and template.
    """
    best_chains: list[tuple[int, int]] = []
    for i, match in enumerate(matches):
        candidates = [(match.length, i)]
        for j in reversed(range(i)):
            text_delta = match.end - matches[j].end
            template_delta = match.template_end - matches[j].template_end
            if text_delta > match.length + max_gap:
                break
            if text_delta > 0 and 0 < template_delta <= match.length + max_gap:
                n_matched, first_idx = best_chains[j]
                candidates.append(
                    (
                        n_matched + min(match.length, text_delta, template_delta),
                        first_idx,
                    )
                )
        best_chains.append(max(candidates))
    best_by_start = {
        first_idx: (n_matched, last)
        for (n_matched, first_idx), last in sorted(zip(best_chains, matches))
    }
    return (
        (matches[first_idx], last, n_matched)
        for first_idx, (n_matched, last) in best_by_start.items()
    )


def _resolve_overlapping_notices(notices: list[LicenseSpan]) -> list[LicenseSpan]:
    """Keep the better template match when two notices overlap by more than half of the shorter one."""

    def score_span(span: LicenseSpan) -> tuple[float, int]:
        return span.matched_words * span.coverage, -span.template

    def has_majority_overlap(left: LicenseSpan, right: LicenseSpan) -> bool:
        overlap = (
            min(left.last_word, right.last_word)
            - max(left.first_word, right.first_word)
            + 1
        )
        return 2 * overlap > min(
            span.last_word - span.first_word + 1 for span in (left, right)
        )

    resolved: list[LicenseSpan] = []
    for span in notices:
        while resolved and has_majority_overlap(resolved[-1], span):
            span = max(resolved.pop(), span, key=score_span)
        resolved.append(span)
    return resolved
