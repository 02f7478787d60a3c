"""Label documents as good or bad using weak supervision, without hand-labeled data.

Overlapping labeling functions vote on each text. Expectation-maximization estimates the accuracy
of each function from their agreement across the corpus (Dawid and Skene, 1979).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import TokenizedBatch, combine_hashes, make_text_udf

GOOD, ABSTAIN, BAD = 1, 0, -1

# The label model collects one count per vote pattern to the driver: up to 3 ** n for n labeling functions.
MAX_LABELING_FUNCTIONS = 12

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with was on as "
    "der die und den von zu das mit des ein für im "
    "de la le et les un une du en que est pour "
    "el y los del las se por con para una"
).split()

# RE2 patterns for word-level signals.
WORD_SIGNAL_PATTERNS = {
    "with_symbol": r"[#*$%&|<>^~{}\\]",
    "with_mark_run": r"[!?#*$%&=_]{2}",
    "in_capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "without_letter": r"^\PL+$",
    "plain": r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$",
}
SIGNALS = (
    *WORD_SIGNAL_PATTERNS,
    "function_word",
    "same_as_previous",
    "in_repeated_phrase",
)


@dataclass(frozen=True)
class LabelingFunction:
    """Votes on the fraction of words matching `signal`, abstaining between its thresholds and on short texts."""

    signal: str
    good_from: float
    bad_from: float
    fewest_words: int = 10

    def vote(self, signals: Column) -> Column:
        scaled_signal = (signals[self.signal] - self.good_from) / (
            self.bad_from - self.good_from
        )
        too_short = signals["n_words"] < self.fewest_words
        return (
            F.when(too_short, ABSTAIN)
            .when(scaled_signal <= 0, GOOD)
            .when(scaled_signal >= 1, BAD)
            .otherwise(ABSTAIN)
        )


LABELING_FUNCTIONS = (
    LabelingFunction("with_symbol", good_from=0.03, bad_from=0.2),
    LabelingFunction("with_mark_run", good_from=0.02, bad_from=0.15),
    LabelingFunction("in_capitals", good_from=0.1, bad_from=0.4),
    LabelingFunction("without_letter", good_from=0.1, bad_from=0.25),
    LabelingFunction("plain", good_from=0.85, bad_from=0.7),
    LabelingFunction("function_word", good_from=0.1, bad_from=0.03, fewest_words=50),
    LabelingFunction("same_as_previous", good_from=0.05, bad_from=0.3),
    LabelingFunction("in_repeated_phrase", good_from=0.2, bad_from=0.45),
)


def flag_repeated_trigrams(batch: TokenizedBatch) -> np.ndarray:
    """Flag each word that ends a trigram seen earlier in the same text."""
    token_ids = batch.codes.astype(np.uint64) + np.uint64(1)
    trigram_hashes = batch.owners.astype(np.uint64) + np.uint64(1)
    for _ in range(3):
        trigram_hashes = combine_hashes(trigram_hashes, token_ids)
        token_ids = batch.previous(token_ids)
    return pd.Index(trigram_hashes).duplicated()


def _compute_signals(texts: pa.Array) -> pa.Array:
    batch = TokenizedBatch.split(texts)
    vocab_masks = {
        name: pc.match_substring_regex(batch.vocabulary, pattern)
        for name, pattern in WORD_SIGNAL_PATTERNS.items()
    }
    vocab_masks["function_word"] = pc.is_in(
        pc.utf8_lower(batch.vocabulary), pa.array(FUNCTION_WORDS)
    )
    token_masks = {
        name: mask.to_numpy(zero_copy_only=False)[batch.codes]
        for name, mask in vocab_masks.items()
    }
    token_masks["same_as_previous"] = batch.codes + 1 == batch.previous(batch.codes + 1)
    token_masks["in_repeated_phrase"] = flag_repeated_trigrams(batch)
    fractions = [
        batch.sum_by_text(token_masks[name]) / np.maximum(batch.counts, 1)
        for name in SIGNALS
    ]
    return pa.StructArray.from_arrays([batch.counts, *fractions], ["n_words", *SIGNALS])


def with_votes(
    texts: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
) -> DataFrame:
    """Add a `votes` array with each labeling function's vote (GOOD, BAD or ABSTAIN) on the full `text`."""
    signals_udf = make_text_udf(
        _compute_signals,
        ", ".join(["n_words long", *(f"{name} double" for name in SIGNALS)]),
    )
    votes = F.array(*(lf.vote(F.col("votes")) for lf in labeling_functions))
    return texts.withColumn("votes", signals_udf(F.col("text"))).withColumn(
        "votes", votes
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeling function's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, votes_df: DataFrame, num_labeling_functions: int, iterations: int = 200
    ) -> LabelModel:
        """Fit the model to the `votes` column, assuming votes are independent given the true label."""
        if num_labeling_functions > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"At most {MAX_LABELING_FUNCTIONS} labellers are supported"
            )
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, num_labeling_functions
        )
        counts = np.array([count for _, count in pattern_counts], float)
        # Each labeling function detects only one kind of defect, so BAD votes initially outweigh GOOD votes.
        posterior = 0.2 ** (votes == BAD).sum(axis=1)
        for _ in range(iterations):
            model = cls._most_likely(
                votes, counts * posterior, counts * (1 - posterior)
            )
            prior, good_vote_weights, bad_vote_weights = model._evidence()
            posterior = sigmoid(
                prior
                + (votes == GOOD) @ good_vote_weights
                + (votes == BAD) @ bad_vote_weights
            )
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
    ) -> LabelModel:
        """Run the M-step. Pseudocounts keep the estimates defined when the corpus is tiny or has no bad texts."""
        has_vote = votes != ABSTAIN
        return cls(
            good_share=(good_counts.sum() + 3)
            / (good_counts.sum() + bad_counts.sum() + 4),
            accuracy_on_good=(good_counts @ (votes == GOOD) + 9.9)
            / (good_counts @ has_vote + 10),
            accuracy_on_bad=(bad_counts @ (votes == BAD) + 1)
            / (bad_counts @ has_vote + 2),
        )

    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and the log-likelihood ratios of GOOD and BAD votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good given its votes."""
        log_odds, good_vote_weights, bad_vote_weights = self._evidence()
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_vote_weights.tolist(), bad_vote_weights.tolist())
        ):
            log_odds += (
                F.when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0)
            )
        return 1 / (1 + F.exp(-log_odds))
