"""A linear quality scorer over hashed features, trained on the posterior labels of `weak_labels`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedBatch,
    combine_hashes,
    hash_strings,
    make_text_udf,
    slices,
)
from loanloom.llm.frames import WORD_PATTERN, with_struct_fields, working_tables
from loanloom.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    flag_repeated_trigrams,
    sigmoid,
    with_votes,
)
from loanloom.runtime import materialize

FEATURE_BITS = 18
# A word shape has one placeholder per run of uppercase letters, other letters, digits, or 2+ punctuation/symbols.
WORD_SHAPE_REPLACEMENTS = {
    r"[\p{Ll}\p{Lo}\pM]+": "a",
    r"\p{Lu}+": "A",
    r"\pN+": "0",
    r"[\pP\pS]{2,}": "#",
}

# SGD runs on the sample's partitions in parallel, and their weights are averaged after each epoch.
NUM_TRAINING_PARTITIONS = 8
EPOCHS = 4
STEPS_PER_EPOCH = 200
MINI_BATCH_SIZE = 32
LEARNING_RATE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression quality classifier and the label model that produced its training labels.

    `weights` holds one weight per hashed feature, followed by the intercept. A feature's value is the
    fraction of a text's words that have it. The intercept is fixed at the prior log odds of a high-quality
    text, so a text with little evidence scores near the prior.
    """

    weights: np.ndarray
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        sample_size: int = 16_000,
        seed: int = 0,
        text_column: str = "text",
    ) -> QualityModel:
        """Estimate labeling function accuracies on all of `docs`, then train the classifier on a sample.

        The sample holds at most `sample_size` distinct texts, selected by a seeded hash, so the model does
        not depend on row order or partitioning. Texts without words are excluded. If no texts remain, the
        model accepts every text that contains a word.
        """
        texts = docs.select(column(text_column).cast("string").alias("text")).filter(
            F.col("text").rlike(WORD_PATTERN)
        )
        with working_tables(docs.sparkSession):
            votes = materialize(
                with_votes(texts, labeling_functions).select("votes"), "votes"
            )
            label_model = LabelModel.fit(votes, len(labeling_functions))
            sample = with_votes(
                _sample_training_texts(texts, votes.count(), sample_size, seed),
                labeling_functions,
            )
            train_df = materialize(
                sample.withColumn("label", label_model.posterior(F.col("votes"))),
                "sample",
            )
            weights = np.zeros(2**FEATURE_BITS + 1, np.float32)
            weights[-1] = np.log(label_model.good_share / (1 - label_model.good_share))
            for epoch in range(EPOCHS):
                weights = _train_epoch(train_df, weights, (seed, epoch))
        return cls(weights, label_model)

    def classify(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add `quality_score`, the probability that the full text is high quality, and a `kept` flag.

        `kept` is true for scores at or above `threshold`. Null texts and texts without words score 0. Rows
        are scored independently, so duplicates get the same result and empty input stays empty. Existing
        columns with either name are overwritten; all others pass through unchanged, including nulls.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_texts(texts: pa.Array) -> pa.Array:
            words = TokenizedBatch.split(texts)
            weight_sums = words.sum_by_text(
                broadcast_weights.value[_extract_features(words)].sum(axis=0)
            )
            log_odds = broadcast_weights.value[-1] + weight_sums / np.maximum(
                words.counts, 1
            )
            scores = np.where(words.counts > 0, sigmoid(log_odds), 0.0)
            return pa.StructArray.from_arrays(
                [scores, scores >= threshold], ["quality_score", "kept"]
            )

        score_udf = make_text_udf(score_texts, "quality_score double, kept boolean")
        return with_struct_fields(docs, score_udf(column(text_column).cast("string")))


def classify_quality(
    docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Fit a `QualityModel` to `docs` and classify them with it."""
    return QualityModel.fit(docs, text_column=text_column).classify(
        docs, threshold, text_column
    )


def _extract_features(words: TokenizedBatch) -> np.ndarray:
    """Return hashed feature indices of shape (3, n_words): unigram, word shape bigram and repetition."""
    shapes = words.vocabulary
    for pattern, replacement in WORD_SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    repetition = (
        1
        + (word_hashes == words.previous(word_hashes))
        + 2 * flag_repeated_trigrams(words)
    )
    hashes = [
        word_hashes,
        combine_hashes(shape_hashes, words.previous(shape_hashes)),
        repetition.astype(np.uint64),
    ]
    return (
        (np.stack(hashes) * HASH_MULTIPLIER) >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int32)


def _sample_training_texts(
    texts: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` distinct texts, adding a training partition (`part`) and row index (`place`)."""
    text_hash = F.xxhash64(F.lit(seed), "text")
    sampled = texts.filter(
        text_hash / 2.0**64 + 0.5 <= sample_size / max(row_count, 1)
    ).distinct()
    row_index = (
        F.row_number().over(Window.partitionBy("part").orderBy(text_hash, "text")) - 1
    )
    indexed = sampled.withColumn(
        "part", F.pmod(text_hash, F.lit(NUM_TRAINING_PARTITIONS))
    ).withColumn("place", row_index)
    return indexed.filter(
        F.col("place") * NUM_TRAINING_PARTITIONS + F.col("part") < sample_size
    )


def _train_epoch(
    train_df: DataFrame, initial_weights: np.ndarray, seed: tuple[int, int]
) -> np.ndarray:
    """Run one epoch of SGD per partition to reduce log loss on the soft labels, and average the weights."""

    def train_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("place")
        features, word_counts = [], []
        for words in map(
            TokenizedBatch.split, slices(partition["text"].combine_chunks())
        ):
            features += [
                indices.ravel()
                for indices in np.split(
                    _extract_features(words), words.offsets[1:-1], axis=1
                )
            ]
            word_counts += words.counts.tolist()
        labels = partition["label"].to_numpy()
        inverse_lengths = 1 / np.array(word_counts)
        weights = initial_weights.astype(float)
        for batch_indices in np.random.default_rng(seed).integers(
            len(partition), size=(STEPS_PER_EPOCH, MINI_BATCH_SIZE)
        ):
            feature_indices = np.concatenate([features[i] for i in batch_indices])
            row_indices = np.repeat(
                np.arange(MINI_BATCH_SIZE), [len(features[i]) for i in batch_indices]
            )
            log_odds = (
                weights[-1]
                + np.bincount(row_indices, weights[feature_indices])
                * inverse_lengths[batch_indices]
            )
            updates = (
                (sigmoid(log_odds) - labels[batch_indices])
                * LEARNING_RATE
                / MINI_BATCH_SIZE
            )
            weights -= np.bincount(
                feature_indices,
                (updates * inverse_lengths[batch_indices])[row_indices],
                len(weights),
            )
        return pa.table(
            {
                "part": partition["part"][:1],
                "texts": [len(partition)],
                "weights": [weights.tobytes()],
            }
        )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if results := sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        ):
            _, sizes, weights = zip(*results)
            mean_weights = np.average(list(map(np.frombuffer, weights)), 0, sizes)
            yield pa.record_batch(
                {"weights": [mean_weights.astype(np.float32).tobytes()]}
            )

    partition_weights = train_df.groupBy("part").applyInArrow(
        train_partition, "part long, texts long, weights binary"
    )
    averaged_rows = (
        partition_weights.repartition(1)
        .mapInArrow(average_weights, "weights binary")
        .collect()
    )
    return (
        np.frombuffer(averaged_rows[0].weights, np.float32)
        if averaged_rows
        else initial_weights
    )
