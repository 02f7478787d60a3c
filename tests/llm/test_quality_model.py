import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.llm.jobs import read_table
from loanloom.llm.quality_model import QualityModel, classify_quality
from loanloom.llm.weak_labels import (
    BAD,
    GOOD,
    LABELING_FUNCTIONS,
    LabelModel,
    with_votes,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    prose,
    with_clashing_columns,
    make_words,
)
from tests.support import table, collect_sorted_tuples, values

# Synthetic low-quality texts, keyed by the signal each one triggers.
LOW_QUALITY_TEXTS = {
    "with_symbol": " ".join(f"{word}###" for word in make_words(1, 80)),
    "in_capitals": " ".join(f"{word.upper()}!!" for word in make_words(2, 80)),
    "without_letter": " | ".join(make_words(3, 80)),
    "same_as_previous": "echo " * 80,
}


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return QualityModel.fit(read_table(spark, medium_dir))


def test_labeling_functions_accept_prose_and_reject_matching_low_quality_text(spark):
    votes = dict(
        with_votes(make_documents(spark, [prose(1), *LOW_QUALITY_TEXTS.values()]))
        .select("text", "votes")
        .collect()
    )
    signals = [labeling_function.signal for labeling_function in LABELING_FUNCTIONS]
    assert set(votes[prose(1)]) == {GOOD}
    assert all(
        votes[text][signals.index(signal)] == BAD
        for signal, text in LOW_QUALITY_TEXTS.items()
    )


def test_expectation_maximization_recovers_true_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.95, 0.55])
    accuracy_on_bad = np.array([0.6, 0.9, 0.75, 0.4, 0.5])
    true_labels = np.where(rng.random((30_000, 1)) < 0.75, GOOD, BAD)
    is_correct = rng.random((30_000, 5)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((30_000, 5)) < 0.8
    )
    votes_df = table(spark, "votes array<int>", *votes.tolist())
    label_model = LabelModel.fit(votes_df, 5)
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    posterior = np.array(
        values(votes_df.select(label_model.posterior(F.col("votes")).alias("p")), "p")
    )
    is_good = true_labels[:, 0] == GOOD
    assert np.mean((posterior > 0.5) == is_good) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good
    )


def test_accuracy_on_held_out_labels(spark, model, large_dir):
    classified_df = model.classify(
        read_table(spark, large_dir).join(
            read_table(spark, large_dir, "labels"), "doc_id"
        )
    )
    keep_rates = dict(
        classified_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.03


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    trailing_noise_text = prose(3, 200) + "\n" + LOW_QUALITY_TEXTS["with_symbol"] * 4000
    rows = [
        (None, prose(1)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose(2)),
        (4, prose(2)),
        (5, trailing_noise_text),
    ]
    classified_df = model.classify(
        with_clashing_columns(
            table(spark, DOCS_SCHEMA, *rows), "KEPT", "_result", "votes"
        )
    )
    assert collect_sorted_tuples(classified_df.select("doc_id", "kept", "_result")) == [
        (doc_id, doc_id in (None, 4), "_result") for doc_id, _ in rows
    ]


def test_score_threshold_is_inclusive(spark, model):
    docs_df = make_documents(spark, [LOW_QUALITY_TEXTS["in_capitals"]])
    assert (
        model.classify(docs_df, threshold=model.classify(docs_df).first().quality_score)
        .first()
        .kept
    )


def test_keeps_entire_clean_corpus_and_fit_is_independent_of_partitioning(spark):
    docs_df = make_documents(spark, map(prose, range(300)))
    baseline_model, repartitioned_model = (
        QualityModel.fit(df, sample_size=100)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
    assert all(values(baseline_model.classify(docs_df), "kept"))


def test_handles_empty_input(spark):
    assert classify_quality(table(spark, DOCS_SCHEMA)).isEmpty()
