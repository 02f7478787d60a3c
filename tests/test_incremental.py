"""Tests for incremental feed merges and model retraining on new outcomes."""

from dataclasses import replace

import pandas as pd
import pytest

from loanloom.ml.registry import ModelRegistry
from loanloom.plans import (
    bureau_history,
    bureau_history_sql,
    incremental,
    incremental_sql,
)
from loanloom.plans.portfolio import Portfolio
from loanloom.runtime import settings
from loanloom.streaming.jobs import stream_score_applications
from tests.support import (
    assert_same_rows,
    query_duckdb,
    pairwise_auc,
    table,
    collect_sorted_tuples,
)


def test_upsert_is_independent_of_batch_order_and_replay_rewrites_no_files(
    spark, medium_dir, warehouse, tmp_path
):
    portfolio = Portfolio(spark, medium_dir)
    feed_df = portfolio.raw("application_feed")
    target_table = incremental.open_applications(portfolio, warehouse)
    for batch_filter in (
        "submitted_ts >= '2025-04-10'",
        "event_id % 2 = 0",
        "false",
        "event_id % 2 = 1",
    ):
        incremental.merge_feed(target_table, feed_df.where(batch_filter))
    files_before = set(tmp_path.rglob("*.parquet"))
    replayed_df = incremental.upsert_applications(spark, medium_dir, warehouse)
    assert_same_rows(
        replayed_df, query_duckdb(medium_dir, incremental_sql.MERGED_APPLICATIONS)
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_refresh_segment_risk_is_idempotent(spark, small_dir, warehouse):
    first_result = incremental.refresh_segment_risk(
        spark, small_dir, warehouse
    ).toArrow()
    assert_same_rows(
        incremental.refresh_segment_risk(spark, small_dir, warehouse), first_result
    )


def test_retraining_keeps_model_with_higher_auc_on_shared_holdout(
    spark, medium_dir, warehouse
):
    registry = ModelRegistry(warehouse)
    champion, challenger = sorted(
        incremental.retrain_on_new_outcomes(spark, medium_dir, warehouse).collect()
    )
    assert (
        challenger.is_kept
        == (challenger.roc_auc_percent > champion.roc_auc_percent)
        != champion.is_kept
    )
    assert registry.version_in_use() == (2 if challenger.is_kept else 1)
    assert (
        len(
            {row.true_positives + row.false_negatives for row in (champion, challenger)}
        )
        == 1
    )
    assert set(collect_sorted_tuples(registry.load(1).split)) < set(
        collect_sorted_tuples(registry.load(2).split)
    )

    scorer = registry.load(2)
    inverted_model = replace(
        scorer.model, coefficients=[-value for value in scorer.model.coefficients]
    )
    registry.save(replace(scorer, model=inverted_model))
    applications_df = incremental.upsert_applications(spark, medium_dir, warehouse)
    comparison_df = incremental.retrain(warehouse, applications_df).select(
        "model_version", "is_kept"
    )
    assert collect_sorted_tuples(comparison_df) == [(3, False), (4, True)]

    rerun_comparison_df = incremental.retrain(warehouse, applications_df).select(
        "model_version", "is_kept"
    )
    assert collect_sorted_tuples(rerun_comparison_df) == [(4, True), (5, False)]
    assert registry.version_in_use() == 4


def test_bureau_extract_merge_is_independent_of_batching_and_idempotent(
    spark, medium_dir, warehouse, tmp_path
):
    portfolio = Portfolio(spark, medium_dir)
    lines_df = portfolio.raw("bureau_csv_lines")
    history_table = bureau_history.open_history(portfolio, warehouse)
    for batch_filter in ("file_id % 2 = 1", "true"):
        bureau_history.merge_extracts(
            history_table, lines_df.where(batch_filter), warehouse
        )
    files_before = set(tmp_path.glob("warehouse/serving/**/*.parquet"))
    replayed_df = bureau_history.refresh_bureau_history(spark, medium_dir, warehouse)
    assert_same_rows(
        replayed_df,
        query_duckdb(medium_dir, bureau_history_sql.REFRESHED_BUREAU_HISTORY),
    )
    assert set(tmp_path.glob("warehouse/serving/**/*.parquet")) == files_before
    assert (
        warehouse.silver.read_table("silver_bureau").count()
        == history_table.read().count()
    )

    # Merge a deliberately malformed extract to check that its rows are quarantined.
    bad_rows = (
        (-1, line_no, text)
        for line_no, text in enumerate(["sk_id_bureau,sk_id_curr", "1,", "1,x", "1"], 1)
    )
    extract_df = table(spark, "file_id long, line_no int, line_text string", *bad_rows)
    bureau_history.merge_extracts(history_table, extract_df, warehouse)
    rejected_df = (
        warehouse.serving.read_table(bureau_history.QUARANTINE)
        .where("file_id = -1")
        .drop("file_id")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (2, "missing_id", "1,"),
        (3, "bad_value", "1,x"),
        (4, "bad_shape", "1"),
    ]


def test_monitoring_compares_first_streamed_score_with_latest_outcome(
    spark, medium_dir, warehouse
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        report = {
            row[0]: row[1:]
            for row in incremental.monitor_model_outcomes(
                spark, medium_dir, warehouse
            ).collect()
        }
    scores = (
        stream_score_applications(spark, medium_dir, warehouse)
        .drop("sk_id_curr")
        .toArrow()
        .to_pandas()
    )
    feed, existing = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("application_feed", "application")
    )
    events = (
        feed[~feed.sk_id_curr.isin(existing.sk_id_curr)]
        .merge(scores)
        .sort_values(["submitted_ts", "event_id"])
    )
    customers = events.groupby("sk_id_curr").agg(
        at=("submitted_ts", "first"),
        p=("default_probability", "first"),
        outcome=("target", "last"),
    )
    weekly_cohorts = customers.groupby(
        customers["at"].map(lambda ts: (ts - pd.Timedelta(days=ts.weekday())).date())
    )
    assert set(report) == set(weekly_cohorts.groups)
    for week, cohort in weekly_cohorts:
        labelled = cohort.dropna()
        defaults, flagged, tp = (
            labelled.outcome.sum(),
            (labelled.p > 0.5).sum(),
            labelled.outcome[labelled.p > 0.5].sum(),
        )
        rates = [
            100 * tp / denominator if denominator else 0
            for denominator in (flagged, defaults)
        ]
        auc = (
            pairwise_auc(labelled.outcome, labelled.p)
            if labelled.outcome.nunique() == 2
            else None
        )
        mean = labelled.p.mean() if len(labelled) else None
        assert report[week] == pytest.approx(
            (len(cohort), len(labelled), defaults, mean, flagged, tp, *rates, auc)
        )
