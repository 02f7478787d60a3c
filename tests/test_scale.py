"""Tests for cluster scalability: efficient query plans, skew handling and shared scratch storage."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.operators import csv_extracts, frames, history, imputation, marts, star
from loanloom.operators.cleaning import dedup_rows
from loanloom.operators.frames import prefilter_for_join
from loanloom.operators.skew import salted_join
from loanloom.operators.table_cleaning import clean_table
from loanloom.plans import gold, profiles, silver
from loanloom.plans.portfolio import Portfolio
from loanloom.runtime import (
    materialize,
    run_concurrently,
    scratch_scope,
    settings,
    get_checkpoint_dir,
)
from loanloom.specs import SPECS
from tests.support import (
    LARGE_TABLE_CONF,
    count_rows_per_task,
    list_scratch_files,
    table,
    collect_sorted_tuples,
)

# Lower the AQE skewed-partition thresholds to fit the test data, without forcing skew join optimization.
SKEW_JOIN_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def make_skewed_df(spark, key: str, *columns: str):
    """Build a DataFrame of distinct rows, a third of which share one key."""
    return spark.range(0, 30_000, 1, 6).selectExpr(
        f"if(id % 3 = 0, 0, id) AS {key}", *columns
    )


def test_feature_table_plan_has_no_python_udfs_or_cross_joins(
    spark, small_dir, plan_of
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        plan_of(Portfolio(spark, small_dir).features()),
    )


def test_profile_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(profiles.offset_profile(spark, small_dir))
    assert plan.count("FileScan") == 7
    assert not re.search("amt_|sk_id_", plan)


def test_segment_mart_uses_one_fact_scan_and_one_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        marts.segment_risk(materialize(Portfolio(spark, small_dir).fact_rows(), "fact"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_imputation_job_count_is_independent_of_column_count(spark):
    def count_jobs(width: int) -> int:
        dtypes = ["int", "string"] * width
        columns = [
            f"if(id = {i}, NULL, {dtype}(id % 7)) AS c{i}"
            for i, dtype in enumerate(dtypes)
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"width {width}")
        imputation.fit_imputation(spark.range(100).selectExpr(*columns))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width {width}")
        )

    assert count_jobs(2) == count_jobs(30) > 0


def test_dedup_distributes_skewed_customer_key_evenly(spark):
    with settings(spark, LARGE_TABLE_CONF):
        df = make_skewed_df(spark, "sk_id_curr", "hash(id)")
        deduped_df = dedup_rows(df).withColumn("task", F.spark_partition_id())
        partition_sizes = [
            row["count"] for row in deduped_df.groupBy("task").count().collect()
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


@pytest.mark.parametrize("crowded", ["0", "NULL"])
def test_cleaning_colocates_customer_rows_but_distributes_skewed_key(spark, crowded):
    customer_expr = f"CASE WHEN id % 2 = 0 THEN {crowded} WHEN id % 2000 > 1 THEN id % 2000 END AS sk_id_curr"
    amount_expr = "array(0D, -0D, double('NaN'), NULL, double(id % 150000))[least(int(id % 25), 4)] AS amt_payment"
    df = spark.range(0, 1_000_000, 1, 6).selectExpr(customer_expr, amount_expr)
    with settings(spark, LARGE_TABLE_CONF):
        deduped_df = clean_table(df, SPECS["installments_payments"]).distinct
    file_counts = dict(
        deduped_df.groupBy("sk_id_curr")
        .agg(F.count_distinct("_metadata.file_name"))
        .collect()
    )
    assert file_counts.pop(0 if crowded == "0" else None) == 8
    assert {count for customer_id, count in file_counts.items() if customer_id} == {1}
    assert (
        deduped_df.count() == df.distinct().count()
        and df.subtract(deduped_df).isEmpty()
    )


def test_profile_join_splits_skewed_partition(spark, plan_of):
    measures_df = materialize(
        spark.range(30_000).selectExpr("id AS sk_id_curr", "id AS measure"), "history"
    )
    with settings(spark, SKEW_JOIN_CONF):
        applications_df = make_skewed_df(spark, "sk_id_curr", "hash(id)")
        assert "skew=true" in plan_of(
            history.customer_profile(applications_df, measures_df)
        )


def test_segment_join_splits_skewed_partition(spark, plan_of):
    columns = ("hash(id) AS amt_income_total", "id AS amt_credit", "30 AS age_years")
    profile_df = make_skewed_df(spark, "sk_id_curr", *columns)
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in plan_of(
            star.join_segments(profile_df, star.dim_customer_segment(profile_df))
        )


def test_attach_customer_key_splits_skewed_partition(spark, plan_of):
    bureau_df = spark.range(30_000).selectExpr("id AS sk_id_bureau", "id AS sk_id_curr")
    with settings(spark, SKEW_JOIN_CONF):
        balance_df = make_skewed_df(spark, "sk_id_bureau", "hash(id)")
        assert "skew=true" in plan_of(
            history.attach_customer_key(balance_df, bureau_df)
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, how):
    skewed_df = make_skewed_df(spark, "k", "id")
    lookup_df = spark.range(20_000).selectExpr("id % 15000 AS k", "id AS v")
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = salted_join(skewed_df, lookup_df, ["k"], ["id"], how)
        partition_sizes = count_rows_per_task(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "k", how)
    )
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


@pytest.fixture(scope="module")
def hot_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables in which a third of the applications share one customer ID."""
    data_dir = tmp_path_factory.mktemp("hot")
    for path in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(path, data_dir / path.name)
    applications = pq.read_table(data_dir / "application.parquet")
    ids = applications["sk_id_curr"].to_numpy().copy()
    ids[::3] = ids[0]
    pq.write_table(
        applications.set_column(0, "sk_id_curr", [ids]),
        data_dir / "application.parquet",
    )
    return str(data_dir)


def test_monthly_balances_are_aggregated_before_customer_join_fan_out(
    spark, monkeypatch
):
    joined_dfs = []
    original_attach = history.attach_customer_key
    monkeypatch.setattr(
        history,
        "attach_customer_key",
        lambda *args: joined_dfs.append(original_attach(*args)) or joined_dfs[0],
    )
    balance_df = spark.range(-100, 100).selectExpr(
        "1L AS sk_id_bureau", "int(id) AS months_balance", "'OK' AS status"
    )
    bureau_df = spark.range(500).selectExpr("1L AS sk_id_bureau", "id AS sk_id_curr")
    assert collect_sorted_tuples(
        history.bureau_balance_summary(balance_df, bureau_df)
    ) == [(n, 200, 1, 200, 1) for n in range(500)]
    assert joined_dfs[0].count() == 4 * 500


def test_preview_pushes_id_filter_down_to_count_only_scans(spark, small_dir, plan_of):
    plan = plan_of(silver.profile_preview(spark, small_dir))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[sk_id_prev.*PushedFilters: \[In\(sk_id_curr", plan
            )
        )
        == 4
    )


def test_scratch_scope_deletes_all_but_retained_tables(spark):
    files_before = list_scratch_files(spark)
    with scratch_scope(spark) as retain:
        [temp_df] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inner")
        )
        retained_df = retain(temp_df, "kept")
    assert retained_df.count() == 3 and all(
        "kept" in path.parent.name for path in list_scratch_files(spark) - files_before
    )


def test_csv_header_join_splits_skewed_partition(spark, plan_of):
    columns = (
        "int(if(id % 3 = 0, id + 1, 1)) AS line_no",
        "md5(string(id)) AS line_text",
    )
    lines_df = make_skewed_df(spark, "file_id", *columns)
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in plan_of(
            csv_extracts.validate_lines(lines_df, {"a": "int"})
        )


def test_prefilter_broadcasts_only_batches_within_size_limit(
    spark, plan_of, monkeypatch
):
    large_df = spark.range(1000)
    batch_df = table(spark, "id bigint", 1, 1, 2)
    with settings(spark, LARGE_TABLE_CONF):
        assert "BroadcastHashJoin" in plan_of(
            prefilter_for_join(large_df, batch_df, "id")
        )
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 2)
    assert prefilter_for_join(large_df, batch_df, "id") is large_df


def make_fake_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_tables_use_checkpoint_dir_required_on_clusters(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", {}))
