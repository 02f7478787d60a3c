"""Tests for reloading an existing warehouse from a delivery with data and schema changes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom import cli
from loanloom.plans import (
    bureau_history,
    bureau_history_sql,
    delivery,
    gold,
    incremental,
    silver,
)
from loanloom.plans.portfolio import Portfolio
from loanloom.sources.warehouse import SchemaChangeError, Warehouse
from loanloom.specs import SPECS
from tests.support import assert_same_rows, query_duckdb, list_scratch_files


@pytest.fixture(scope="module")
def second_dir(small_dir, medium_dir, tmp_path_factory) -> str:
    """Build a delivery with different application and bureau rows, `ext_source_1` populated and no `home_floors`."""
    data_dir = tmp_path_factory.mktemp("second")
    for path in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(path, data_dir / path.name)
    apps = (
        pq.read_table(f"{medium_dir}/application.parquet")
        .slice(0, 300)
        .drop_columns("home_floors")
    )
    apps = apps.set_column(
        apps.schema.get_field_index("ext_source_1"),
        "ext_source_1",
        apps["ext_source_2"],
    )
    pq.write_table(apps, data_dir / "application.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/bureau.parquet").slice(100),
        data_dir / "bureau.parquet",
    )
    return str(data_dir)


def read_raw_tables(spark, data_dir: str) -> dict:
    return {name: Portfolio(spark, data_dir).raw(name) for name in SPECS}


@pytest.fixture(scope="module")
def reloaded(spark, small_dir, second_dir, tmp_path_factory):
    """Load both deliveries and their feeds, then return the warehouse under a new catalog and the reload report."""
    root = str(tmp_path_factory.mktemp("reloaded"))
    warehouse = Warehouse(spark, root)
    delivery.load_delivery(read_raw_tables(spark, small_dir), warehouse)
    incremental.refresh_segment_risk(spark, small_dir, warehouse)
    report = delivery.reload_delivery(
        read_raw_tables(spark, second_dir), warehouse
    ).collect()
    incremental.refresh_segment_risk(spark, second_dir, warehouse)
    return Warehouse(spark, root, "reloaded"), {row[:2]: row[2:] for row in report}


def test_reload_matches_fresh_load_and_scratch_files_are_cleaned_up(
    spark, reloaded, second_dir, warehouse
):
    files_before = list_scratch_files(spark)
    delivery.load_delivery(read_raw_tables(spark, second_dir), warehouse)
    incremental.refresh_segment_risk(spark, second_dir, warehouse)
    assert list_scratch_files(spark) == files_before
    tables_by_layer = {
        "silver": [silver.PROFILE, "bureau_summary"],
        "published": [silver.PROFILE],
        "gold": gold.TABLES,
        "serving": [incremental.CURRENT_APPLICATIONS],
    }
    for layer, table_names in tables_by_layer.items():
        for name in table_names:
            assert_same_rows(
                *(
                    wh.ensure_layer(layer).read_table(name)
                    for wh in (reloaded[0], warehouse)
                )
            )


def test_profile_columns_propagate_to_fact_and_published_tables(reloaded):
    warehouse, report = reloaded
    profile_df = warehouse.silver.read_table(silver.PROFILE)
    assert warehouse.gold.read_table(gold.FACT).columns == [
        *profile_df.columns,
        *gold.FACT_DERIVED_COLUMNS,
    ]
    for name in (silver.PROFILE, "published_profile", gold.FACT):
        before, after, mean = report[name, "ext_source_2"]
        assert report[name, "ext_source_1"] == (None, after, mean)
        assert report[name, "home_floors"] == (before, None, None)
        assert report[name, "code_gender"] == (before, after, None)


def test_standalone_jobs_write_new_columns_but_return_fixed_schema(
    spark, second_dir, warehouse, tmp_path
):
    published_df = silver.publish_customer_profile(
        spark, second_dir, str(tmp_path / "store")
    )
    fact_df = gold.risk_fact(spark, second_dir, warehouse)
    assert (
        "home_floors" in published_df.columns
        and "ext_source_1" not in published_df.columns + fact_df.columns
    )
    assert "ext_source_1" in spark.read.parquet(str(tmp_path / "store")).columns
    assert "ext_source_1" in warehouse.gold.read_table(gold.FACT).columns


def test_profile_job_requires_replace_schema_flag_for_new_columns(
    spark, small_dir, warehouse
):
    warehouse.silver.overwrite_table(silver.PROFILE, spark.range(1))
    command = [
        "run",
        "customer_profile",
        "--tables",
        small_dir,
        "--warehouse",
        str(warehouse.root),
    ]
    with pytest.raises(SchemaChangeError):
        cli.main(command)
    cli.main([*command, "--replace-schema"])
    assert "home_floors" in warehouse.silver.read_table(silver.PROFILE).columns


def test_new_delivery_preserves_merged_bureau_records(
    spark, small_dir, second_dir, warehouse
):
    bureau_history.refresh_bureau_history(spark, small_dir, warehouse)
    expected = query_duckdb(second_dir, bureau_history_sql.REFRESHED_BUREAU_HISTORY)
    rebased_history = bureau_history.open_history(
        Portfolio(spark, second_dir), warehouse
    )
    assert rebased_history.read().count() == sum(
        expected["bureau_account_count"].to_pylist()
    )
    assert_same_rows(
        bureau_history.refresh_bureau_history(spark, second_dir, warehouse), expected
    )
