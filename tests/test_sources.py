"""Tests for CSV files, warehouse layers, keyed tables and external storage."""

import atexit
import csv
import gzip
import itertools

import pytest
from pyspark.errors import PySparkException
from loanloom.runtime import settings
from loanloom.sources import keyed_table
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.publish import publish_table
from loanloom.sources.warehouse import SchemaChangeError, Warehouse
from tests.support import assert_same_rows, table, collect_sorted_tuples, values

# Synthetic strings that are easily corrupted in a write/read round trip.
EDGE_CASE_STRINGS = [
    " outer ",
    "a,b",
    'say "hi"',
    "in\\out\\",
    "two\nlines",
    "dos\r\nend\r",
    "#1",
    "📎é\xa0",
    "\\N",
]


@pytest.fixture
def small_blocks(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with settings(spark, conf):
        yield


def make_failing_df(spark, column: str):
    return spark.range(0, 4, 1, 2).selectExpr(
        f"if(id < 3, int(id), raise_error('stopped')) AS {column}"
    )


def simulate_interrupted_commit(table_dir) -> None:
    """Truncate the table's latest ledger file to simulate a writer interrupted mid-commit."""
    latest_ledger = max(
        table_dir.glob("_ledger-*.json"), key=lambda file: file.stat().st_mtime_ns
    )
    latest_ledger.write_text("")


def test_failed_write_preserves_existing_rows_and_schema_enforcement(
    spark, warehouse, tmp_path
):
    warehouse.silver.overwrite_table("t", table(spark, "a int", 1))
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.silver.overwrite_table("t", make_failing_df(spark, "b"))
    for silver in (
        warehouse.silver,
        Warehouse(spark, str(tmp_path / "warehouse"), "after_failure").silver,
    ):
        assert collect_sorted_tuples(silver.read_table("t")) == [(1,)]
        with pytest.raises(SchemaChangeError):
            silver.overwrite_table("t", table(spark, "b int", 1), replace_schema=False)


def test_overwrite_preserves_reader_snapshot_and_is_visible_to_other_sessions(
    spark, warehouse, tmp_path
):
    old_df = warehouse.silver.overwrite_table("t", table(spark, "a int", 1))
    other_silver = Warehouse(spark, str(tmp_path / "warehouse"), "elsewhere").silver
    new_df = warehouse.silver.overwrite_table("t", old_df.selectExpr("a + 1 AS a"))
    assert (collect_sorted_tuples(old_df), collect_sorted_tuples(new_df)) == (
        [(1,)],
        [(2,)],
    )
    warehouse.silver.overwrite_table("t", new_df.selectExpr("a + 1 AS a"))
    assert (
        collect_sorted_tuples(other_silver.read_table("t"))
        == collect_sorted_tuples(spark.table(warehouse.silver.qualified("t")))
        == [(3,)]
    )


def test_failed_computation_preserves_published_table(spark, tmp_path):
    publish_table(table(spark, "a int", 1), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        publish_table(make_failing_df(spark, "a"), str(tmp_path))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [(1,)]


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json", "csv"])
def test_publish_overwrites_existing_table_and_round_trips_losslessly(
    spark, tmp_path, table_format
):
    destination = str(tmp_path / "store")
    rows = [(1, 0.1, text) for text in (*EDGE_CASE_STRINGS, "", "", None)]
    df = table(
        spark, "id bigint, x double, note string", *rows, (None, None, "only text")
    )
    publish_table(table(spark, "old int", 1), destination, table_format)
    assert_same_rows(publish_table(df, destination, table_format), df)


def test_schema_change_requires_replace_schema(spark, warehouse):
    silver = warehouse.silver
    silver.overwrite_table("t", table(spark, "a int", 1), replace_schema=False)
    silver.overwrite_table("t", table(spark, "a int", 2), replace_schema=False)
    with pytest.raises(SchemaChangeError, match="a"):
        silver.overwrite_table("t", table(spark, "a string", "x"), replace_schema=False)
    assert collect_sorted_tuples(silver.read_table("t")) == [(2,)]
    assert collect_sorted_tuples(
        silver.overwrite_table("t", table(spark, "a string", "x"))
    ) == [("x",)]


def test_layers_are_sql_namespaces(spark, warehouse):
    warehouse.silver.overwrite_table("t", table(spark, "a int", 1, 2))
    try:
        assert warehouse.silver.use() == f"{warehouse.name}_silver"
        assert collect_sorted_tuples(
            warehouse.gold.create_table_as("total", "SELECT sum(a) AS a FROM t")
        ) == [(3,)]
    finally:
        spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_new_catalog_excludes_dropped_and_uncommitted_tables(
    spark, tmp_path, table_format
):
    gold = Warehouse(spark, str(tmp_path), table_format=table_format).gold
    gold.overwrite_tables(
        {name: table(spark, "a int", 1) for name in ("kept", "obsolete", "stopped")}
    )
    gold.drop_tables(["obsolete", "never_existed"])
    simulate_interrupted_commit(tmp_path / "gold/stopped")
    assert gold.list_tables() == ["kept", "stopped"]
    reopened = Warehouse(
        spark, str(tmp_path), f"reopened_{table_format}", table_format
    ).gold
    assert reopened.list_tables() == ["kept"]
    assert collect_sorted_tuples(reopened.read_table("kept")) == [(1,)]


def test_warehouse_name_cannot_be_reused_for_another_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "first one"), "contested").ensure_layer("gold")
    with pytest.raises(ValueError, match="first"):
        Warehouse(spark, str(tmp_path / "second"), "contested").ensure_layer("gold")


def test_scratch_warehouse_is_dropped_from_persistent_catalog_on_exit(
    spark, monkeypatch
):
    exit_hooks = []
    original_get = type(spark.conf).get

    def get_with_hive_catalog(conf, key, *default):
        return (
            "hive"
            if key == "spark.sql.catalogImplementation"
            else original_get(conf, key, *default)
        )

    monkeypatch.setattr(type(spark.conf), "get", get_with_hive_catalog)
    monkeypatch.setattr(atexit, "register", exit_hooks.append)
    gold = Warehouse.scratch(spark).gold
    [hook] = exit_hooks
    gold.overwrite_table("t", table(spark, "a int", 1))
    hook()
    assert not spark.catalog.databaseExists(gold.namespace)


KEY_VALUE_SCHEMA = "k bigint, v string"


@pytest.fixture
def keyed(spark, warehouse):
    target_table = KeyedTable(warehouse.serving, "t", ["k"])
    target_table.replace(
        table(
            spark,
            KEY_VALUE_SCHEMA,
            (1, "old"),
            (1, "twice"),
            (2, "old"),
            (2, "twice"),
            (None, "old"),
        )
    )
    return target_table


def test_upsert_writes_only_changes_and_view_returns_current_rows(
    spark, warehouse, keyed
):
    snapshot_df = keyed.read()
    keyed.upsert(table(spark, "v string, k int", ("new", 1), ("new", 3), ("new", None)))
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, (3, "newer")))
    current_df = spark.table(warehouse.serving.qualified("t"))
    assert collect_sorted_tuples(current_df) == [
        (None, "new"),
        (1, "new"),
        (2, "old"),
        (2, "twice"),
        (3, "newer"),
    ]
    assert warehouse.serving.read_table("t_revisions").count() == 5 + 3 + 1
    assert set(values(snapshot_df, "v")) == {"old", "twice"}


def test_interrupted_upsert_commit_leaves_table_unchanged(spark, keyed, tmp_path):
    rows_before = collect_sorted_tuples(keyed.read())
    keyed.upsert(table(spark, KEY_VALUE_SCHEMA, (1, "lost")))
    simulate_interrupted_commit(tmp_path / "warehouse/serving/t_revisions")
    reopened = KeyedTable(
        Warehouse(spark, str(tmp_path / "warehouse"), "after_stop").serving, "t", ["k"]
    )
    assert collect_sorted_tuples(reopened.read()) == rows_before
    reopened.upsert(table(spark, KEY_VALUE_SCHEMA, (9, "new")))
    assert collect_sorted_tuples(reopened.read()) == [*rows_before, (9, "new")]


def test_accumulated_revisions_are_compacted(spark, keyed, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_REVISIONS", 2)
    for value in ("a", "b", "c"):
        keyed.upsert(table(spark, KEY_VALUE_SCHEMA, (1, value)))
    for superseded_file in tmp_path.glob(
        "warehouse/serving/t_revisions/revision=[012]/*.parquet"
    ):
        superseded_file.write_text("never read again")
    assert collect_sorted_tuples(keyed.read()) == [
        (None, "old"),
        (1, "c"),
        (2, "old"),
        (2, "twice"),
    ]


def test_small_upserts_keep_revision_count_bounded_without_rewriting_base(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER_REVISIONS", 3)
    target_table = KeyedTable(warehouse.serving, "t", ["k"])
    revisions_dir = tmp_path / "warehouse/serving/t_revisions"
    target_table.replace(
        spark.range(20_000).selectExpr("id AS k", "md5(string(id)) AS v")
    )
    base_files = set(revisions_dir.glob("revision=0/*"))
    for batch in range(12):
        target_table.upsert(table(spark, KEY_VALUE_SCHEMA, (batch % 5, str(batch))))
    assert (
        set(revisions_dir.glob("revision=0/*")) == base_files
        and len(list(revisions_dir.glob("revision=*"))) <= 8
    )
    assert collect_sorted_tuples(target_table.read().filter("length(v) < 3")) == [
        (0, "10"),
        (1, "11"),
        (2, "7"),
        (3, "8"),
        (4, "9"),
    ]
    assert target_table.read().count() == 20_000


def test_new_catalog_registers_view_after_schema_change(spark, keyed, tmp_path):
    keyed.replace(table(spark, "k bigint, v int, w int", (1, 2, 3)))
    serving = Warehouse(spark, str(tmp_path / "warehouse"), "with_view").serving
    assert collect_sorted_tuples(spark.table(serving.qualified("t"))) == [(1, 2, 3)]
