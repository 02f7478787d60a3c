"""Streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import itertools
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from loanloom.operators.frames import to_ddl
from loanloom.runtime import settings
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import INSTALLMENTS_PAYMENTS
from loanloom.streaming import jobs, jobs_sql
from loanloom.streaming.plumbing import TriggerConfig
from tests.support import assert_same_rows, query_duckdb, table

_catalog_names = (f"restart_{number}" for number in itertools.count())


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield


def set_up_tables_with_empty_inbox(source_dir, stream_table, tmp_path) -> Path:
    inbox = tmp_path / "tables" / f"{stream_table}.parquet"
    inbox.mkdir(parents=True)
    for path in Path(source_dir).glob("*.parquet"):
        if path.name != inbox.name:
            shutil.copy(path, inbox.parent)
    return inbox


def run_with_restart(spark, job, source_dir, stream_table, tmp_path):
    """Run the job on shuffled, overlapping files, simulating a restart between a batch's write and its commit."""
    inbox = set_up_tables_with_empty_inbox(source_dir, stream_table, tmp_path)
    rows = pq.read_table(f"{source_dir}/{stream_table}.parquet")
    splits = np.array_split(np.random.default_rng(5).permutation(rows.num_rows), 3)

    def write_files_and_run(**files):
        for name, indices in files.items():
            pq.write_table(rows.take(indices), inbox / f"{name}.parquet")
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), next(_catalog_names))
        return job(
            spark, str(inbox.parent), warehouse, TriggerConfig(files_per_batch=1)
        )

    write_files_and_run(first=splits[0], second=splits[1])
    [commits_dir] = tmp_path.glob("warehouse/*/_streams/*/checkpoint/commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()
    return write_files_and_run(
        third_and_first_again=np.concatenate([splits[2], splits[0]])
    )


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        (
            jobs.stream_ingest_applications,
            "application_feed",
            jobs_sql.DISTINCT_MESSAGES,
        ),
        (jobs.stream_daily_intake, "application_feed", jobs_sql.DAILY_INTAKE),
        (
            jobs.stream_installments_summary,
            "installments_payments",
            jobs_sql.REPAYMENT_MEASURES,
        ),
        (jobs.stream_risk_alerts, "application_feed", jobs_sql.RISK_ALERTS),
    ],
    ids=["ingest", "intake", "installments", "alerts"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, medium_dir, tmp_path, job, streamed, statement
):
    result_df = run_with_restart(spark, job, medium_dir, streamed, tmp_path)
    assert_same_rows(result_df, query_duckdb(medium_dir, statement))


def test_deduplicates_payments_differing_only_by_signed_zero(spark, tmp_path):
    rows = [(1, 1, 1, -5.0, -5.0, 10.0, zero) for zero in (0.0, -0.0)]
    payments_df = table(spark, to_ddl(INSTALLMENTS_PAYMENTS.columns), *rows)
    payments_df.write.parquet(str(tmp_path / "installments_payments.parquet"))
    assert (
        jobs.stream_installments_summary(spark, str(tmp_path))
        .first()
        .installment_record_count
        == 1
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_ingest_applications, jobs.stream_daily_intake]
)
def test_empty_stream_returns_no_rows_and_preserves_spark_conf(
    spark, small_dir, tmp_path, job
):
    inbox = set_up_tables_with_empty_inbox(small_dir, "application_feed", tmp_path)
    original_conf = spark.conf.getAll
    assert job(spark, str(inbox.parent)).collect() == []
    assert spark.conf.getAll == original_conf
