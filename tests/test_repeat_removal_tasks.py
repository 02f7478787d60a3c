"""Tests for how deduplication is partitioned across tasks."""

import pytest

from loanloom.operators import cleaning
from tests.support import count_rows_per_task, collect_sorted_tuples


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_dedup_task_size_stays_bounded_as_row_count_grows(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 500, raising=False)
    row_count = 500 * tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).selectExpr(
        "nullif(id div 4, 0) AS sk_id_curr", "nullif(id % 4 % 3, 1) AS amount"
    )
    deduped_df = cleaning.dedup_rows(df, "sk_id_curr")
    assert max(count_rows_per_task(deduped_df)) <= 500
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(df.distinct())
