"""Tests for the Parquet encoding and null counts of deduplicated tables."""

import pyarrow.parquet as pq

from loanloom.operators.table_cleaning import clean_table
from loanloom.specs import BUREAU_BALANCE
from tests.support import collect_sorted_tuples


def test_deduplicated_write_skips_observe_and_dictionary_encodes_only_strings(
    spark, monkeypatch
):
    columns = (
        "id div 20 AS sk_id_bureau",
        "nullif(int(id % 10), 0) AS months_balance",
        "'Closed' AS status",
    )
    df = spark.range(2000).selectExpr(*columns)
    monkeypatch.setattr(type(df), "observe", None)
    cleaned = clean_table(df, BUREAU_BALANCE)
    assert collect_sorted_tuples(cleaned.distinct) == collect_sorted_tuples(
        df.distinct()
    )
    assert cleaned.imputation.null_counts == {"months_balance": 100, "status": 0}
    row_groups = [
        pq.read_metadata(path.removeprefix("file://")).row_group(0)
        for path in cleaned.distinct.inputFiles()
    ]
    column_chunks = [
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    ]
    assert {
        chunk.path_in_schema
        for chunk in column_chunks
        if "DICTIONARY" in " ".join(chunk.encodings)
    } == {"status"}
