from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from loanloom.llm import pieces
from loanloom.llm.jobs import read_table
from loanloom.llm.piece_model import PieceModel
from loanloom.runtime import materialize
from tests.llm.corpus import (
    collect_by_id,
    prose,
    make_sentence,
    with_clashing_columns,
    make_words,
)
from tests.support import table, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK, BLANK, MISSING, FIRST, COPY, OVERLAP, REFLOWED, LONG = range(1000, 1008)

# Synthetic test documents, including the low-quality text.
EDGE_CASE_DOCS = {
    JUNK: " ".join(f"{word}###" for word in make_words(1, 90)),
    BLANK: "",
    MISSING: None,
    FIRST: prose(1),
    COPY: prose(1),
    OVERLAP: f"{make_sentence(5)}\n{prose(1)}",
    REFLOWED: prose(1).replace("\n", " "),
    LONG: prose(2, 5000),
    None: prose(3),
}


def collect_stage_results(spark, docs, data_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs)
    return results


def test_each_stage_transforms_corpus_with_edge_cases(spark, small_dir, tmp_path):
    rows = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_DOCS.items()]
    docs = read_table(spark, small_dir).union(
        table(spark, DOCUMENTS_SCHEMA, *rows, rows[3])
    )
    docs = with_clashing_columns(docs, "kept", "blocks", "shard", "size", "_extra_5")
    filtered, cleaned, deduped, mixed, encoded = collect_stage_results(
        spark, docs, small_dir
    )
    assert all(
        result.dtypes == docs.dtypes for result in (filtered, cleaned, deduped, mixed)
    )

    dropped_ids = [
        set(EDGE_CASE_DOCS) - set(collect_by_id(result))
        for result in (filtered, cleaned, deduped)
    ]
    assert dropped_ids == [
        {JUNK, BLANK, MISSING},
        {JUNK, BLANK, MISSING, COPY},
        {JUNK, BLANK, MISSING, COPY, REFLOWED},
    ]
    assert collect_by_id(cleaned)[OVERLAP][:6] == (
        OVERLAP,
        make_sentence(5),
        None,
        None,
        len(make_sentence(5)),
        "kept",
    )
    assert deduped.filter(F.col("doc_id") == FIRST).count() == 1
    row_counts = Counter(collect_sorted_tuples(mixed))
    assert set(row_counts) < set(collect_sorted_tuples(deduped)) and set(
        row_counts.values()
    ) == {1, 2, 3}
    assert collect_sorted_tuples(
        pieces.decode(encoded, PieceModel.load()).select("doc_id", "text")
    ) == collect_sorted_tuples(mixed.select("doc_id", "text"))

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_tuples(encoded)


def test_each_stage_handles_empty_input(spark, small_dir):
    assert all(
        result.isEmpty()
        for result in collect_stage_results(
            spark, table(spark, DOCUMENTS_SCHEMA), small_dir
        )
    )
