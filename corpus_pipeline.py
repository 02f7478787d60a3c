"""Build a tokenized training mix from raw documents: `spark-submit corpus_pipeline.py TABLES OUTPUT`.

Each stage consumes the full output of the previous one. All stages but the last preserve their input columns.
Edge cases are handled as documented by each stage's operator, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.frames import WORD_PATTERN, apply_preserving_columns
from loanloom.llm.jaccard_join import JaccardJoin
from loanloom.llm.jobs import cyclic_weights, read_table
from loanloom.llm.line_dedup import remove_aligned_blocks
from loanloom.llm.mixing import mix_sources
from loanloom.llm.piece_model import PieceModel
from loanloom.llm.pieces import encode
from loanloom.llm.quality_model import classify_quality
from loanloom.runtime import scratch_scope
from loanloom.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the weak-label quality classifier, including null and empty texts."""
    return apply_preserving_columns(
        docs, lambda df: classify_quality(df).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and recompute `n_chars` for modified texts.

    Documents left with no words are dropped. Documents that had no words to begin with are kept.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("removed_lines") == 0
        cleaned_df = remove_aligned_blocks(df).filter(
            is_unchanged | F.col("text").rlike(WORD_PATTERN)
        )
        if "n_chars" not in df.columns:
            return cleaned_df
        return cleaned_df.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )

    return apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are all kept."""
    return apply_preserving_columns(docs, JaccardJoin().deduplicate)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per draw, at most three times."""
    return apply_preserving_columns(
        docs, lambda df: mix_sources(df, cyclic_weights).rows
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best SentencePiece segmentations, verified by round-trip decoding."""
    return encode(docs, PieceModel.load()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in shared storage and deleted once the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        with scratch_scope(spark) as persist_result:
            return persist_result(
                stage(spark, run_stages(upstream_stages), sf_dir), name
            )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
