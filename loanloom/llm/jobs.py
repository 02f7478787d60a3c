"""Jobs that run each corpus operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import (
    embedding_dedup,
    licenses,
    line_dedup,
    line_rules,
    mixing,
    quality_model,
    sharding,
)
from loanloom.llm.jaccard_join import JaccardJoin
from loanloom.llm.piece_model import PieceModel
from loanloom.llm.pieces import encode
from loanloom.llm.text_statistics import with_text_statistics
from loanloom.runtime import scratch_path
from loanloom.sources.files import escape_glob

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
WEIGHT_CYCLE = (1, 2, 3)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def cyclic_weights(sources: Sequence[mixing.Source]) -> mixing.Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in the order given."""
    return dict(zip(sources, cycle(WEIGHT_CYCLE)))


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and report what was removed from each text."""
    return line_dedup.remove_aligned_blocks(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component within its label, at cosine similarity >= 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `kept` flag from a model trained on the unlabelled corpus."""
    return quality_model.classify_quality(read_table(spark, data_dir)).select(
        "doc_id", "quality_score", "kept"
    )


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, line cleaning metrics and `kept` flag.

    Documents that are too short or too repetitive are flagged `base_failed` and rejected regardless of line quality.
    """
    stats = with_text_statistics(
        line_rules.clean_lines(read_table(spark, data_dir).select("doc_id", "text"))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return stats.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        *(f"{rule}_lines" for rule in line_rules.RULES),
        "lost_share",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence labels detected in each document.

    `n_base`, `first_word`, `last_word` and `base_labels` describe exact matches of licence names. `labels`
    also includes matched notices, and `score` is the highest template coverage, or 0 if nothing matches.
    """
    spans = F.col("license_spans")
    name_spans = F.filter(spans, lambda span: span["is_name"])

    def format_labels(matched_spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matched_spans["label"])), ",")

    return licenses.scan_licenses(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("long").alias("n_base"),
        F.array_min(name_spans["first_word"]).alias("first_word"),
        F.array_max(name_spans["first_word"]).alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["coverage"]), F.lit(0.0)).alias("score"),
    )


def jump_hash_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to 40 shards by id and return a manifest of the written rows.

    The manifest lists each document's size, checksum, shard and slot, plus `grown_shard`, its assignment
    if one shard were added. `output_dir` defaults to a scratch directory.
    """
    output_dir = output_dir or scratch_path(spark, "shards")
    sharded_docs = sharding.write_shards(
        read_table(spark, data_dir), output_dir, NUM_SHARDS
    )
    return sharded_docs.select(
        "doc_id",
        (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + ROW_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words sampled using `cyclic_weights`."""
    mix = mixing.mix_sources(read_table(spark, data_dir), cyclic_weights)
    sampled_sizes = mix.rows.groupBy(F.col("doc_id").alias("id")).agg(
        F.sum("size").alias("taken")
    )
    targets = F.broadcast(mix.targets.withColumnRenamed("source", "name"))
    joined = mix.sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).join(
        sampled_sizes, "id", "left"
    )
    return joined.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and Jaccard similarity >= 0.75."""
    return JaccardJoin().classes(read_table(spark, data_dir))


def n_best_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    return encode(
        read_table(spark, data_dir).select("doc_id", "text"), PieceModel.load()
    ).drop("text")
