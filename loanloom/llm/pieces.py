"""Encode texts into their n-best SentencePiece segmentations, and decode piece ids into text.

Neither operation requires a shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanloom.functions.columns import column
from loanloom.llm.batches import make_text_udf
from loanloom.llm.frames import with_struct_fields
from loanloom.llm.piece_lattice import Lattice
from loanloom.llm.piece_model import SCORE_SCALE, PieceModel, Segmenter

_ALTERNATIVES_TYPE = "array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
_ENCODED_SCHEMA = f"ids array<int>, n_pieces int, score double, alternatives {_ALTERNATIVES_TYPE}, round_trip boolean"


def encode(
    docs: DataFrame, model: PieceModel, n_best: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add up to `n_best` top-scoring segmentations of each full text.

    `ids` is the best segmentation, with length `n_pieces` and log probability `score`. Each entry in
    `alternatives` has a score and a list of edits to `ids`; an edit replaces `length` ids at `start` with
    its own ids. `round_trip` is true if `ids` decodes to the original text. Existing columns with these
    names are overwritten.

    Ties are broken deterministically. An empty text has no pieces, and a null text yields null in all five
    columns. Rows are encoded independently, so duplicates get the same result and empty input stays empty.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for")
    get_model = _broadcast_model(docs.sparkSession, model)
    arrow_type = to_arrow_type(DataType.fromDDL(_ALTERNATIVES_TYPE))

    def encode_texts(texts: pa.Array) -> pa.Array:
        segmenter = Segmenter(get_model(), texts)
        ids = segmenter.best_ids()
        alternatives = [
            segmenter.alternatives(i, n_best - 1) for i in range(len(texts))
        ]
        fields = {
            "ids": ids,
            "n_pieces": ids.value_lengths(),
            "score": segmenter.best_scores / SCORE_SCALE,
            "alternatives": pa.array(alternatives, arrow_type),
            "round_trip": pc.equal(
                get_model().bytes_of(ids), texts.cast(pa.large_binary())
            ),
        }
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=texts.is_null()
        )

    return with_struct_fields(
        docs,
        make_text_udf(encode_texts, _ENCODED_SCHEMA)(
            column(text_column).cast("string")
        ),
    )


def decode(
    encoded: DataFrame, model: PieceModel, ids_column: str = "ids", into: str = "text"
) -> DataFrame:
    """Decode each array of piece ids into the text column `into`. A null array decodes to null.

    Control pieces are skipped, null and unknown ids become U+2047 with a space on each side, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    get_model = _broadcast_model(encoded.sparkSession, model)
    decode_udf = F.arrow_udf(
        lambda ids: get_model().bytes_of(ids).cast(pa.binary()), "binary"
    )
    raw_bytes = decode_udf(column(ids_column).cast("array<long>"))
    return encoded.withColumn(into, F.make_valid_utf8(raw_bytes.cast("string")))


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation from `encode`, with its 1-based `rank`, `score` and full `ids`."""
    ids = F.col("ids")

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column, index: Column) -> Column:
        return F.struct(
            index + 2,
            alternative["score"],
            F.aggregate(F.reverse(alternative["edits"]), ids, apply_edit),
        )

    ranked_type = "array<struct<rank: int, score: double, ids: array<int>>>"
    best = F.array(F.struct(F.lit(1), "score", ids)).cast(ranked_type)
    ranked = F.concat(
        best, F.transform("alternatives", expand_alternative).cast(ranked_type)
    )
    return with_struct_fields(encoded, F.explode(ranked)).drop(
        "n_pieces", "alternatives", "round_trip"
    )


def _broadcast_model(
    spark: SparkSession, model: PieceModel
) -> Callable[[], PieceModel]:
    """Broadcast the model and return a function that rebuilds it inside a task.

    Only plain arrays are broadcast, so any executor can unpickle them.
    """
    broadcast_arrays = spark.sparkContext.broadcast(
        {**vars(model), "lattice": vars(model.lattice)}
    )
    return lambda: PieceModel(
        **{
            **broadcast_arrays.value,
            "lattice": Lattice(**broadcast_arrays.value["lattice"]),
        }
    )
