import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanloom.llm import jobs, pieces
from loanloom.llm.piece_lattice import MAX_VECTORIZED_LENGTH
from loanloom.llm.piece_model import (
    DEFAULT_MODEL_FILE,
    SCORE_SCALE,
    PieceModel,
    Segmenter,
)
from tests.llm.corpus import DOCS_SCHEMA, make_documents, prose, with_clashing_columns
from tests.support import table, collect_sorted_tuples, values

# A toy vocabulary with many tied scores. The first 256 IDs are byte-fallback pieces, each scoring -9.
TOY_VOCAB = {
    " ": -2,
    "a": -2,
    "b": -3,
    "é": -4,
    " a": -3,
    "ab": -4,
    "ba": -5,
    "aa": -4,
    "aba": -6,
    "bé": -6,
    "  ": -4,
}
TOY_SCORES = np.array([-9] * 256 + list(TOY_VOCAB.values()))
TOY_MODEL = PieceModel.of(
    dict(enumerate(TOY_VOCAB, 256)), {byte: byte for byte in range(256)}, TOY_SCORES, []
)


def best_scores(text: str, n: int) -> list[int]:
    """Return the n highest segmentation scores, keeping the top n at each character position."""
    top_scores = [[0]]
    for end, character in enumerate(text, 1):
        suffix_scores = {
            piece: score
            for piece, score in TOY_VOCAB.items()
            if text.endswith(piece, 0, end)
        }
        suffix_scores = suffix_scores or {character: -9 * len(character.encode())}
        path_scores = [
            prefix_score + score
            for piece, score in suffix_scores.items()
            for prefix_score in top_scores[end - len(piece)]
        ]
        top_scores.append(sorted(path_scores, reverse=True)[:n])
    return top_scores[-1]


def assert_n_best(texts: list[str], n: int) -> None:
    segmenter = Segmenter(TOY_MODEL, pa.array(texts))
    for index, (text, ids) in enumerate(zip(texts, segmenter.best_ids().to_pylist())):
        paths = [(segmenter.best_scores[index] / SCORE_SCALE, ids)]
        for score, edits in segmenter.alternatives(index, n - 1):
            paths.append((score, list(ids)))
            for start, length, replacement in reversed(edits):
                paths[-1][1][start : start + length] = replacement
        assert [score for score, _ in paths] == best_scores(text and f" {text}", n)
        assert all(TOY_SCORES[path].sum() == score for score, path in paths)
        assert len({tuple(path) for _, path in paths}) == len(paths)
        decoded = TOY_MODEL.bytes_of(
            pa.array([path for _, path in paths], pa.list_(pa.int32()))
        )
        assert set(decoded.to_pylist()) == {text.encode()}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aaabbé  \n€", max_size=14), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_finds_n_best_segmentations(texts, n):
    assert_n_best(texts, n)


def test_segments_units_exceeding_max_vectorized_length():
    assert_n_best(
        [
            "a" * (MAX_VECTORIZED_LENGTH + 50),
            "ab " + "abaab" * MAX_VECTORIZED_LENGTH + "é ba",
        ],
        6,
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \r\n\t",
    "<s> ▁ <0x41> \0 𝄞 ﬁ 日本",
    "x" * 100_000,
    prose(1, 30_000),
]


def test_every_segmentation_round_trips_through_decode_and_sentencepiece(spark, model):
    encoded_df = pieces.encode(make_documents(spark, EDGE_CASE_TEXTS), model, n_best=3)
    assert dict(encoded_df.select("doc_id", "round_trip").collect()) == {
        0: None
    } | dict.fromkeys(range(1, 7), True)
    rows = (
        pieces.decode(pieces.explode_segmentations(encoded_df), model, into="decoded")
        .toArrow()
        .to_pylist()
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    assert all(
        row["decoded"] == reference_tokenizer.decode(row["ids"]) == row["text"]
        for row in rows
    )
    ranked = sorted(
        (row["rank"], row["score"], tuple(row["ids"]))
        for row in rows
        if row["doc_id"] == 6
    )
    ranks, scores, ids = zip(*ranked)
    assert (
        ranks == (1, 2, 3)
        and list(scores) == sorted(scores, reverse=True)
        and len(set(ids)) == 3
    )
    assert [row["ids"] for row in rows if row["doc_id"] < 2] == [[]]


def test_decodes_null_special_and_invalid_ids(spark, model):
    hello_ids = pieces.encode(make_documents(spark, ["hello"]), model).first().ids
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 10**6],
        [*hello_ids, 3 + 0xFF],
    ]
    decoded_df = pieces.decode(table(spark, "ids array<int>", *id_lists), model)
    assert values(decoded_df, "text") == [
        None,
        "",
        "hello",
        "hello ⁇ ",
        "hello ⁇ ",
        "hello�",
    ]


def test_encodes_duplicates_identically_across_batches_and_handles_column_collisions(
    spark, model
):
    docs_df = table(
        spark, DOCS_SCHEMA, (None, prose(1)), (1, prose(2)), (None, prose(1))
    )
    docs_df = with_clashing_columns(docs_df, "ids", "score", "_result")
    partitioned_df, coalesced_df = (
        pieces.encode(df, model) for df in (docs_df, docs_df.coalesce(1))
    )
    first, second, _ = collect_sorted_tuples(partitioned_df)
    assert first == second and collect_sorted_tuples(
        partitioned_df
    ) == collect_sorted_tuples(coalesced_df)
    assert (
        partitioned_df.columns.count("ids") == 1
        and partitioned_df.first()["_result"] == "_result"
    )


def test_handles_empty_input(spark, model):
    assert pieces.decode(
        pieces.encode(table(spark, DOCS_SCHEMA), model), model
    ).isEmpty()


def test_job_round_trips_every_document(spark, model, medium_dir):
    decoded_df = pieces.decode(jobs.n_best_pieces(spark, medium_dir), model).select(
        "doc_id", "text"
    )
    assert collect_sorted_tuples(decoded_df) == collect_sorted_tuples(
        jobs.read_table(spark, medium_dir).select("doc_id", "text")
    )
