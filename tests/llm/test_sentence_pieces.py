"""Tests for the backtracking BPE encoder and the decoder, checked against the sentencepiece library."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from daybook.llm import jobs
from daybook.llm.sentence_pieces import decode_pieces, encode_pieces, piece_codec
from daybook.llm.structures.backtracking_bpe import BacktrackingEncoder
from daybook.llm.support.arrays import lengths_to_offsets
from daybook.llm.support.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    assign_doc_ids,
    edge_case_texts,
    with_conflicting_columns,
)

REPETITIONS = st.builds(str.__mul__, st.text(" a=", max_size=3), st.integers(1, 70))
TEXTS = st.text() | st.text(" ▁\n\r\tathe.=-é0", max_size=80) | REPETITIONS
IDS = st.lists(
    st.integers(0, 31_999)
    | st.integers(0, 265)
    | st.sampled_from([1, 2, 28705, 229, 153, 132]),
    max_size=8,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return piece_codec(Path(model_path).read_bytes())


def test_encoder_backtracks_when_longest_match_conflicts_with_merge_order():
    encoder = BacktrackingEncoder(
        {"cd": -1, "ab": -2, "abc": -3, **dict.fromkeys("abcd", -9)}
    )
    assert [encoder.encode(text) for text in ("abc", "abcd", "")] == [
        ["abc"],
        ["ab", "cd"],
        [],
    ]


@given(st.lists(TEXTS, max_size=5))
@settings(deadline=None, max_examples=400)
def test_encoding_matches_sentencepiece(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()), add_end=True)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        library.encode(t, add_eos=True) for t in texts
    ]


def test_encoding_matches_sentencepiece_for_all_pieces_and_random_sequences(
    codec, library
):
    id_sequences = (
        np.random.default_rng(0).integers(len(library), size=(5_000, 4)).tolist()
    )
    texts = library.decode(
        [[piece_id] for piece_id in range(len(library))] + id_sequences
    )
    ids, offsets = codec.encode(pa.array(texts), add_end=False)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == library.encode(texts)


@given(st.lists(IDS, max_size=4))
@settings(deadline=None, max_examples=400)
def test_decoding_matches_sentencepiece(codec, library, id_sequences):
    ids = np.array([piece_id for ids in id_sequences for piece_id in ids], np.int32)
    assert codec.decode(ids, lengths_to_offsets(list(map(len, id_sequences)))) == [
        library.decode(ids) or "" for ids in id_sequences
    ]


def test_job_matches_sentencepiece_on_sample_and_edge_case_texts(
    spark, library, sample_rows, data_folder
):
    rows = assign_doc_ids(
        [
            *(text for _, text in sample_rows[:300]),
            *edge_case_texts(),
            "abc" * 20_000,
            " " * 5_000,
        ]
    )

    def compute_length_and_digests(text):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    result = jobs.piece_round_trips(spark, data_folder(rows)).collect()
    assert sorted(result) == sorted(
        (doc_id, *compute_length_and_digests(text)) for doc_id, text in rows
    )


def test_round_trip_preserves_rows_and_columns(spark, model_path):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, " Hi  😀"), (1, "same"), (1, "same"), (2, None)]
        ),
        "ids",
        "decoded",
    )
    result = decode_pieces(encode_pieces(docs_df, model_path), model_path).collect()
    assert sorted(row.decoded for row in result) == ["", " Hi  😀", "same", "same"]
    assert conflicting_columns_preserved(result)


def test_handles_null_token_ids_and_empty_input(spark, model_path):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([None, 264],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(encoded_df, model_path).collect()] == [
        "",
        "",
        "a",
    ]
    assert encode_pieces(create_documents_df(spark, []), model_path).collect() == []
