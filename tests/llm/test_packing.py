"""Tests that check bin completion against exhaustive search and packed sequences against the tokenizer."""

from __future__ import annotations

import math
import random
import zlib
from functools import cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import jobs
from daybook.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces
from daybook.llm.structures.bin_completion import (
    best_fit_decreasing,
    pack_sizes,
    waste_lower_bound,
)
from daybook.llm.support.tokenizing import LETTERS, text_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    create_documents_df,
    assign_doc_ids,
    edge_case_texts,
    with_conflicting_columns,
)

FRAGMENTS = st.sampled_from(
    [*"aJZéÉßÿµ×İΣ7'.,!:- \n\x85\u030c", "s", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


def min_bin_count(sizes, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        predecessors = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in predecessors
            )
        )
    return best[-1][0]


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([12, 30, 100])
        limits = [
            rng.choice([capacity // 2] * 5 + [capacity])
            for _ in range(rng.randint(4, 10))
        ]
        sizes = [rng.randint(capacity // 6, limit) for limit in limits]
        optimum = min_bin_count(sizes, capacity)
        assert len(pack_sizes(sizes, capacity, 10**6)) == optimum
        assert waste_lower_bound(sizes, capacity) <= optimum * capacity - sum(sizes)
        n_improved += optimum < len(best_fit_decreasing(sizes, capacity))
    assert n_improved > 5


@given(st.lists(st.integers(1, 50), max_size=60), st.integers(0, 300))
@settings(deadline=None)
def test_step_limited_search_packs_all_items(sizes, max_steps):
    bins = pack_sizes(sizes, 50, max_steps)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 50 for bin_items in bins
    )
    assert len(bins) <= len(best_fit_decreasing(sizes, 50))


@cache
def word_tokenizer():
    definition = Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)).read_bytes()
    return Tokenizer.from_buffer(definition), text_encoder(definition)


@given(
    st.text()
    | st.text(st.characters(max_codepoint=255))
    | st.lists(FRAGMENTS).map("".join)
)
@settings(deadline=None, max_examples=600)
def test_per_word_encoding_matches_tokenizer(text):
    tokenizer, encoder = word_tokenizer()
    assert encoder.encode(pa.array([text]), 1)[0].tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


def test_encoding_matches_tokenizer_for_all_latin_letter_pairs():
    tokenizer, encoder = word_tokenizer()
    text = " ".join(
        f"{first}{second} x{first}{second}," for first in LETTERS for second in LETTERS
    )
    assert encoder.encode(pa.array([text]), 1)[0].tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


def test_job_splits_by_token_count_and_packs_without_gaps(
    spark, sample_rows, data_folder
):
    rows = assign_doc_ids(
        [
            *(text for _, text in sample_rows[:400]),
            *edge_case_texts(),
            "a " * 4095,
            "a " * 4096,
        ]
    )
    tokenizer, expected = word_tokenizer()[0], []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, index, 4096 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    result = (
        jobs.packed_pieces(spark, data_folder(rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sorted(row[:5] for row in result) == sorted(expected)

    sequences = [
        list(pieces) for _, pieces in groupby(result, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        ends = [piece.offset + piece.length for piece in pieces]
        assert [piece.offset for piece in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= 4096
    assert len(sequences) <= math.ceil(sum(row.length for row in result) / 4096) + 1


def test_assembled_sequences_contain_all_rows_with_whitespace_sensitive_tokenizer(
    spark,
):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = [(None, " two  spaces\n"), (1, "same"), (1, "same"), (2, None)]
    rows += [(n, "word " * (n % 9)) for n in range(3, 60)]
    pieces_df = cut_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "ids"),
        path,
        capacity=16,
        end_id=50256,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS pool", "-1 AS offset"),
        capacity=16,
        pool_size=20,
    )
    actual = [
        (doc_id, ids.tolist())
        for row in assemble_sequences(packed_df.filter("pool = 'mine'")).collect()
        for doc_id, ids in zip(row.doc_ids, np.split(row.ids, row.offsets[1:]))
    ]
    encode = Tokenizer.from_file(path).encode
    assert sorted(actual, key=repr) == sorted(
        ((n, [*encode(text or "").ids, 50256]) for n, text in rows), key=repr
    )
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(pieces_df, capacity=4)


def test_empty_input(spark):
    assert jobs.build_packing_plan(create_documents_df(spark, [])).collect() == []
