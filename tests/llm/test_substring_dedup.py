"""Tests for substring deduplication and its FM-index, checked against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import jobs
from daybook.llm.structures.fm_index import FMIndex, WaveletTree, build_suffix_array
from daybook.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    mutate_text,
    assign_doc_ids,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
    words,
)

SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=12)
QUERIES = st.lists(st.integers(1, 4), min_size=1, max_size=12)


def reference_substring_dedup(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed_indices = words(text), set()
        for start in range(len(tokens) - window + 1):
            ngram = " ".join(tokens[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
    return result


@given(SYMBOLS)
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200), st.data())
@settings(deadline=None)
def test_wavelet_tree_ranks_present_and_absent_symbols(sequence, data):
    symbol = data.draw(st.integers(0, max(sequence)))
    position = data.draw(st.integers(0, len(sequence)))
    rank = WaveletTree(np.array(sequence)).sorted_rank(
        np.array([symbol]), np.array([[position]])
    )
    assert rank.item() == sum(other < symbol for other in sequence) + sequence[
        :position
    ].count(symbol)


def test_wavelet_tree_is_smaller_than_fixed_width_encoding():
    skewed = np.minimum(np.random.default_rng(0).zipf(1.7, 200_000), 1023)
    assert WaveletTree(skewed).nbytes < 0.7 * len(skewed) * 10 / 8


@given(st.lists(SYMBOLS, min_size=1, max_size=5), QUERIES, st.integers(0, 5))
@settings(deadline=None)
def test_matching_statistics_count_long_matches_only_in_earlier_passages(
    passages, query, n_earlier
):
    index = FMIndex(
        np.concatenate(passages),
        np.array(list(map(len, passages))),
        100 * np.arange(len(passages)),
        3,
    )
    ends = np.arange(1, len(query) + 1)
    positions = 100 * n_earlier - 50 + ends
    match_lengths = index.matching_statistics(
        np.array(query), ends, ends, positions, np.zeros(len(ends), bool)
    )

    def has_match(pattern):
        return any(
            bytes(pattern) in bytes(passage)
            for passage in passages[: n_earlier if len(pattern) >= 3 else None]
        )

    assert match_lengths.tolist() == [
        max(size for size in range(end + 1) if has_match(query[end - size : end]))
        for end in ends
    ]


@pytest.mark.parametrize(
    ("window", "vocabulary", "hot_anchor"),
    [(20, 500, 10_000), (20, 2, 3), (5, 4, 20), (1, 900, 5)],
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, window, vocabulary, hot_anchor
):
    rng = random.Random(window)
    passage = random_words(rng, 70, vocabulary)
    texts = [
        f"{random_words(rng, rng.randrange(40), vocabulary)} {mutate_text(rng, passage, n % 4)}"
        for n in range(60)
    ]
    rows = assign_doc_ids(
        [*texts, *texts[:9], f"{passage} {passage}", *edge_case_texts()]
    )
    result = remove_repeated_windows(
        create_documents_df(spark, rows), window, hot_anchor, block_bytes=20_000
    ).collect()
    assert {
        row.doc_id: words(row.clean_text) for row in result
    } == reference_substring_dedup(rows, window)
    for row in result:
        assert row.n_words == len(words(row.text))
        assert (
            row.n_removed
            == row.n_words - len(words(row.clean_text))
            == sum(end - start for start, end in row.removed_spans)
        )
        assert row.n_removed or row.clean_text == row.text


def test_job_matches_reference_on_sample(spark, sample_dir, sample_rows):
    expected = reference_substring_dedup(sample_rows, 20)
    digests = {
        doc_id: hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        for doc_id, retained_words in expected.items()
    }
    assert {
        row.doc_id: row.kept_sha256
        for row in jobs.repeated_passages(spark, sample_dir).collect()
    } == digests


def test_orders_null_and_duplicate_ids_and_preserves_whitespace_and_columns(spark):
    rows = [
        (None, "x a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "One\ttwo a  b c\nthree "),
        (3, "A b c"),
        (None, None),
    ]
    result = remove_repeated_windows(
        with_conflicting_columns(create_documents_df(spark, rows), "n_words"), window=3
    ).collect()
    expected = [
        (None, "x"),
        (1, "a b c"),
        (1, ""),
        (2, "One\ttwo\nthree "),
        (3, "A b c"),
        (None, None),
    ]
    assert sorted(((row.doc_id, row.clean_text) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        conflicting_columns_preserved(result)
        and sum(row.n_words for row in result) == 19
    )


def test_empty_input(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
