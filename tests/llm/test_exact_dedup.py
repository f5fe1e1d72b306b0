"""Test counting quotient filters against ``Counter`` and exact deduplication against its reference SQL."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import jobs, statements
from daybook.llm.exact_dedup import DEDUP_COLUMNS, mark_exact_copies
from daybook.llm.structures.quotient_filter import CountingQuotientFilter
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    ascii_lower,
    assign_doc_ids,
    edge_case_texts,
    with_conflicting_columns,
)


def build_quotient_filter(counts, bits):
    fingerprints = np.array(sorted(counts), np.int64)
    return CountingQuotientFilter.build(
        fingerprints, np.array([counts[key] for key in fingerprints], np.int64), bits
    )


@given(st.sampled_from([1, 4, 9, 33, 62]), st.data())
@settings(deadline=None)
def test_serialized_filters_merge_losslessly(bits, data):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1),
        st.integers(1, 3) | st.integers(1, 2**40),
        max_size=40,
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    restored_filters = (
        CountingQuotientFilter.from_bytes(
            build_quotient_filter(counts, bits).to_bytes()
        )
        for counts in partial_counts
    )
    merged = CountingQuotientFilter.merge(restored_filters, bits)
    assert list(zip(*merged.items())) == sorted(
        sum(map(Counter, partial_counts), Counter()).items()
    )


def test_large_count_uses_one_extra_slot():
    assert np.count_nonzero(build_quotient_filter({7: 10**9}, 48).slots) == 2


def test_job_matches_reference_sql(spark, sample_rows, data_folder):
    folder = data_folder(
        assign_doc_ids(
            [
                *(text for _, text in sample_rows),
                *edge_case_texts(),
                *edge_case_texts(),
                *["Hot"] * 500,
            ]
        )
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    expected = connection.sql(statements.EXACT_DEDUP_SQL).fetchall()
    assert sorted(jobs.exact_copies(spark, folder).collect()) == sorted(expected)


@pytest.mark.parametrize("bits", [1, 7])
def test_resolves_fingerprint_collisions_by_comparing_bytes(spark, bits):
    rows = assign_doc_ids(
        [f"Text {n % 70}" if n % 2 else f"TEXT {n % 90}" for n in range(120)]
    )
    result = mark_exact_copies(
        create_documents_df(spark, rows), fingerprint_bits=bits
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        group_doc_ids = [
            doc_id
            for doc_id, text in rows
            if ascii_lower(text) == ascii_lower(row.text)
        ]
        assert (row.keep_id, row.group_size, row.kept) == (
            max(group_doc_ids),
            len(group_doc_ids),
            row.doc_id == max(group_doc_ids),
        )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (1, "c"), (2, None), (3, "")],
    )
    result = mark_exact_copies(with_conflicting_columns(docs_df, "kept")).collect()
    row_counts = Counter(
        (row.doc_id, row.text, *(row[name] for name in DEDUP_COLUMNS)) for row in result
    )
    assert row_counts == {
        (1, "a", 1, 3, True): 2,
        (None, "A", 1, 3, False): 1,
        (None, "b", None, 1, True): 1,
        (1, "c", 1, 1, True): 1,
        (2, None, 3, 2, False): 1,
        (3, "", 3, 2, True): 1,
    }
    assert conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_copies(create_documents_df(spark, [])).collect() == []
