"""Tests for content-defined line chunking and deduplication, checked against a set-based reference."""

from __future__ import annotations

import random
from itertools import pairwise

import xxhash

from daybook.llm import jobs
from daybook.llm.line_dedup import (
    HASH_BASE,
    HASH_MODULUS,
    split_line_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    assign_doc_ids,
    edge_case_texts,
    random_paragraphs,
    with_conflicting_columns,
    words,
)


def reference_chunks(text):
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(lines[i].encode(), 42), signed=True)
        % HASH_MODULUS
        for i in nonblank_indices
    ]
    rolling_hashes = [
        (current + previous * HASH_BASE) % HASH_MODULUS
        for previous, current in pairwise([0, *hashes])
    ]
    boundaries = [
        i
        for i in range(1, len(nonblank_indices) - 2)
        if rolling_hashes[i] % 2 == 0 and rolling_hashes[i - 1] % 2
    ]
    for previous_end, chunk_end in pairwise(
        [-1, *boundaries, len(nonblank_indices) - 1]
    ):
        if chunk_end - previous_end > 8:
            windows = (
                range(low, min(low + 4, chunk_end - 1))
                for low in range(previous_end + 2, chunk_end - 1, 5)
            )
            boundaries += [
                min(window, key=rolling_hashes.__getitem__) for window in windows
            ]
    starts = sorted(nonblank_indices[boundary] + 1 for boundary in boundaries)
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *starts, len(lines)])
    ]


def reference_line_dedup(rows):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for chunk in reference_chunks(text or ""):
            if chunk not in seen or sum(bool(words(line)) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        result[doc_id] = text and "\n".join(retained_lines)
    return result


def test_job_keeps_only_first_occurrence_of_each_chunk(spark, sample_rows, data_folder):
    rng = random.Random(0)
    block = random_paragraphs(rng, 30)
    long_text = random_paragraphs(rng, 20_000, 1)
    texts_with_block = [
        f"{random_paragraphs(rng, n_prefix_lines)}\n{block}\n{random_paragraphs(rng, 3)}"
        for n_prefix_lines in range(1, 40)
    ]
    duplicate_texts = [*texts_with_block, f"{block}\n{block}", long_text, long_text]
    rows = assign_doc_ids(
        [*(text for _, text in sample_rows), *duplicate_texts, *edge_case_texts()]
    )
    result_df = jobs.repeated_line_chunks(spark, data_folder(rows))
    assert (
        {row.doc_id: row.text for row in result_df.collect()}
        == reference_line_dedup(rows)
        != dict(rows)
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_chunk_boundaries_are_shift_resistant(spark):
    rng = random.Random(1)
    block = random_paragraphs(rng, 200)
    chunks = split_line_chunks(
        create_documents_df(
            spark, [(1, block), (2, f"{random_paragraphs(rng, 7)}\n{block}")]
        )
    ).collect()
    original, shifted = (
        {row.chunk for row in chunks if row.doc_id == doc_id} for doc_id in (1, 2)
    )
    assert len(original) > 30 and len(original - shifted) <= 2


def test_removes_all_lines_of_exact_multiline_duplicates(spark):
    rng = random.Random(3)
    texts = [random_paragraphs(rng, n_lines) for n_lines in range(2, 30)]
    texts += [
        "\n" + random_paragraphs(rng, n_lines).replace("\n", "\n \n") + "\n"
        for n_lines in range(2, 30)
    ]
    result = remove_repeated_chunks(
        create_documents_df(spark, list(enumerate(texts * 2)))
    ).collect()
    assert [row.clean_text for row in sorted(result)] == texts + [""] * len(texts)


def test_shortens_runs_of_repeated_lines(spark):
    rng = random.Random(4)
    texts = [
        "\n".join([random_paragraphs(rng, period)] * (600 // period))
        for period in (1, 2, 3)
        for _ in range(10)
    ]
    for row in remove_repeated_chunks(
        create_documents_df(spark, assign_doc_ids(texts))
    ).collect():
        assert row.n_lines - row.n_removed_lines < 25
        assert set(row.clean_text.split("\n")) == set(row.text.split("\n"))


def test_keeps_single_line_duplicates(spark):
    result_df = remove_repeated_chunks(
        create_documents_df(
            spark, [(1, "Thanks."), (2, "Thanks."), (3, "Thanks.\n"), (4, "Thanks.\n")]
        )
    )
    assert all(
        row.clean_text == row.text and row.n_removed_lines == 0
        for row in result_df.collect()
    )


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    block = random_paragraphs(random.Random(2), 20)
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, block), (5, block), (5, block), (6, block), (None, None)]
        ),
        "n_lines",
    )
    result = remove_repeated_chunks(docs_df).collect()
    removal_summary = sorted(
        (str(row.doc_id), row.n_lines, row.n_removed_lines > 15) for row in result
    )
    assert removal_summary == [
        ("5", 20, False),
        ("5", 20, False),
        ("6", 20, True),
        ("None", 0, False),
        ("None", 20, True),
    ]
    assert conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
