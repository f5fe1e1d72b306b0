"""Tests that check quality metrics against a pure-Python reference and each rule on both sides of its threshold."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from daybook.llm import jobs
from daybook.llm.quality_rules import (
    METRIC_COLUMNS,
    LINE_RULES,
    QualityRules,
    assess_quality,
)
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    assign_doc_ids,
    edge_case_texts,
    random_paragraphs,
    random_words,
    with_conflicting_columns,
    words,
)

# Synthetic lines mapped to the rule each one fails, or None if it passes all rules.
LINES = {
    "Home | News | About us | Contact": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "This site uses cookies.": "boilerplate",
    "ALL RIGHTS RESERVED.": "boilerplate",
    "posted by admin": "punctuation",
    "BUY!! NOW!! and SAVE!!": "punctuation",
    "free### stuff$$$ here.": "punctuation",
    'She said: "It ends here."': None,
    "One sentence ends. The next is cut": None,
    "The steps are these:": None,
    "这是一个句子。": None,
    "Write a | b to send the output of one program on to the next.": None,
    "A court found that the privacy policy " + "and more " * 10 + "was void.": None,
    "Windows ends its lines so.\r": None,
    " ": None,
}


def reference_quality_metrics(text, window=8):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(tokens[start : start + window])
        for start in range(len(tokens) - window + 1)
    ]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 20 or 100 * n_repeated_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


@pytest.mark.parametrize("window", [8, 3])
def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark, window):
    rng = random.Random(0)
    repetitive_texts = [
        *("a " * n for n in range(12)),
        *(random_words(rng, n, 2) for n in range(60)),
        "#a\n#a\n \n \n#a ",
    ]
    rows = assign_doc_ids([*edge_case_texts(), *repetitive_texts])
    result_df = assess_quality(
        create_documents_df(spark, rows), QualityRules(repeat_window=window)
    ).select("doc_id", *METRIC_COLUMNS[:-1])
    assert sorted(result_df.collect()) == sorted(
        (doc_id, *reference_quality_metrics(text, window)) for doc_id, text in rows
    )


def test_job_matches_reference_metrics_and_labels(spark, sample_dir, sample_rows):
    quality_df = jobs.quality_verdicts(spark, sample_dir)
    result = {row.doc_id: row for row in quality_df.collect()}
    assert all(
        result[doc_id][1:7] == reference_quality_metrics(text)
        for doc_id, text in sample_rows
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    label_matches = [
        result[row.doc_id].kept == row.quality
        for row in labels
        if not result[row.doc_id].base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches) and not any(
        row.kept and row.base_failed for row in result.values()
    )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_each_line_fails_only_the_expected_rule(spark):
    body = random_paragraphs(random.Random(0), 4)
    for row in assess_quality(
        create_documents_df(
            spark, assign_doc_ids([f"{line}\n{body}" for line in LINES])
        )
    ).collect():
        expected_rule = LINES[row.text.split("\n")[0]]
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == (
            [expected_rule] if expected_rule else []
        )
        assert row.kept and row.clean_text == (body if expected_rule else row.text)


def test_rejects_document_when_over_forty_percent_is_removed(spark):
    sixty_chars = " ".join(f"a{n:02}" for n in range(19)) + " zz."
    docs_df = create_documents_df(
        spark,
        [
            (n_removed_chars, f"{sixty_chars}\n{'x' * n_removed_chars}")
            for n_removed_chars in (40, 41)
        ],
    )
    assert sorted(assess_quality(docs_df).select("lost_chars", "kept").collect()) == [
        (40, True),
        (41, False),
    ]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    valid_text = random_paragraphs(random.Random(0), 4)
    docs_df = create_documents_df(
        spark, [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)]
    )
    result = assess_quality(with_conflicting_columns(docs_df, "KEPT")).collect()
    assert [(row.kept, row.clean_text) for row in result] == [
        (True, valid_text)
    ] * 3 + [(False, "")]
    assert conflicting_columns_preserved(result)
    assert assess_quality(create_documents_df(spark, [])).collect() == []
