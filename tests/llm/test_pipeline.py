"""End-to-end pipeline tests on a corpus with one synthetic test case per stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    edge_case_texts,
    random_paragraphs,
    random_words,
    with_conflicting_columns,
    words,
)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, data_folder, tmp_path
):
    rng = random.Random(0)
    clean_docs = {doc_id: random_paragraphs(rng, 20) for doc_id in range(10)}
    body = random_paragraphs(rng, 40)
    passage = " ".join(words(clean_docs[3])[:60])
    prefix = random_words(rng, 50)
    suffix = f"{random_words(rng, 50)}."
    dirty_docs = {
        10: " | ".join(words(random_words(rng, 40))),
        11: f"Home | News | Contact\n{body}",
        12: f"{random_paragraphs(rng, 30)}\n{clean_docs[1]}",
        13: clean_docs[2].replace("\n", " ") + " More.",
        14: f"{prefix} {passage} {suffix}",
        15: None,
    }
    input_dir = data_folder([*clean_docs.items(), *dirty_docs.items()])
    output_dir = tmp_path / "prepared"
    packed = corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()

    stage_outputs = [
        spark.read.parquet(str(output_dir / name)).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(row.asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in stage_outputs
        for row in rows
    )
    assert all(row.n_chars == len(row.text) for rows in stage_outputs for row in rows)
    quality_filtered, line_deduped, near_deduped, substring_deduped = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )
    assert (
        set(dirty_docs) - set(quality_filtered) == {10, 15}
        and quality_filtered[11] == body
    )
    assert len(line_deduped[12].split("\n")) < 38
    assert set(line_deduped) - set(near_deduped) == {13}
    assert (
        substring_deduped[14] == f"{prefix} {suffix}"
        and clean_docs.items() <= substring_deduped.items()
    )
    assert {row.doc_id for row in packed} == set(substring_deduped)

    files = sorted(output_dir.rglob("part-*"))
    assert sorted(
        corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()
    ) == sorted(packed)
    assert sorted(output_dir.rglob("part-*")) == files


def test_stages_handle_edge_case_rows_and_preserve_input_columns(spark):
    text = random_paragraphs(random.Random(1), 6)
    rows = [
        *enumerate(edge_case_texts()),
        (None, text),
        (None, None),
        (50, text),
        (50, text),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "clean_text", "n_words"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "")
        output_rows = result_df.collect()
        assert result_df.columns == docs_df.columns and conflicting_columns_preserved(
            output_rows
        )
        assert (50, text, "kept") in [
            (row.doc_id, row.text, row.kept) for row in output_rows
        ]
    assert corpus_pipeline.pack_sequences(spark, docs_df, "").filter(
        "piece = 0"
    ).count() == len(rows)


def test_empty_input(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).collect() == []
