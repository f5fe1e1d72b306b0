"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, then packing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///prepared

Each stage reads the previous stage's output. All stages except the last preserve the input columns and update
``text`` and ``n_chars``. The first stage drops null and empty texts; later stages drop a document only if they
remove all of its words. See each operator for how it handles null or duplicate ids, very long texts, extra
columns and empty tables.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from daybook import build_session
from daybook.llm import jaccard_join, jobs, line_dedup, quality_rules, substring_dedup
from daybook.llm.support.frames import (
    WORD_PATTERN,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from daybook.sources.storage import (
    SHUFFLE_CLEANUP_SETTING,
    is_complete,
    success_marker_writer,
    resolve_output_folder,
    session_setting,
)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _apply_text_operator(docs, quality_rules.assess_quality, keep="kept")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence."""
    return _apply_text_operator(
        docs,
        line_dedup.remove_repeated_chunks,
        keep=f"n_removed_chunks = 0 OR clean_text RLIKE r'{WORD_PATTERN}'",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 20 words, keeping the first occurrence."""
    return _apply_text_operator(
        docs,
        substring_dedup.remove_repeated_windows,
        keep="n_removed = 0 OR n_removed < n_words",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 4096 tokens."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to ``<output_dir>/<stage name>``. Rerunning with the same ``output_dir`` resumes after
    the last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus-pipeline")
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        if not is_complete(spark, path):
            with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
                success_marker_writer(stage(spark, docs, sf_dir)).parquet(
                    path, compression="zstd"
                )
        docs = spark.read.parquet(path)
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], keep: str
) -> DataFrame:
    """Apply an operator, filter on ``keep``, replace ``text`` with ``clean_text`` and restore the input columns."""
    filtered_df = operator(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    ).filter(keep)
    updated_cols = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("long"),
    }
    return restore_passthrough_columns(filtered_df.withColumns(updated_cols), docs)


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
