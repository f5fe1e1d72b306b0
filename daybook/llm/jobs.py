"""Jobs that run each operator on a full table in a data directory and report the results as metrics and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    crc32,
    lit,
    sha2,
    size,
)

from daybook.llm import (
    exact_dedup,
    html_extraction,
    jaccard_join,
    line_dedup,
    lm_scoring,
    packing,
    quality_rules,
    sentence_pieces,
    substring_dedup,
    token_shards,
)
from daybook.llm.support.frames import split_words
from daybook.llm.support.tokenizing import resolve_tokenizer_path
from daybook.sources.storage import resolve_output_folder
from daybook.sources.tables import table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
# End-of-text token id in the WORD_TOKENIZER_FILE vocabulary.
END_OF_TEXT_ID = 49407


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def suffix_tree_scores(
    spark: SparkSession, data_dir: str, folds: int = 10
) -> DataFrame:
    """Fit a suffix tree model with one fold held out, and return every document's log10 probability."""
    docs = _texts(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)
    scores = lm_scoring.fit_suffix_tree(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard_join.near_duplicate_classes(_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen passages, and compute a digest of the remaining words."""
    kept_sha256 = sha2(
        array_join(split_words(coalesce("clean_text", lit(""))), " "), 256
    )
    cleaned = substring_dedup.remove_repeated_windows(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", *substring_dedup.COUNTS, kept_sha256.alias("kept_sha256")
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks and return each document's cleaned text with removal counts."""
    cleaned = line_dedup.remove_repeated_chunks(_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", *line_dedup.COUNT_COLUMNS, col("clean_text").alias("text")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates is kept and a digest of its normalised text."""
    docs = _texts(spark, data_dir).withColumn(
        "text_sha256", sha2(exact_dedup.normalised_text(), 256)
    )
    return exact_dedup.mark_exact_copies(docs).select(
        "doc_id", *exact_dedup.DEDUP_COLUMNS, "text_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its line removals, and whether it passes the quality filter."""
    assessed = quality_rules.assess_quality(_texts(spark, data_dir))
    return assessed.select(
        "doc_id", *quality_rules.METRIC_COLUMNS, *quality_rules.REMOVAL_COLUMNS
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return sentence_pieces.encode_pieces(
        _texts(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order, and list each slot with a checksum of its stored ids."""
    shard_dir = resolve_output_folder(spark, output_dir, "training-shards")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_shards.write_shards(
        _texts(spark, data_dir), tokenizer_path, shard_dir, end_id=END_OF_TEXT_ID
    )
    slot_stats = (
        token_shards.read_index(spark, shard_dir)
        .groupBy("slot", "sequence_no")
        .agg(
            F.sum("length").alias("n_tokens"),
            count("*").alias("n_documents"),
            F.min("doc_id").alias("min_doc_id"),
        )
    )
    shards = token_shards.read_shards(spark, shard_dir)
    return (
        shards.withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
        .join(slot_stats, "slot")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each row of the ``pages`` table in ``data_dir``."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select(
        "page_id", "url", "html"
    )
    return html_extraction.extract_articles(pages)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_texts(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document piece to a sequence and offset, returning a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return packing.pack_pieces(
        packing.cut_into_pieces(docs, tokenizer_path, with_ids=False)
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
