"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = (
    *"block shard row start length count hash lines words split chunk first removed gone document bytes".split(),
    *"fingerprint draw site cohort bundle pool low high digest component _salt _aside_0 _aside_3".split(),
    "a.b",
    "with space",
)
TYPED_VALUES = (
    "NULL",
    "TIMESTAMP '2020-01-01'",
    "1.5",
    "map('k', array(1))",
    "struct(DATE '2020-01-01', X'FF')",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWERCASE_TABLE)


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def random_paragraphs(rng: random.Random, n_lines: int, n_words: int = 12) -> str:
    return "\n".join(f"{random_words(rng, n_words)}." for _ in range(n_lines))


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(30)}"
    return " ".join(tokens)


def edge_case_texts() -> list[str | None]:
    """Return texts covering nulls, blanks, whitespace variants, non-ASCII casing and one very long document."""
    return [
        None,
        "",
        " ",
        "\n\n",
        " \t\v\f\r\n ",
        "one",
        "ONE",
        "  padded\tand\r\nbroken  ",
        "É é İ ß ΣΑΣ ﬁ é",
        "é é İ ß ΣΑΣ ﬁ é",
        "no break em\x1cseparator\x85next\x00nul",
        "😀 汉字 ▁mark ▁▁ <|endoftext|> </s>",
        "same " * 300,
        random_words(random.Random(1), 30_000),
    ]


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> Rows:
    """Assign each text a unique random id, including negative ids and ids that exceed 32 bits."""
    return list(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def create_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add each conflicting column with its own name as the value, plus columns with edge-case data types."""
    typed_exprs = (
        f"{value} AS typed_{index}" for index, value in enumerate(TYPED_VALUES)
    )
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_names)),
        *typed_exprs,
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
