"""Line-level quality filters, implemented with Spark SQL functions only and without a shuffle.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are removed. A
document is rejected if this removes too much of its text, or if it is too short or too repetitive.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daybook.llm.support.frames import (
    WHITESPACE_PATTERN,
    with_columns_no_inline,
    restore_passthrough_columns,
    alias_passthrough_columns,
    text_or_empty,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Sentence-ending punctuation: Latin marks before whitespace or end of line, marks from other scripts anywhere.
SENTENCE_END_PATTERN = rf"""[.!?…]["'”’»)\]]*(?:{WHITESPACE_PATTERN}|$)|:{WHITESPACE_PATTERN}*$|[。！？।؟]"""
# Runs of two or more emphatic or decorative punctuation marks.
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>~^=]{2,}"
# Separators between menu or breadcrumb items.
MENU_SEPARATOR_PATTERN = rf"\|| [>›·•/](?:{WHITESPACE_PATTERN}|$)"
# Common phrases in legal notices, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)
REMOVAL_COLUMNS = (*(f"n_{rule}_lines" for rule in LINE_RULES), "lost_chars")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Ratios are integer percentages so that boundary comparisons are exact."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss_percent: int = 40
    max_separator_percent: int = 15
    max_mark_run_percent: int = 25
    max_boilerplate_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, ``clean_text`` with failing lines removed, and the ``kept`` flag to each document.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words in repeated n-grams.
    ``base_failed`` flags too few words or too many repeated ones. Otherwise a document is kept unless its
    failing lines contain too large a fraction of its word characters (``lost_chars``). Blank lines never fail.

    Rows are evaluated independently, so ids may be null or duplicated. A null text is treated as empty and rejected.
    Runs in O(n log n) in the text length. Other columns pass through, except those replaced by an output column of
    the same name. Empty input yields an empty result.
    """
    df = with_columns_no_inline(
        alias_passthrough_columns(docs, "text"),
        split=transform(split(text_or_empty(), "\n"), _with_words),
    )
    df = with_columns_no_inline(
        df,
        words=flatten(col("split.words")),
        lines=transform(
            "split", lambda line: _evaluate_line(line.text, line.words, rules)
        ),
    )
    non_blank_lines = F.filter("lines", lambda line: line.chars > 0).getField("text")
    df = with_columns_no_inline(
        df.drop("split"),
        n_words=size("words").cast("long"),
        word_chars=_array_sum(col("lines.chars")),
        n_symbols=regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(
            size(non_blank_lines) - size(array_distinct(non_blank_lines))
        ).cast("long"),
        n_repeat_words=_count_repeated_words(col("words"), rules.repeat_window),
        lost_chars=_array_sum(
            F.filter("lines", lambda line: line.fault.isNotNull()).getField("chars")
        ),
        clean_text=array_join(
            F.filter("lines", lambda line: line.fault.isNull()).getField("text"), "\n"
        ),
        **{
            f"n_{rule}_lines": _count_failing_lines(col("lines"), rule)
            for rule in LINE_RULES
        },
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    exceeds_max_loss = 100 * col("lost_chars") > rules.max_loss_percent * col(
        "word_chars"
    )
    base_failed = too_short | too_repetitive
    df = df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
    )
    return restore_passthrough_columns(
        df, docs, *METRIC_COLUMNS, *REMOVAL_COLUMNS, "clean_text"
    )


def _with_words(line: Column) -> Column:
    return struct(line.alias("text"), split_words(line).alias("words"))


def _evaluate_line(line: Column, words: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's text, its word character count and the first rule it fails, if any."""
    n_words = size(words)

    def exceeds_density(pattern: str, max_percent: int) -> Column:
        return 100 * regexp_count(line, lit(pattern)).cast(
            "long"
        ) > max_percent * n_words.cast("long")

    phrases = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    failed_rule = (
        when(n_words == 0, lit(None))
        .when(
            exceeds_density(MENU_SEPARATOR_PATTERN, rules.max_separator_percent),
            "navigation",
        )
        .when(
            (n_words <= rules.max_boilerplate_words)
            & line.rlike(rf"(?iu)\b(?:{phrases})\b"),
            "boilerplate",
        )
        .when(
            ~line.rlike(SENTENCE_END_PATTERN)
            | exceeds_density(PUNCTUATION_RUN_PATTERN, rules.max_mark_run_percent),
            "punctuation",
        )
    )
    return struct(
        line.alias("text"),
        length(array_join(words, "")).alias("chars"),
        failed_rule.alias("fault"),
    )


def _count_failing_lines(lines: Column, rule: str) -> Column:
    return size(F.filter(lines, lambda line: line.fault == rule)).cast("long")


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by an n-gram of ``window`` words that occurs more than once.

    Most texts take the fast path, where all window hashes are distinct. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", *(get(words, start + offset) for offset in range(window)))
        return struct(text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, index - 1).words) | (
                ngram.words == get(sorted_ngrams, index + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).getField("start"))

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, lit(window)),
            )
        )

    n_windows = size(words) - window + 1
    hashes = F.slice(_window_hashes(words, window), 1, n_windows)
    all_distinct = (n_windows <= 1) | (size(array_distinct(hashes)) == n_windows)
    sorted_ngrams = sort_array(transform(sequence(lit(0), n_windows - 1), build_ngram))
    return when(all_distinct, lit(0).cast("long")).otherwise(
        _chain_transforms(sorted_ngrams, find_duplicate_starts, count_covered_words)
    )


def _window_hashes(words: Column, window: int) -> Column:
    """Hash the k words at each start position by doubling, where k is the largest power of two <= ``window``."""

    def make_doubling_step(span: int) -> Callable[[Column], Column]:
        return lambda hashes: zip_with(
            hashes,
            F.slice(hashes, span + 1, size(hashes)),
            lambda a, b: a.bitwiseXOR(shiftleft(b, span)),
        )

    steps = (make_doubling_step(1 << power) for power in range(window.bit_length() - 1))
    return _chain_transforms(transform(words, lambda word: xxhash64(word)), *steps)


def _chain_transforms(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply steps in order. Mapping over a one-element array avoids re-evaluating a step's input on each reference."""
    return reduce(transform, steps, array(value))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
