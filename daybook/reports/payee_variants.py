"""Deduplicate payee name variants so that reports group them as a single payee.

Names are normalized to a match key by stripping text added by banks and card terminals, then grouped
by exact key. Avoiding pairwise comparisons keeps the cost linear even when a chain store appears in
every book, and prevents false matches between similar but distinct names.
"""

from __future__ import annotations

from unicodedata import normalize

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lower,
    min_by,
    regexp_replace,
    struct,
    translate,
    trim,
)

from daybook.ledger import Ledger, view
from daybook.operators.joins import allow_skew_split

# Prefixes that banks add to payee names.
BANK_PREFIXES = (
    "card payment to",
    "card payment",
    "card purchase",
    "debit card purchase",
    "direct debit to",
    "direct debit",
    "standing order to",
    "standing order",
    "payment to",
    "pos debit",
    "pos purchase",
    "ach debit",
    "checkcard",
    "pos",
)

# Payment processors that prefix the merchant name with their own name and an asterisk.
PAYMENT_PROCESSORS = ("sq", "tst", "paypal", "pp", "sumup", "zettle", "sp")

# Legal suffixes of company names.
LEGAL_FORMS = (
    *(
        "ltd",
        "limited",
        "inc",
        "incorporated",
        "llc",
        "llp",
        "plc",
        "corp",
        "corporation",
        "co",
        "company",
    ),
    *("gmbh", "sarl", "pty"),
)

# Map accented Latin letters to the base letters used by banks and in NFD-decomposed text.
ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(normalize("NFD", letter)) > 1
)
UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in ACCENTED)

_PREFIX_PATTERN = rf"(?i)\A(?:(?:{'|'.join(BANK_PREFIXES)})[ :*-]+|(?:{'|'.join(PAYMENT_PROCESSORS)}) ?\* ?)++"
_TRADING_NAME_PATTERN = r"(?i) (?:trading as|t/a|d/b/a|dba) .*"
# Treat an unlabeled number as a branch only if zero-padded or long, to preserve "Studio 54" and "Expo 2000".
_BRANCH_PATTERN = r"(?i) ?#\d+| (?:store|branch|no\.) ?\d+\b| (?:0\d{2,}|\d{5,})\b"
_LEGAL_FORM_PATTERN = rf"(?i)(?:(?: ?,| &)? (?:{'|'.join(LEGAL_FORMS)})\b\.?)++\z"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+|(?<=\p{IsLatin})\p{M}+"


@view
def keyed_payees(ledger: Ledger) -> DataFrame:
    """Return all payees with a cleaned name (``bare``) and a ``name_key``, which is empty for blank or null names.

    Cleaning strips bank prefixes, trading names, branch numbers and legal suffixes. The key is also lowercased
    and stripped of accents, whitespace and punctuation. Each step is skipped if its result would be empty.
    """
    stripped_name = regexp_replace(
        "tidy", f"{_PREFIX_PATTERN}|{_TRADING_NAME_PATTERN}|{_BRANCH_PATTERN}", ""
    )
    return (
        ledger.table("payees")
        .withColumn("tidy", trim(regexp_replace("name", r"(?U)\s+", " ")))
        .withColumn(
            "stripped", trim(regexp_replace(stripped_name, _LEGAL_FORM_PATTERN, ""))
        )
        .withColumn("bare", expr("if(stripped != '', stripped, tidy)"))
        .withColumn(
            "letters",
            lower(
                translate(
                    regexp_replace("bare", _NON_ALPHANUMERIC_PATTERN, ""),
                    ACCENTED,
                    UNACCENTED,
                )
            ),
        )
        .withColumn("name_key", expr("coalesce(if(letters != '', letters, bare), '')"))
        .select("payee_id", "book_id", "name", "bare", "name_key")
    )


def payee_variants(ledger: Ledger) -> DataFrame:
    """Assign each payee, including deleted ones, to a group of matching payees within its book.

    ``group_id`` is the group's lowest ``payee_id`` and ``variants`` is its size. ``merged_name`` is the
    most frequent cleaned name, with mixed-case names taking priority. Unnamed payees are never merged.
    """
    payees = keyed_payees(ledger)
    is_mixed_case = col("bare").rlike(r"\p{Lu}") & col("bare").rlike(r"\p{Ll}")
    groups = (
        payees.groupBy("book_id", "name_key", "bare")
        .agg(expr("count(*) AS uses"), expr("min(payee_id) AS first_id"))
        .groupBy("book_id", "name_key")
        .agg(
            expr("min(first_id) AS group_id"),
            min_by("bare", struct(~is_mixed_case, -col("uses"), "bare")).alias(
                "merged_name"
            ),
            expr("sum(uses) AS variants"),
        )
    )
    return payees.join(
        allow_skew_split(groups, "book_id"), ["book_id", "name_key"]
    ).selectExpr(
        "payee_id",
        "book_id",
        "name",
        "name_key",
        "if(name_key = '', payee_id, group_id) AS group_id",
        "if(name_key = '', name, merged_name) AS merged_name",
        "if(name_key = '', 1, variants) AS variants",
    )


def with_merged_payees(ledger: Ledger) -> Ledger:
    """Return a ledger with payee names replaced by their merged names, for use with any report."""
    merged_names = payee_variants(ledger).selectExpr("payee_id", "merged_name AS name")
    return ledger.with_tables(
        payees=ledger.table("payees").drop("name").join(merged_names, "payee_id")
    )
