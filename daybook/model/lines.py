"""Split lines, the grain of all spending and income analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from daybook.functions.dates import in_date_range, month_number_col
from daybook.functions.money import convert_to_cents
from daybook.ledger import Ledger, view
from daybook.model.accounts import posted
from daybook.model.books import base_currencies
from daybook.model.categories import with_category, with_tags
from daybook.model.transactions import entries, transaction_parts, with_payee
from daybook.model.transfers import with_transfer_account
from daybook.operators.joins import broadcast_if_small, allow_skew_split
from daybook.operators.parts import PARTITION_COLUMN
from daybook.rates.convert import (
    to_base_cents,
    has_only_spot_rates,
    with_rate_into_own_base,
    with_rate_as_of,
)

_LINE_COLUMNS = (
    "line_id",
    "book_id",
    "txn_id",
    "txn_date",
    "account_id",
    "account",
    "currency",
    "payee",
    "kind",
    "category_id",
    "category",
    "category_leaf",
    "category_kind",
    "amount",
    "note",
    "is_transfer",
)


def join_posted_transactions(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Inner join lines to posted transactions, adding the transaction's date, account and flags."""
    return _join_posted_partitioned(lines, ledger).drop(PARTITION_COLUMN)


def _join_posted_partitioned(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Join lines to posted transactions. In a large ledger, both are shuffled once, using ``transaction_parts``."""
    headers = entries(ledger).selectExpr(
        "txn_id",
        "entity_no",
        "account_id",
        "payee_id",
        "entered_secs",
        "txn_date",
        "status",
        "excluded",
    )
    derived_columns = {
        "is_transfer": expr("transfer_ref IS NOT NULL"),
        "month_no": month_number_col("txn_date"),
    }
    partitioner = transaction_parts(ledger)
    joined = (
        partitioner.deal(lines).join(
            partitioner.deal(headers), [PARTITION_COLUMN, "txn_id"]
        )
        if partitioner
        else lines.join(headers, "txn_id")
    )
    return posted(joined, ledger, partitioner).withColumns(derived_columns)


def _categorize_partitioned(lines: DataFrame, ledger: Ledger) -> DataFrame:
    partitioner = transaction_parts(ledger)
    return with_category(
        _join_posted_partitioned(lines, ledger),
        ledger,
        partitioner and partitioner.asked_by(ledger.live("split_lines")),
    )


def _with_category_and_payee(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Join lines to posted transactions and add category and payee.

    ``lines`` must come from the live rows of this ledger's ``split_lines`` table.
    """
    return with_payee(
        _categorize_partitioned(lines, ledger), ledger, transaction_parts(ledger)
    ).drop(PARTITION_COLUMN)


@view
def posted_lines(ledger: Ledger) -> DataFrame:
    """Return live lines of posted transactions, with payee and category ids."""
    return join_posted_transactions(ledger.live("split_lines"), ledger)


@view
def categorized_lines(ledger: Ledger) -> DataFrame:
    """Return ``posted_lines`` with category columns, for jobs that need them before aggregating."""
    return _categorize_partitioned(ledger.live("split_lines"), ledger).drop(
        PARTITION_COLUMN
    )


def is_reportable(period: tuple[date, date] | None = None) -> Column:
    """Return a predicate for posted lines that count as spending or income: neither transfers nor excluded."""
    condition = expr("NOT is_transfer AND excluded = 0")
    return condition & in_date_range(*period) if period else condition


def with_base_amount(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``fx_rate`` as of the transaction date and ``amount_base``, rounded to cents per line."""
    return with_rate_as_of(lines, ledger, "txn_date").withColumn(
        "amount_base", to_base_cents("amount", ledger)
    )


@view
def converted_lines(ledger: Ledger) -> DataFrame:
    """Return ``posted_lines`` with amounts converted to the base currency."""
    return with_base_amount(posted_lines(ledger), ledger)


@view
def period_lines(ledger: Ledger) -> DataFrame:
    """Return the period's reportable ``converted_lines``, with the columns used by spending and income reports."""
    reportable_lines = converted_lines(ledger).filter(
        is_reportable(ledger.params.period)
    )
    return reportable_lines.selectExpr(
        "line_id",
        "book_id",
        "txn_date",
        "month_no",
        "kind",
        "account",
        "payee_id",
        "category_id",
        "amount",
        "currency",
        "amount_base",
        "note",
    )


def with_home_amount(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add each book's ``base_currency``, and ``amount_home`` in that currency, to lines within the period."""
    book_currencies = base_currencies(ledger)
    lines_with_currency = lines.join(
        broadcast_if_small(
            allow_skew_split(book_currencies, "book_id"), ledger.table("books")
        ),
        "book_id",
    )
    lines_with_rate = with_rate_into_own_base(
        lines_with_currency, ledger, "txn_date", book_currencies
    )
    return lines_with_rate.withColumn(
        "amount_home", convert_to_cents("amount", derived_rate=True)
    )


@view
def transfer_lines(ledger: Ledger) -> DataFrame:
    """Return posted transfer legs with their counterpart account, where it can be resolved."""
    legs = ledger.live("split_lines").filter("transfer_ref IS NOT NULL")
    return join_posted_transactions(with_transfer_account(legs, ledger), ledger)


def resolve_transfer_counterparts(ledger: Ledger) -> DataFrame:
    """Return each transfer leg's reference, reference kind and counterpart account."""
    return transfer_lines(ledger).selectExpr(
        "line_id",
        "book_id",
        "account_id",
        "transfer_ref",
        "ref_kind",
        "transfer_account_id",
        "transfer_account",
    )


@view
def lines_with_tags(ledger: Ledger) -> DataFrame:
    """Return posted lines that have at least one named tag."""
    tagged_lines = with_tags(
        ledger.live("split_lines").filter("size(tag_nos) > 0"), ledger
    )
    return join_posted_transactions(tagged_lines.filter("tags IS NOT NULL"), ledger)


def get_split_tags(ledger: Ledger) -> DataFrame:
    """Return the sorted tag names of each tagged line."""
    return lines_with_tags(ledger).selectExpr("line_id", "book_id", "tags")


@view
def ledger_lines(ledger: Ledger) -> DataFrame:
    """Return one denormalised row per posted line, with its transaction, category, transfer account and tags.

    Most lines are neither transfers nor tagged. They bypass those joins to avoid skew
    on the null join key.
    """
    lines = ledger.live("split_lines")
    has_no_transfer_or_tags = expr(
        "transfer_ref IS NULL AND (size(tag_nos) > 0) IS NOT TRUE"
    )
    enriched_lines = with_transfer_account(
        with_tags(lines.filter(~has_no_transfer_or_tags), ledger), ledger
    )
    all_lines = enriched_lines.unionByName(
        lines.filter(has_no_transfer_or_tags), allowMissingColumns=True
    )
    return _with_category_and_payee(all_lines, ledger).selectExpr(
        *_LINE_COLUMNS,
        "transfer_account_id",
        "transfer_account",
        "tags",
        "status",
        "excluded",
    )


@view
def named_lines(ledger: Ledger) -> DataFrame:
    """Return ``posted_lines`` with category and payee names.

    A job that already builds ``ledger_lines`` can override this view with that result.
    """
    return _with_category_and_payee(ledger.live("split_lines"), ledger)


@view
def lines_in_base(ledger: Ledger) -> DataFrame:
    """Return one denormalised row per posted line, converted at the exchange rate as of its transaction date."""
    return convert_to_base_currency(named_lines(ledger), ledger)


@view
def full_lines_in_base(ledger: Ledger) -> DataFrame:
    """Return ``ledger_lines``, including tags, status and transfer account, converted as in ``lines_in_base``."""
    enriched_lines = ledger_lines(ledger)
    converted = with_base_amount(enriched_lines, ledger)
    return converted.selectExpr(
        *enriched_lines.columns,
        f"'{ledger.params.base}' AS base_currency",
        "fx_rate",
        "amount_base",
    )


def convert_to_base_currency(enriched_lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Convert lines that already have payee and category to the base currency, in the ``lines_in_base`` schema."""
    return with_base_amount(enriched_lines, ledger).selectExpr(
        *_LINE_COLUMNS,
        "excluded",
        f"'{ledger.params.base}' AS base_currency",
        "fx_rate",
        "amount_base",
    )


def rebase_lines(ledger: Ledger, base_currency: str) -> DataFrame:
    """Convert posted lines to another base currency. ``spot_only`` flags that the currency has no daily rates."""
    rebased_ledger = ledger.with_params(base=base_currency)
    return converted_lines(rebased_ledger).select(
        "line_id",
        "book_id",
        "txn_date",
        "currency",
        "amount",
        lit(rebased_ledger.params.base).alias("base_currency"),
        "fx_rate",
        "amount_base",
        has_only_spot_rates(rebased_ledger).alias("spot_only"),
    )
