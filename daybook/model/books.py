"""Book-level metadata: ids, entity numbers and base currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import mode

from daybook.functions.codes import ENTITIES, entity_number
from daybook.ledger import Ledger, view


def get_book_ids(ledger: Ledger) -> DataFrame:
    """Return every ``book_id``, for reports that include empty books."""
    return ledger.table("books").select("book_id")


@view
def entity_numbers(ledger: Ledger) -> DataFrame:
    """Return each book's entity number for each entity type, or null if the book lacks that type."""
    return ledger.table("books").select(
        "book_id", *map(entity_number, ENTITIES), "has_tag_bridge"
    )


@view
def base_currencies(ledger: Ledger) -> DataFrame:
    """Return the ``base_currency`` of each book."""
    return infer_base_currency(
        ledger.table("books"), ledger.live("accounts"), "book_id"
    )


def infer_base_currency(
    settings: DataFrame, accounts: DataFrame, book_key: str
) -> DataFrame:
    """Return each book's ``home_currency``, falling back to its most frequent account ``currency``, then null."""
    currency_modes = accounts.groupBy(book_key).agg(
        mode("currency", deterministic=True).alias("commonest")
    )
    return settings.join(currency_modes, book_key, "left").selectExpr(
        book_key, "if(home_currency != '', home_currency, commonest) AS base_currency"
    )
