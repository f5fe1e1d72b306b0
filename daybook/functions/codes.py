"""Lookup tables and decoding expressions for ledger codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Entity names by record kind. Entity numbers are specific to each book.
TRANSACTION_ENTITIES = {
    "cashflow": "CashFlowTransaction",
    "investment": "InvestmentTransaction",
    "scheduled": "SmartCashFlowTransaction",
}
ENTITIES = {**TRANSACTION_ENTITIES, "category": "CategoryTag", "user_tag": "UserTag"}

# Reconciliation statuses by reconcile_code.
STATUSES = {0: "uncleared", 1: "cleared", 2: "reconciled"}

# Category kinds by type_code; any other code indicates a system category.
CATEGORY_KINDS = {1: "expense", 2: "income"}

# Investment actions by action_code.
ACTIONS = {
    2: "Add Shares",
    3: "Buy",
    5: "Buy to Cover",
    6: "Margin Interest Expense",
    10: "Dividend Income",
    11: "Interest Income",
    17: "Remove Shares",
    19: "Sell",
    21: "Short Sell",
    23: "Stock Split",
}


def decode(code_col: str, labels: Mapping[int, str]) -> Column:
    """Map a column of codes to labels. Unmapped codes become null."""
    return expr(
        f"CASE {code_col} {' '.join(f'WHEN {key} THEN {label!r}' for key, label in labels.items())} END"
    )


def entity_number(kind: str) -> Column:
    """Look up the entity number for ``kind`` in a book's ``entities`` array, aliased as ``<kind>_entity``."""
    index_expr = f"int(array_position(entities.name, '{ENTITIES[kind]}')) - 1"
    return expr(f"get(entities.entity_no, {index_expr}) AS {kind}_entity")


def transaction_kind(entity_col: str = "entity_no") -> Column:
    """Classify a row as cashflow, investment, scheduled or other. Requires its book's ``<kind>_entity`` columns."""
    when_clauses = " ".join(
        f"WHEN {kind}_entity THEN '{kind}'" for kind in TRANSACTION_ENTITIES
    )
    return expr(f"CASE {entity_col} {when_clauses} ELSE 'other' END")
