"""Categories and user tags, which share one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from daybook.functions.codes import CATEGORY_KINDS, decode
from daybook.functions.text import join_sorted_labels
from daybook.ledger import Ledger, view
from daybook.model.books import entity_numbers
from daybook.operators.hierarchy import flatten_hierarchy
from daybook.operators.joins import broadcast_if_small, left_join_salting_nulls
from daybook.operators.parts import Parts


def _get_live_tags_by_kind(ledger: Ledger, kind: str) -> DataFrame:
    entity_lookup = entity_numbers(ledger).selectExpr(
        "book_id", f"{kind}_entity AS wanted"
    )
    return (
        ledger.live("ledger_tags")
        .join(entity_lookup, "book_id")
        .filter("entity_no = wanted")
    )


@view
def category_nodes(ledger: Ledger) -> DataFrame:
    """Return ``category_tree`` with ``lineage``, the ids from the root down to the category itself."""
    nodes = (
        _get_live_tags_by_kind(ledger, "category")
        .withColumn(
            "kind", coalesce(decode("type_code", CATEGORY_KINDS), lit("system"))
        )
        .selectExpr(
            "book_id",
            "tag_id AS id",
            "parent_id",
            "name",
            "kind",
            "hidden",
            "tax_ref_us",
            "tax_ref_ca",
        )
    )
    return flatten_hierarchy(
        nodes, "book_id", drawn_from=ledger.table("ledger_tags")
    ).selectExpr(
        "id AS category_id",
        "book_id",
        "name",
        "path AS full_name",
        "parent_id",
        "size(lineage) - 1 AS depth",
        "kind",
        "hidden",
        "tax_ref_us",
        "tax_ref_ca",
        "lineage",
    )


@view
def category_tree(ledger: Ledger) -> DataFrame:
    """Return live categories with their full path and depth. ``kind`` is not inherited from the parent.

    A category whose parent is deleted or missing becomes a root.
    """
    return category_nodes(ledger).drop("lineage")


@view
def user_tags(ledger: Ledger) -> DataFrame:
    """Return the live user-defined tags that can be applied to lines."""
    return _get_live_tags_by_kind(ledger, "user_tag").selectExpr(
        "tag_id", "book_id", "name", "description"
    )


@view
def _category_lookup(ledger: Ledger) -> DataFrame:
    lookup = category_tree(ledger).selectExpr(
        "category_id",
        "full_name AS category",
        "name AS category_leaf",
        "kind AS category_kind",
    )
    return broadcast_if_small(lookup, ledger.table("ledger_tags"))


def with_category(
    df: DataFrame, ledger: Ledger, partitioner: Parts | None = None
) -> DataFrame:
    """Left join on ``category_id`` to add ``category`` (the full path), ``category_leaf`` and ``category_kind``."""
    if partitioner:
        return partitioner.look_up(df, _category_lookup(ledger), "category_id", "left")
    return left_join_salting_nulls(df, _category_lookup(ledger), "category_id")


def filter_by_category(
    df: DataFrame, ledger: Ledger, condition: Column | str
) -> DataFrame:
    """Keep rows whose category matches ``condition``, adding the same columns as ``with_category``."""
    return df.join(_category_lookup(ledger).filter(condition), "category_id")


def with_tag_names(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Resolve each line's ``tag_nos`` to ``tag_names``, including deleted tags. Input rows must be distinct."""
    tag_lookup = ledger.table("ledger_tags").selectExpr(
        "book_id", "tag_no", "name AS tag"
    )
    return (
        lines.selectExpr("*", "explode_outer(array_distinct(tag_nos)) AS tag_no")
        .join(tag_lookup, ["book_id", "tag_no"], "left")
        .groupBy(*lines.columns)
        .agg(expr("collect_list(tag) AS tag_names"))
    )


def with_tags(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add ``tags``, a sorted, comma-separated string of each line's tag names."""
    return (
        with_tag_names(lines, ledger)
        .withColumn("tags", join_sorted_labels(col("tag_names"), ", "))
        .drop("tag_names")
    )


@view
def budget_targets(ledger: Ledger) -> DataFrame:
    """Return live budget targets in the book's home currency. ``effective`` is the raw period code."""
    return (
        ledger.table("ledger_tags")
        .selectExpr("book_id", "tag_id AS category_id", "inline(budget_targets)")
        .filter("deletion_count = 0")
        .selectExpr("book_id", "budget", "category_id", "effective", "amount AS target")
    )
