"""Flatten parent-child hierarchies of any depth into paths, for many forests at once.

The algorithm is pointer doubling. Each node holds a partial path and a pointer to the next
ancestor. Each iteration prepends that ancestor's partial path and adopts its pointer, so a
depth of ``d`` needs about ``log2(d)`` iterations. Nodes in or below a cycle never reach a root
and are dropped.

A forest within the size limit is collected into one array and traversed after a single shuffle.
A larger one is traversed by iterative self-joins, so it is never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from daybook.functions.text import PATH_SEPARATOR
from daybook.operators.joins import allow_skew_split
from daybook.sources.storage import materialize

NODES_PER_ARRAY = 2_000


def flatten_hierarchy(
    nodes: DataFrame,
    forest_col: str,
    nodes_per_array: int = NODES_PER_ARRAY,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``path`` and ``lineage``, the names and the ids from the root down to each node.

    A root is a node whose parent is not among the nodes. A path is null if any name on it is null.

    Args:
        nodes: ``id``, ``parent_id`` and ``name``, with any other columns.
        forest_col: The column that identifies a forest. Ids and parent links are scoped to it.
        nodes_per_array: The maximum size of a forest that is traversed in a single array.
        drawn_from: A superset of ``nodes`` that is cheaper to count, used to estimate forest sizes.
    """
    forest_sizes = (
        (nodes if drawn_from is None else drawn_from).groupBy(forest_col).count()
    )
    large_forests = forest_sizes.filter(f"count > {nodes_per_array}")
    if large_forests.isEmpty():
        return _traverse_with_arrays(nodes, forest_col)
    large_forests = allow_skew_split(large_forests.select(forest_col), forest_col)
    return _traverse_with_arrays(
        nodes.join(large_forests, forest_col, "left_anti"), forest_col
    ).unionByName(
        _traverse_with_joins(
            nodes.join(large_forests, forest_col, "left_semi"), forest_col
        )
    )


def _traverse_with_arrays(nodes: DataFrame, forest_col: str) -> DataFrame:
    """Resolve paths by pointer doubling within one array per forest.

    ``above`` is the next ancestor's 1-based index in the array, or 0 once the root is reached.
    It is -1 once a cycle is detected, so that the path doesn't keep doubling with every iteration.
    """
    ancestor = "parts[part.above - 1]"
    paths_expr = f"""
        aggregate(
            sequence(0, int(log2(size(nodes)))),
            transform(nodes, node -> struct(
                node.name AS path,
                array(node.id) AS lineage,
                coalesce(int(array_position(ids, node.parent_id)), 0) AS above)),
            (parts, hop) -> transform(parts, part -> if(part.above <= 0, part, struct(
                concat({ancestor}.path, '{PATH_SEPARATOR}', part.path) AS path,
                concat({ancestor}.lineage, part.lineage) AS lineage,
                if(array_contains({ancestor}.lineage, part.lineage[0]), -1, {ancestor}.above) AS above))))
    """
    node_struct = struct(*(name for name in nodes.columns if name != forest_col))
    return (
        nodes.groupBy(forest_col)
        .agg(collect_list(node_struct).alias("nodes"))
        .selectExpr(forest_col, "nodes", "nodes.id AS ids")
        .selectExpr(forest_col, "nodes", f"{paths_expr} AS parts")
        .selectExpr(forest_col, "inline(arrays_zip(nodes, parts)) AS (node, part)")
        .filter("part.above = 0")
        .selectExpr(forest_col, "node.*", "part.path", "part.lineage")
    )


def _traverse_with_joins(nodes: DataFrame, forest_col: str) -> DataFrame:
    """Resolve paths by self-joins. ``above`` is the next ancestor's id, or null once the root is reached."""
    paths = nodes.selectExpr(
        forest_col, "id", "name AS path", "array(id) AS lineage", "parent_id AS above"
    )
    unresolved_count = None
    while unresolved_count != 0:
        paths = materialize(_join_next_ancestor(paths, forest_col), "path_parts")
        previous_count = unresolved_count
        unresolved_count = paths.filter("above IS NOT NULL").count()
        if unresolved_count == previous_count:
            # Each iteration resolves the shallowest remaining nodes, so no progress means the rest have no root.
            break
    return nodes.join(paths.filter("above IS NULL").drop("above"), [forest_col, "id"])


def _join_next_ancestor(paths: DataFrame, forest_col: str) -> DataFrame:
    ancestors = paths.selectExpr(
        forest_col, "id AS above", "struct(path, lineage, above) AS ancestor"
    )
    extended_paths = (
        paths.filter("above IS NOT NULL")
        .join(ancestors, [forest_col, "above"], "left")
        .selectExpr(
            forest_col,
            "id",
            f"if(ancestor IS NULL, path, concat(ancestor.path, '{PATH_SEPARATOR}', path)) AS path",
            "if(ancestor IS NULL, lineage, concat(ancestor.lineage, lineage)) AS lineage",
            "ancestor.above AS above",
        )
    )
    return paths.filter("above IS NULL").unionByName(extended_paths)
