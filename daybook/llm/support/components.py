"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, posexplode, when

from daybook.llm.support.frames import salted_join
from daybook.sources.storage import ScratchSpace


def build_star_forest(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Rewrite edges (``low`` < ``high``) until each component is a star centred on its minimum node.

    The edge count never increases, and the number of iterations is logarithmic in the component size.
    """
    edges = scratch.table(edges.select("low", "high"))
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min(edges["low"]).alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["low"], by=col("high"), how="left")
    return joined.select(coalesce("least", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = salted_join(edges, min_neighbours, ["high"], by=col("low"))
    return joined.select(col("least").alias("low"), new_high.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )
