"""Cluster books by spending profile using k-means.

Categories are user-defined, so profile dimensionality is unbounded, but MLlib keeps its centroids
in a single process. MLlib is therefore only used to initialize the clusters, on feature-hashed
profiles. Lloyd iterations, implemented as joins, then run on the full profiles until the cluster
assignments converge.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get, lit

from daybook.functions.text import top_category
from daybook.ledger import Ledger
from daybook.model.categories import filter_by_category
from daybook.model.lines import period_lines
from daybook.operators.joins import allow_skew_split
from daybook.operators.ranking import sum_over_group
from daybook.reports.spending import IS_EXPENSE, aggregate_by_category
from daybook.sources.storage import ScratchSpace

log = logging.getLogger(__name__)

# The size of the hashed feature vector only affects how many exact iterations are needed.
SKETCH_DIMENSIONS = 256
SEED = 1

# Squared distances within this tolerance are treated as equal.
DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PeerGroups:
    """Result of clustering books.

    ``members`` holds each book's cluster and squared distance to its centroid.
    ``means`` holds each cluster's size and centroid.
    """

    members: DataFrame
    means: DataFrame


def build_spending_profiles(ledger: Ledger) -> DataFrame:
    """Compute each top-level category's line count and ``share`` of a book's outflows in the period."""
    outflows = period_lines(ledger).filter("amount_base < 0")
    return (
        filter_by_category(
            aggregate_by_category(outflows),
            ledger,
            f"{IS_EXPENSE} AND category IS NOT NULL",
        )
        .groupBy("book_id", top_category().alias("top_category"))
        .agg(expr("sum(lines) AS lines"), expr("sum(spent_base) AS spent"))
        .withColumn("book_total", sum_over_group("spent", "book_id"))
        .selectExpr(
            "book_id",
            "top_category",
            "lines",
            "double(spent) / double(book_total) AS share",
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 5) -> PeerGroups:
    """Assign books to ``k`` clusters numbered from 0, or fewer if there are fewer distinct profiles.

    Each iteration assigns books to their nearest centroid and, if there are fewer than ``k`` clusters, seeds
    a new one from the farthest profile. Both steps reduce the total distance, which guarantees convergence.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    with ScratchSpace(profiles.sparkSession, "peer-groups") as scratch:
        profiles = scratch.table(profiles)
        assignments = scratch.table(_initialize_clusters(profiles, k))
        while assignments is not None:
            cluster_sizes = dict(
                sorted(assignments.groupBy("cluster").count().collect())
            )
            reindexed_df = assignments.replace(
                {cluster: i for i, cluster in enumerate(cluster_sizes)},
                subset=["cluster"],
            )
            centroids = scratch.table(
                _compute_centroids(profiles, reindexed_df, [*cluster_sizes.values()])
            )
            distances = scratch.table(
                _compute_distances(
                    profiles, reindexed_df, centroids, len(cluster_sizes)
                )
            )
            assignments = _reassign_clusters(distances, len(cluster_sizes), k)
        members = distances.select("book_id", "lines", "cluster", "distance")
        return PeerGroups(scratch.result(members), scratch.result(centroids))


def _reassign_clusters(distances: DataFrame, count: int, k: int) -> DataFrame | None:
    """Return the cluster assignments for the next iteration, or None if they have converged."""
    num_to_reassign, farthest_profile = distances.agg(
        expr(f"count_if(distance > nearest_distance + {DISTANCE_TOLERANCE})"),
        expr(
            f"max_by(profile, struct(nearest_distance, profile)) FILTER (WHERE nearest_distance > {DISTANCE_TOLERANCE})"
        ),
    ).first()
    log.info("%d clusters, %d books nearer to another", count, num_to_reassign)
    if count < k and farthest_profile is not None:
        return distances.selectExpr(
            "book_id", f"if(profile = {farthest_profile}, {count}, nearest) AS cluster"
        )
    return (
        distances.selectExpr("book_id", "nearest AS cluster")
        if num_to_reassign
        else None
    )


def _initialize_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Compute initial assignments with MLlib k-means on feature-hashed profiles.

    Each category adds its share to one dimension with a hash-derived sign, which preserves distances in expectation.
    """
    if profiles.isEmpty():
        return profiles.selectExpr("book_id", "0 AS cluster")
    features_expr = f"transform(sequence(0, {SKETCH_DIMENSIONS - 1}), n -> coalesce(try_element_at(sums, n), 0D))"
    vectors = (
        profiles.groupBy(
            "book_id",
            expr(f"pmod(hash(top_category), {SKETCH_DIMENSIONS}) AS dimension"),
        )
        .agg(expr("sum(if(xxhash64(top_category) < 0, -share, share)) AS total"))
        .groupBy("book_id")
        .agg(expr("map_from_entries(collect_list(struct(dimension, total))) AS sums"))
        .select("book_id", array_to_vector(expr(features_expr)).alias("features"))
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=k, seed=SEED, tol=1e-3, maxIter=50, solver="row", predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).select("book_id", "cluster")


def _compute_centroids(
    profiles: DataFrame, assignments: DataFrame, cluster_sizes: list[int]
) -> DataFrame:
    return (
        profiles.join(assignments, "book_id")
        .groupBy("cluster", "top_category")
        .agg(expr("sum(share) AS total"))
        .withColumn("books", get(lit(cluster_sizes), "cluster").cast("bigint"))
        .selectExpr("cluster", "books", "top_category", "total / books AS mean_share")
    )


def _compute_distances(
    profiles: DataFrame, assignments: DataFrame, centroids: DataFrame, count: int
) -> DataFrame:
    """Compute each book's squared distance to its assigned and nearest centroids.

    Uses the expansion |x|^2 - 2 * dot(x, m) + |m|^2, which only needs the categories that a book uses.
    ``profile`` is a hash shared by books with identical spending profiles.
    """
    cluster_ids = range(max(count, 1))
    pivoted_centroids = centroids.groupBy("top_category").agg(
        *(
            expr(f"sum(if(cluster = {i}, mean_share, 0)) AS mean_{i}")
            for i in cluster_ids
        )
    )
    squared_norms = pivoted_centroids.agg(
        array(*(expr(f"sum(mean_{i} * mean_{i})") for i in cluster_ids))
    ).scalar()
    partial_sums = array(
        *(expr(f"sum(share * (share - 2 * mean_{i}))") for i in cluster_ids)
    )
    return (
        profiles.join(
            allow_skew_split(pivoted_centroids, "top_category"), "top_category"
        )
        .groupBy("book_id")
        .agg(
            expr("sum(lines) AS lines"),
            expr("bit_xor(xxhash64(top_category, float(share))) AS profile"),
            partial_sums.alias("partial_sums"),
        )
        .withColumn("lengths", squared_norms)
        .withColumn(
            "to_means",
            array(
                *(
                    expr(f"greatest(partial_sums[{i}] + lengths[{i}], 0)")
                    for i in cluster_ids
                )
            ),
        )
        .join(assignments, "book_id")
        .selectExpr(
            "book_id",
            "lines",
            "profile",
            "cluster",
            "to_means[cluster] AS distance",
            "array_min(to_means) AS nearest_distance",
            "int(array_position(to_means, array_min(to_means))) - 1 AS nearest",
        )
    )
