"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., ICDE 2017).

The global shingle order is partitioned into fragments, splitting each document's set into disjoint segments. A
pair's overlap is computed independently per fragment and then summed. ``jaccard_candidates`` generates the
candidate pairs. Documents with identical sets are joined through a single representative.

A document's set contains its distinct n-grams of ``shingle_words`` words, ASCII-lowercased and compared by hash;
a shorter text forms a single shingle. Null or blank text has an empty set and never matches, nor does a row with
a null id. Rows that share an id are treated as one document, using the first of their texts that contains words.
Long texts are not truncated, and empty input returns an empty DataFrame. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    size,
    struct,
    transform,
)

from daybook.llm import jaccard_candidates
from daybook.llm.support.components import build_star_forest
from daybook.llm.support.frames import hint_shuffle_hash, salted_join
from daybook.sources.storage import ScratchSpace

TILE_SIZE = 1000


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge when their Jaccard similarity is at least ``percent`` / 100. A large cluster has too
    many edges to enumerate and needs only a few to be connected, so each candidate group's leader is compared with
    its members first. A second pass checks all pairs that could still merge two components, so no connection is
    missed.
    """
    with ScratchSpace(docs.sparkSession, "jaccard-classes") as scratch:
        join = _JaccardJoin(docs, shingle_words, percent, tile_size, scratch)
        initial_members = _initialize_components(join.members).withColumn(
            "probe", col("doc_id") == col("leader")
        )
        forest = build_star_forest(join.links(initial_members), scratch)
        bridge_edges = join.links(
            scratch.table(
                _filter_bridge_candidates(_with_component(join.members, forest))
            )
        )
        forest = build_star_forest(
            forest.unionByName(bridge_edges.select("low", "high")), scratch
        )
        components = _with_component(join.representatives, forest).select(
            "digest", "component"
        )
        return scratch.result(
            join.membership(components, "component").withColumnRenamed(
                "component", "component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_size: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from each row to its ``representative``.

    Pairs have the columns ``low``, ``high``, ``overlap`` and ``union``. A cluster of n near-duplicates can produce
    about n^2/2 pairs; ``near_duplicate_classes`` avoids enumerating them.
    """
    with ScratchSpace(docs.sparkSession, "jaccard-pairs") as scratch:
        join = _JaccardJoin(docs, shingle_words, percent, tile_size, scratch)
        representatives = join.representatives.withColumnRenamed(
            "doc_id", "representative"
        )
        membership = join.membership(representatives, "representative")
        pairs = join.links(
            scratch.table(
                _filter_bridge_candidates(_initialize_components(join.members))
            )
        )
        return scratch.result(pairs), scratch.result(membership)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest id in each component and all rows with a null id."""
    components = near_duplicate_classes(docs, shingle_words, percent)
    duplicate_ids = hint_shuffle_hash(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class _JaccardJoin:
    """Intermediate tables for one join: profiles, one representative per distinct set, and candidate groups."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        percent: int,
        tile_size: int,
        scratch: ScratchSpace,
    ) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )
        self._percent = percent
        self._tile_size = tile_size
        self._scratch = scratch
        self._profiles = scratch.table(
            jaccard_candidates.build_shingle_profiles(docs, shingle_words, percent)
        )
        digest_groups = self._profiles.filter("digest IS NOT NULL").groupBy("digest")
        self.representatives = digest_groups.agg(F.min("doc_id").alias("doc_id"))
        eligible_profiles = self._profiles.filter("size(prefix) > 0").join(
            hint_shuffle_hash(self.representatives), "doc_id", "left_semi"
        )
        self.members = scratch.table(
            jaccard_candidates.build_candidate_groups(eligible_profiles, percent)
        )
        self._n_members = self.members.count()

    def links(self, members: DataFrame) -> DataFrame:
        """Return the candidate pairs whose overlap, summed across fragments, meets the similarity threshold."""
        candidates = jaccard_candidates.candidate_pairs(
            members, self._percent, self._tile_size, self._n_members
        )
        pair_docs = self._scratch.table(candidates.distinct()).withColumn(
            "doc_id", explode(array("low", "high"))
        )
        shingle_sets = self._profiles.filter("size(shared) > 0").select(
            "doc_id", "n_shingles", "shared", "cuts"
        )
        segments = salted_join(
            pair_docs, shingle_sets, ["doc_id"], by=struct("low", "high")
        ).select("low", "high", "n_shingles", inline(transform("cuts", _slice_segment)))
        segment_pairs = segments.groupBy("low", "high", "fragment").agg(
            collect_list("segment").alias("both"), F.sum("n_shingles").alias("sizes")
        )
        overlap = size(array_intersect(col("both")[0], col("both")[1]))
        pair_overlaps = (
            segment_pairs.filter("size(both) = 2")
            .groupBy("low", "high", "sizes")
            .agg(F.sum(overlap).alias("overlap"))
        )
        pairs = pair_overlaps.select(
            "low", "high", "overlap", (col("sizes") - col("overlap")).alias("union")
        )
        return pairs.filter(100 * col("overlap") >= self._percent * col("union"))

    def membership(self, labels_by_digest: DataFrame, label_col: str) -> DataFrame:
        """Label each row by its shingle set digest, falling back to its own id when there is no match."""
        profiles = self._profiles.select("doc_id", "n_shingles", "digest")
        labelled = salted_join(
            profiles, labels_by_digest, ["digest"], by=col("doc_id"), how="left"
        )
        return labelled.select(
            "doc_id", "n_shingles", coalesce(label_col, "doc_id").alias(label_col)
        )


def _slice_segment(cut: Column) -> Column:
    return struct(
        cut.fragment.alias("fragment"),
        F.slice("shared", cut.start + 1, cut.length).alias("segment"),
    )


def _initialize_components(members: DataFrame) -> DataFrame:
    return members.withColumn("component", col("doc_id"))


def _with_component(df: DataFrame, forest: DataFrame) -> DataFrame:
    roots = forest.select(col("high").alias("doc_id"), col("low").alias("component"))
    return df.join(hint_shuffle_hash(roots), "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _filter_bridge_candidates(members: DataFrame) -> DataFrame:
    """Keep members that could merge two components, marking those outside their group's largest one as probes.

    The shorter document in a matching pair is always a core member, meaning ``reach >= n_shingles``. A member whose
    ``reach`` is below the size of the shortest core member cannot match anything in the group. One aggregation can
    therefore prune a cluster of similar but below-threshold documents without generating any pairs.
    """
    component_stats = members.groupBy("leader", "component").agg(
        count("*").alias("size"),
        expr("min(n_shingles) FILTER (WHERE reach >= n_shingles) AS shortest_core"),
    )
    group_stats = component_stats.groupBy("leader").agg(
        F.max(struct("size", "component")).getField("component").alias("main"),
        count("*").alias("components"),
        F.min("shortest_core").alias("shortest_core"),
    )
    multi_component_groups = group_stats.filter(
        "components > 1 AND shortest_core IS NOT NULL"
    ).drop("components")
    candidates = salted_join(
        members, multi_component_groups, ["leader"], by=col("doc_id")
    ).filter("reach >= shortest_core")
    return candidates.withColumn("probe", col("component") != col("main")).drop(
        "main", "shortest_core"
    )
