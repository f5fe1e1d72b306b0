"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from daybook.llm import jaccard_candidates, jobs
from daybook.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from daybook.llm.support.components import build_star_forest
from daybook.sources.storage import ScratchSpace
from tests.llm.corpora import (
    conflicting_columns_preserved,
    create_documents_df,
    ascii_lower,
    mutate_text,
    assign_doc_ids,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
    words,
)


def shingle_sets(rows, size=5):
    tokens_by_doc = {doc_id: words(ascii_lower(text)) for doc_id, text in sorted(rows)}
    return {
        doc_id: frozenset(
            " ".join(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def brute_force_similar_pairs(sets, percent=80):
    pairs = {}
    for a, b in combinations(sets, 2):
        smaller, larger = sorted((len(sets[a]), len(sets[b])))
        overlap = len(sets[a] & sets[b]) if 100 * smaller >= percent * larger else 0
        if overlap and 100 * overlap >= percent * (smaller + larger - overlap):
            pairs[a, b] = (overlap, smaller + larger - overlap)
    return pairs


def expected_clusters(rows):
    sets = shingle_sets(rows)
    edges = brute_force_similar_pairs(sets)
    labels = {doc_id: doc_id for doc_id in sets}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets)


def make_near_duplicates(seed):
    """Generate near-duplicate documents.

    Includes variants of a text that is not itself in the corpus, a chain of edits with
    dissimilar endpoints, and truncated copies near the similarity threshold.
    """
    rng = random.Random(seed)
    original = random_words(rng, 150)
    chain = [random_words(rng, 100)]
    long_doc_words = words(random_words(rng, 400))
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 2))
    variants = [mutate_text(rng, original, rng.randrange(1, 5)) for _ in range(120)]
    truncated = [" ".join(long_doc_words[:size]) for size in (104, 84, 67, 400, 320)]
    return assign_doc_ids(
        [
            *variants,
            *variants[:20],
            variants[0].upper(),
            *chain,
            *truncated,
            *edge_case_texts(),
        ],
        seed,
    )


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicates(1)
    assert sorted(
        near_duplicate_classes(create_documents_df(spark, rows), tile_size=16).collect()
    ) == expected_clusters(rows)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55)])
def test_finds_all_similar_pairs_of_distinct_sets_with_overlap(spark, size, percent):
    rows = make_near_duplicates(2)
    sets = shingle_sets(rows, size)
    representatives = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    pairs_df, membership_df = find_similar_pairs(
        create_documents_df(spark, rows), size, percent, tile_size=50
    )
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in sorted(representatives.values())}, percent
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, *sizes) for pair, sizes in expected.items()
    )
    assert all(
        row.representative == representatives.get(sets[row.doc_id], row.doc_id)
        for row in membership_df.collect()
    )


def test_prunes_candidates_just_below_threshold_without_missing_matches(
    spark, monkeypatch
):
    """Documents share a 96-shingle template, so a pair matches if it has at most 24 suffix words in total."""
    rng = random.Random(3)
    probe_counts = []
    original_candidate_pairs = jaccard_candidates.candidate_pairs
    template = random_words(rng, 100)
    suffixes = [
        " ".join(f"own{n}.{i}" for i in range(size))
        for n, size in enumerate([11, 12, 13, *[14, 20] * 100])
    ]
    rows = assign_doc_ids([f"{template} {suffix}" for suffix in suffixes])

    def spy_candidate_pairs(members_df, *args):
        probe_counts.append(members_df.filter("probe").count())
        return original_candidate_pairs(members_df, *args)

    monkeypatch.setattr(jaccard_candidates, "candidate_pairs", spy_candidate_pairs)
    clusters = sorted(
        near_duplicate_classes(create_documents_df(spark, rows)).collect()
    )
    assert (
        clusters == expected_clusters(rows)
        and sum(row.doc_id != row.component_id for row in clusters) == 2
    )
    assert probe_counts == [1, 0]


def test_job_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    assert sorted(
        jobs.near_duplicate_classes(spark, sample_dir).collect()
    ) == expected_clusters(sample_rows)


def test_star_forest_collapses_long_path_to_single_root(spark):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [sorted(pair) for pair in zip(nodes, nodes[1:])], "low long, high long"
    )
    with ScratchSpace(spark, "test") as scratch:
        assert sorted(build_star_forest(edges_df, scratch).collect()) == [
            (0, node) for node in range(1, 40)
        ]


def test_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (2, "z"),
        (3, None),
        (4, None),
        (5, "z"),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "component_id")
    ).collect()
    assert sorted(str(row.doc_id) for row in result) == [
        "1",
        "1",
        "3",
        "4",
        "5",
        "None",
    ]
    assert conflicting_columns_preserved(result)


def test_empty_input(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
