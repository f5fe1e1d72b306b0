"""Tests for the suffix tree language model, using a dictionary-based reference and held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import jobs, lm_scoring
from daybook.llm.lm_scoring import (
    Alphabet,
    SuffixTree,
    SuffixTreeModel,
    fit_suffix_tree,
)
from daybook.llm.structures import suffix_tree
from daybook.llm.structures.suffix_tree import (
    DISCOUNT,
    STRENGTH,
    Trunk,
    extend_context_keys,
)
from daybook.llm.support.arrays import KeyIndex, unpack_halves, pack_halves
from daybook.llm.support.blocks import pack_by_shard
from daybook.sources.storage import ScratchSpace, session_setting
from tests.llm.corpora import (
    create_documents_df,
    ascii_lower,
    assign_doc_ids,
    edge_case_texts,
    with_conflicting_columns,
    words,
)

END, START = " end", " start"


def tokens(text):
    return [*words(ascii_lower(text)), END]


class ReferenceTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, depth, min_divergence):
        self.depth = depth
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.weights = Counter(dict.fromkeys(range(256), 0.1))
        for token, count in self.counts.items():
            self.weights[self.symbol(token)] += count + 0.1
        self.total = self.weights.total()
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for length in range(1, depth + 1):
                self.after[history[-length:]][self.symbol(token)] += 1
        divergent_contexts = [
            context
            for context in self.after
            if self.divergence(context) >= min_divergence
        ]
        self.retained = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        } | {()}

    def symbol(self, token):
        return token if self.counts[token] > 1 or token == END else token.encode()[-1]

    def steps(self, text):
        history = (START,) * self.depth
        for token in tokens(text):
            yield history, token
            history = (*history[1:], self.symbol(token))

    def probability(self, context, symbol, n_excluded=0):
        if not context:
            return (self.weights[symbol] - n_excluded) / (self.total - n_excluded)
        next_counts = self.after[context] - Counter({symbol: n_excluded})
        backoff_mass = (STRENGTH + DISCOUNT * len(next_counts)) * self.probability(
            context[1:], symbol, n_excluded
        )
        return (max(next_counts[symbol] - DISCOUNT, 0) + backoff_mass) / (
            next_counts.total() + STRENGTH
        )

    def divergence(self, context):
        next_counts = self.after[context]
        ratios = {
            key: self.probability(context, key, 1)
            / self.probability(context[1:], key, 1)
            for key in next_counts
        }
        return (
            sum(
                next_counts[symbol] * math.log(ratios[symbol]) for symbol in next_counts
            )
            / next_counts.total()
        )

    def score(self, text):
        log_prob = 0.0
        for history, token in self.steps(text):
            context = next(
                history[start:]
                for start in range(self.depth + 1)
                if history[start:] in self.retained
            )
            emission_prob = (self.counts[token] + 0.1) / self.weights[
                self.symbol(token)
            ]
            log_prob += math.log10(
                self.probability(context, self.symbol(token)) * emission_prob
            )
        return log_prob


def second_order_text(rng):
    """Generate random text in which 'a b' is always followed by 'c', with occasional rare words."""
    generated = ["d", "d"]
    for _ in range(rng.randrange(80)):
        generated.append(
            "c"
            if generated[-2:] == ["a", "b"]
            else rng.choice([*"abcd" * 6, f"Rare{rng.randrange(900)}é"])
        )
    return " ".join(generated)


def test_scores_match_reference_tree(spark):
    rng = random.Random(0)
    train_texts = [second_order_text(rng) for _ in range(150)] + [None, ""]
    eval_rows = assign_doc_ids(
        [
            *train_texts[:20],
            *(second_order_text(rng) for _ in range(20)),
            *edge_case_texts()[:-1],
        ]
    )
    model = fit_suffix_tree(
        create_documents_df(spark, assign_doc_ids(train_texts)),
        max_depth=3,
        min_divergence=0.05,
    )
    reference = ReferenceTree(train_texts, 3, 0.05)
    assert ("a", "b") in reference.retained and len(reference.retained) < len(
        reference.after
    ) / 5
    assert model.count_contexts() == len(reference.retained)
    scores = {
        row.doc_id: row.score
        for row in model.score(create_documents_df(spark, eval_rows)).collect()
    }
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in eval_rows}
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    train_rows = assign_doc_ids([*["a b " * 2_000] * 200, *["seldom seen"] * 3])
    eval_df = create_documents_df(spark, [(1, "seldom seen"), (2, "seen seldom")])
    in_order, reversed_order = sorted(
        fit_suffix_tree(create_documents_df(spark, train_rows)).score(eval_df).collect()
    )
    assert in_order.score > reversed_order.score + 6


def test_scores_are_independent_of_partitioning(spark, monkeypatch):
    def fit_and_score(train_df):
        return [
            row.score
            for row in sorted(
                fit_suffix_tree(train_df, max_depth=2).score(eval_df).collect()
            )
        ]

    shared_texts = [*["a b " * 2_000] * 66, *["q s p s r"] * 20]
    partitions = [
        assign_doc_ids([*shared_texts, *["p q r"] * n_copies], seed)
        for seed, n_copies in enumerate((3, 1, 1))
    ]
    eval_df = create_documents_df(
        spark, list(enumerate(["p q r", "q s p", "a b a", "unseen"] * 3))
    )
    single_partition_scores = fit_and_score(
        create_documents_df(spark, sum(partitions, [])).coalesce(1)
    )
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_SHARD", 5_000)
    monkeypatch.setattr(lm_scoring, "_wave_count", lambda n_tokens: 2)
    first_df, second_df, third_df = (
        create_documents_df(spark, partition).coalesce(1) for partition in partitions
    )
    with session_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
        assert fit_and_score(
            first_df.union(second_df).union(third_df)
        ) == pytest.approx(single_partition_scores, rel=1e-12)


def test_fit_and_score_each_tokenize_once_without_shuffling_text(
    spark, monkeypatch, tmp_path
):
    def spy_stored(scratch, df, path):
        if set(df.inputFiles()) & set(docs_df.inputFiles()):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(scratch, df, path)

    rng = random.Random(2)
    original_stored = ScratchSpace._stored
    plans = []
    texts = [
        *(second_order_text(rng) for _ in range(90)),
        *["x y z " * 80] * 20,
        "nothing common",
    ]
    create_documents_df(spark, assign_doc_ids(texts)).repartition(3).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    reference = ReferenceTree(texts, 4, 0.02)
    monkeypatch.setattr(ScratchSpace, "_stored", spy_stored)
    model = fit_suffix_tree(docs_df)
    scores = {row.doc_id: row.score for row in model.score(docs_df).collect()}
    assert model.tree.trunk.depths.max() == 4 and model.count_contexts() == len(
        reference.retained
    )
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in assign_doc_ids(texts)}
    )
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize("size", [300, 2**20, 2**28, 2**34])
def test_shard_predictions_are_independent_of_alphabet_and_batch_size(
    monkeypatch, size
):
    def fit_and_predict(ngrams, n_symbols):
        subtrees, _ = suffix_tree.grow_subtrees(trunk, ngrams, trunk_probs, 2, 0.02)
        return np.array(
            subtrees.predict(
                ngrams, trunk_probs, np.zeros(len(ngrams), np.uint8), n_symbols
            )
        )

    ngrams = np.random.default_rng(0).integers(9, size=(2_000, 4), dtype=np.uint16)
    trunk_probs = np.full(2_000, 1 / 9)
    ngrams[::2, 0] = ngrams[::2, 2]
    trunk = Trunk.of_candidates(*np.empty((2, 0), np.uint64), np.empty(0, np.int64))
    tree = SuffixTree(Alphabet(size, 0, 0, 0.0, []), trunk, 3, 1, 1)
    expected = fit_and_predict(ngrams, 9)
    packed_ngrams = tree.packed(
        ngrams.astype(tree.alphabet.dtype) * (size // 9), np.arange(2_000)
    )
    monkeypatch.setattr(suffix_tree, "GRAMS_AT_ONCE", 150)
    actual = fit_and_predict(
        tree.unpacked(pa.table(pack_by_shard(np.zeros(2_000, int), **packed_ngrams))),
        size,
    )
    assert expected[1].max() > 1 and np.array_equal(actual, expected)


@pytest.mark.parametrize("n_keys", [0, 1, 20_000])
def test_key_index_finds_only_indexed_keys(n_keys):
    keys = np.append(
        np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64),
        np.uint64(0),
    )
    assert KeyIndex(keys[:n_keys]).find(keys).tolist() == [
        *range(n_keys),
        *[-1] * (len(keys) - n_keys),
    ]


@pytest.mark.parametrize("numbers", [[], [0], [2**16, 7, 2**24 - 1], [2**32 - 1, 1]])
def test_pack_halves_round_trip(numbers):
    assert unpack_halves(pack_halves(np.array(numbers, np.uint32))).tolist() == numbers


def test_scoring_shuffles_one_model_table_at_a_time(spark, monkeypatch):
    docs_df = create_documents_df(spark, assign_doc_ids(["a b c d"] * 3 + ["b a"] * 40))
    model = fit_suffix_tree(docs_df)
    original_stored = ScratchSpace._stored
    tables_read = []

    def spy_stored(scratch, df, path):
        files = set(df.inputFiles())
        tables_read.append(
            [
                name
                for name in lm_scoring.MODEL_TABLES
                if files & set(getattr(model, name).inputFiles())
            ]
        )
        return original_stored(scratch, df, path)

    monkeypatch.setattr(ScratchSpace, "_stored", spy_stored)
    assert model.score(docs_df).count() == 43
    assert [names for names in tables_read if names] == [
        ["vocabulary"],
        ["transitions"],
        ["subtrees"],
    ]


def test_scoring_in_waves_shuffles_each_subtree_once(spark, monkeypatch):
    def spy_map_cogroups(queries_df, model_df, *args):
        if "kinds" in model_df.columns:
            shuffled_counts.append(model_df.count())
        return original_map_cogroups(queries_df, model_df, *args)

    rng = random.Random(1)
    original_map_cogroups = lm_scoring.map_cogroups
    shuffled_counts = []
    train_texts = [second_order_text(rng) for _ in range(150)]
    eval_rows = assign_doc_ids(
        [*train_texts[:20], *(second_order_text(rng) for _ in range(20)), ""]
    )
    monkeypatch.setattr(lm_scoring, "_wave_count", lambda n_tokens: lm_scoring.WAVES)
    monkeypatch.setattr(lm_scoring, "map_cogroups", spy_map_cogroups)
    model = fit_suffix_tree(create_documents_df(spark, assign_doc_ids(train_texts)))
    reference = ReferenceTree(train_texts, 4, 0.02)
    scores = {
        row.doc_id: row.score
        for row in model.score(create_documents_df(spark, eval_rows)).collect()
    }
    assert scores == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in eval_rows}
    )
    assert max(shuffled_counts) < sum(shuffled_counts) == model.subtrees.count()


def test_model_saved_without_strand_columns_gives_same_scores(
    spark, monkeypatch, tmp_path
):
    docs_df = create_documents_df(
        spark,
        assign_doc_ids([second_order_text(random.Random(seed)) for seed in range(80)]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(lm_scoring, "WAVES", 1)
        model = fit_suffix_tree(docs_df)
    model.save(f"{tmp_path}/with")
    for name in (*lm_scoring.MODEL_TABLES, "summary", "trunk"):
        table_df = spark.read.parquet(f"{tmp_path}/with/{name}")
        table_df.drop("strand", "strands").write.parquet(f"{tmp_path}/without/{name}")
    loaded = SuffixTreeModel.load(spark, f"{tmp_path}/without")
    assert sorted(loaded.score(docs_df).collect()) == sorted(
        model.score(docs_df).collect()
    )


@pytest.mark.parametrize("common", [300, 2**16 - 1, 2**16 + 300])
def test_trunk_finds_frequent_word_regardless_of_symbol_id(common):
    root = np.zeros(1, np.uint64)
    trunk = Trunk.of_candidates(
        extend_context_keys(root, np.array([common], np.uint32)), root, np.array([1])
    )
    ngrams = np.array(
        [
            [7, previous_symbol]
            for previous_symbol in (300, 2**16 - 1, 2**16, 2**16 + 300)
        ],
        np.uint32,
    )
    _, (indices, nodes) = trunk.levels(ngrams)
    assert ngrams[indices, 1].tolist() == [common] and nodes.tolist() == [1]


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceTree(
        [second_order_text(random.Random(seed)) for seed in range(30)], 2, 0.0
    )
    assert sum(
        reference.probability(("a", "b"), symbol) for symbol in reference.weights
    ) == pytest.approx(1)


def check_counts(result, rows):
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    total, texts = counts.total(), dict(rows)
    assert len(result) == len(rows)
    for row in result:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        unigram_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (
            row.base_score == pytest.approx(unigram_score, rel=1e-11)
            and -math.inf < row.score < 0
        )


def test_job_reports_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, sample_rows
):
    result = jobs.suffix_tree_scores(spark, sample_dir).collect()
    check_counts(result, sample_rows)
    held_out_rows = [row for row in result if row.held_out]
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.75 * len(
        held_out_rows
    )


def test_job_handles_edge_case_texts(spark, data_folder):
    rows = assign_doc_ids(edge_case_texts())
    check_counts(jobs.suffix_tree_scores(spark, data_folder(rows)).collect(), rows)


def test_empty_model_handles_duplicate_ids_null_ids_and_empty_input(spark):
    model = fit_suffix_tree(with_conflicting_columns(create_documents_df(spark, [])))
    result = model.score(
        with_conflicting_columns(
            create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), "score"
        )
    ).collect()
    assert len(result) == 3 and {row[1:5] for row in result} == {(3, 0, 0, 0.0)}
    assert model.score(create_documents_df(spark, [])).collect() == []
