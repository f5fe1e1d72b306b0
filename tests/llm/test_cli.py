"""Tests for the operator CLI and language model persistence."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from daybook.llm import cli, jobs
from daybook.llm.lm_scoring import SuffixTreeModel, fit_suffix_tree
from daybook.llm.support.tokenizing import resolve_tokenizer_path
from daybook.llm.token_shards import ShardLayout
from tests.llm.corpora import create_documents_df, random_words


@pytest.fixture
def rows():
    rng = random.Random(0)
    return [
        (-1, None),
        *(
            (n, f"{random_words(rng, n, vocabulary=300)} to be or not to be")
            for n in range(40)
        ),
    ]


@pytest.fixture
def run_command(spark, rows, data_folder, tmp_path):
    input_path = f"{data_folder(rows)}/documents.parquet"

    def run(operator, *options):
        cli.main([operator, input_path, str(tmp_path / operator), *options], spark)
        return str(tmp_path / operator)

    return run


@pytest.mark.parametrize(
    "arguments", [[], *([operator.__name__] for operator in cli.OPERATORS)]
)
def test_every_command_prints_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "Parquet" in capsys.readouterr().out


def test_saved_model_scores_match_fitted_model(spark, rows, run_command):
    fitted_model = fit_suffix_tree(create_documents_df(spark, rows), max_depth=2)
    model_dir = run_command("fit_suffix_tree", "--max-depth", "2")
    scores = spark.read.parquet(
        run_command("score_texts", "--model-dir", model_dir)
    ).collect()
    assert sorted(scores) == sorted(
        fitted_model.score(create_documents_df(spark, rows)).collect()
    )
    assert max(row.mean_context_length for row in scores) > 0.5
    with pytest.raises(AnalysisException, match="already exists"):
        fitted_model.save(model_dir)


def test_saves_and_loads_model_with_empty_vocabulary(spark, tmp_path):
    fit_suffix_tree(create_documents_df(spark, [])).save(str(tmp_path))
    (row,) = (
        SuffixTreeModel.load(spark, str(tmp_path))
        .score(create_documents_df(spark, [(1, "any words")]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


def test_packed_sequences_and_shards_preserve_all_tokens(spark, rows, run_command):
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    options = ("--tokenizer-path", tokenizer_path, "--end-id", "7")
    expected_tokens = [
        token
        for _, text in rows
        for token in (*tokenizer.encode(text or "", add_special_tokens=False).ids, 7)
    ]
    sequences = spark.read.parquet(
        run_command("pack_documents", *options, "--capacity", "64")
    ).collect()
    assert sorted(token for row in sequences for token in row.ids) == sorted(
        expected_tokens
    )
    assert max(len(row.ids) for row in sequences) == 64
    assert ShardLayout.read(
        spark, run_command("write_shards", *options)
    ).n_tokens == len(expected_tokens)
