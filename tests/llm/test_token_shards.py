"""Tests for the Feistel permutation and for reading token shards back as a training data loader would."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from daybook.llm import jobs
from daybook.llm.structures.feistel import FeistelPermutation
from daybook.llm.support.tokenizing import resolve_tokenizer_path
from daybook.llm.token_shards import ShardLayout, read_index, read_shards, write_shards
from tests.llm.corpora import (
    create_documents_df,
    assign_doc_ids,
    edge_case_texts,
    random_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(jobs.WORD_TOKENIZER_FILE)


def read_sequence(shards_dir, layout, slot):
    shard, offset = layout.locate(slot)
    (file,) = (shards_dir / "tokens" / f"shard={shard}").glob("part-*")
    return np.fromfile(file, layout.dtype, layout.sequence_length, offset=offset)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_well_shuffled_and_depends_on_key():
    indices = np.arange(10_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in ("a", "b")
    )
    assert all(
        abs(np.corrcoef(slots_a, other)[0, 1]) < 0.04
        for other in (indices, slots_b, np.roll(slots_a, 1))
    )


def test_all_documents_can_be_rebuilt_from_shards(
    spark, tokenizer_path, sample_rows, data_folder, tmp_path
):
    rows = assign_doc_ids(
        [*(text for _, text in sample_rows[:100]), *edge_case_texts()]
    )
    shards_dir = tmp_path / "shards"
    manifest = jobs.training_shards(spark, data_folder(rows), str(shards_dir)).collect()
    layout = ShardLayout.read(spark, str(shards_dir))
    assert sorted(row.slot for row in manifest) == list(range(layout.n_sequences))
    assert all(
        row.ids_crc32 == zlib.crc32(read_sequence(shards_dir, layout, row.slot))
        for row in manifest
    )
    assert sum(row.n_tokens for row in manifest) == layout.n_tokens

    rebuilt = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for segment in read_index(spark, str(shards_dir)).orderBy("start").collect():
        rebuilt[segment.doc_id] += read_sequence(shards_dir, layout, segment.slot)[
            segment.position :
        ][: segment.length].tolist()
    assert rebuilt == {
        doc_id: [*tokenizer.encode(text or "").ids, jobs.END_OF_TEXT_ID]
        for doc_id, text in rows
    }


def test_shards_depend_only_on_rows_and_key_and_reads_can_resume(
    spark, tokenizer_path, tmp_path
):
    rng = random.Random(0)
    rows = [
        (None, "no id"),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        *assign_doc_ids([random_words(rng, n) for n in range(40)]),
    ]

    def write_and_read_back(name, docs_df, **options):
        size_options = {"sequence_length": 32, "sequences_per_shard": 10}
        layout = write_shards(
            docs_df, tokenizer_path, str(tmp_path / name), **size_options, **options
        )
        return [
            read_sequence(tmp_path / name, layout, slot).tobytes()
            for slot in range(layout.n_sequences)
        ]

    baseline = write_and_read_back("plain", create_documents_df(spark, rows))
    assert baseline == write_and_read_back(
        "dealt",
        with_conflicting_columns(create_documents_df(spark, rows[::-1])).repartition(5),
        block_bytes=500,
    )
    reshuffled = write_and_read_back(
        "other", create_documents_df(spark, rows), key="epoch-1"
    )
    assert baseline != reshuffled and sorted(baseline) == sorted(reshuffled)

    resumed = (
        read_shards(spark, str(tmp_path / "plain"), from_slot=37)
        .orderBy("slot")
        .collect()
    )
    assert [bytes(row.ids) for row in resumed] == baseline[37:]
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_read_back("plain", create_documents_df(spark, rows))


def test_empty_input(spark, data_folder):
    assert jobs.training_shards(spark, data_folder([])).collect() == []
