"""Tests for table storage, exports and shared folders."""

from __future__ import annotations

import itertools
import random
from types import SimpleNamespace

import pytest

from daybook.sources.exports import export_report, read_export
from daybook.sources.storage import (
    ScratchSpace,
    glob_paths,
    resolve_output_folder,
    get_shared_folder,
)
from daybook.sources.upsert_table import UpsertTable
from tests.comparing import assert_same_rows

SCHEMA = "key string, value int"


def test_upsert_table_matches_dict_across_retries_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    rng, keys, expected = random.Random(4), [None, "", *"abcd"], {}
    assert table.read().collect() == []
    for batch_id in range(6):
        previous_state = dict(expected)
        upserts, deletes = dict.fromkeys(rng.sample(keys, 3), batch_id), rng.sample(
            keys, 2
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert table.next_batch() == batch_id
        for _ in range(2 if batch_id in (0, 1, 2) else 1):
            deletes_df = spark.createDataFrame(
                [(key,) for key in deletes], "key string"
            )
            table.write(
                batch_id, spark.createDataFrame([*upserts.items()], SCHEMA), deletes_df
            )
        assert_same_rows(table.read().collect(), expected.items())
        assert_same_rows(table.read(before=batch_id).collect(), previous_state.items())
    assert sorted(int(path.name) for path in (tmp_path / "whole").iterdir()) == [
        0,
        2,
        4,
    ]


def test_compacted_batch_can_be_overwritten_with_different_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    for batch_id, row in ((0, ("a", 1)), (1, ("b", 2)), (1, ("c", 3))):
        table.write(batch_id, spark.createDataFrame([row], SCHEMA))
    assert sorted(table.read().collect()) == [("a", 1), ("c", 3)]


def test_single_key_batch_reads_and_rewrites_only_its_partition(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        part_by="int(key)",
        parts=8,
        compact_every=2,
    )
    table.write(0, spark.range(800).selectExpr("string(id) AS key", "0 AS value"))
    for batch_id in (1, 2):
        upserts_df = spark.createDataFrame([("11", batch_id)], SCHEMA)
        assert {
            path.split("/")[-2] for path in table.read(around=upserts_df).inputFiles()
        } == {"part=3"}
        table.write(batch_id, upserts_df)
    written_partitions = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.glob("*/0000000[12]/part=*")
    }
    assert written_partitions == {
        "changes/00000001/part=3",
        "changes/00000002/part=3",
        "whole/00000002/part=3",
    }
    assert dict(table.read().collect()) == {
        str(key): 2 * (key == 11) for key in range(800)
    }


def test_scratch_space_deletes_intermediate_tables_and_keeps_results(spark):
    with ScratchSpace(spark, "test") as scratch:
        intermediate_df = scratch.table(spark.range(3))
        result_df = scratch.result(intermediate_df)
    assert (
        not glob_paths(spark, intermediate_df.inputFiles()[0])
        and result_df.count() == 3
    )


def test_partially_written_batch_is_ignored(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.write(0, spark.createDataFrame([("a", 1)], SCHEMA))
    # Simulate partial output from an interrupted write.
    (tmp_path / "changes" / "00000001").mkdir(parents=True)
    (tmp_path / "changes" / "00000001" / "part-0.parquet").write_bytes(b"cut off")
    assert (table.read().collect(), table.next_batch()) == ([("a", 1)], 1)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_and_overwrites_previous_output(
    spark, tmp_path, file_format
):
    # Synthetic text: every short combination of characters that are problematic in CSV.
    special_chars = ['"', ",", "\\", "\r", "\n", " ", "\t", "#", "é", "\x00", "\ufeff"]
    texts = [None, "", "NULL", "\\N", "😀" * 40_000]
    texts += [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)] + [
        (None, None, None)
    ]
    report_df = spark.createDataFrame(rows, "first string, number long, last string")
    export_report(report_df.limit(3), str(tmp_path), file_format)
    export_report(report_df, str(tmp_path), file_format)
    assert_same_rows(
        read_export(spark, str(tmp_path), file_format, report_df.schema).collect(), rows
    )


def test_export_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown format"):
        export_report(spark.range(1), str(tmp_path), "..")


def test_output_defaults_to_unique_folder_on_shared_storage(spark):
    folders = {resolve_output_folder(spark, None, "job") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(spark.conf.get("spark.checkpoint.dir")) for folder in folders
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_session)
