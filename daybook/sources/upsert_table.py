"""A keyed, merge-on-read Parquet table that applies upserts and deletes in batches.

Each batch writes one numbered folder, which is committed only once Spark adds its ``_SUCCESS`` marker.
A batch retried after a failure overwrites the same folder, so writes are idempotent.

The table is partitioned by key, and a batch reads and writes only the partitions containing its keys.
It writes just its own rows, as a delta. A partition that accumulates many deltas is compacted into a
full snapshot, which limits how many a reader must merge. Older folders of that partition are then no
longer read, and the table's owner may delete them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, expr, lit
from pyspark.sql.types import StructType

from daybook.operators.joins import null_safe_anti_join, apply_bloom_filter
from daybook.operators.ranking import top_k
from daybook.sources.storage import is_complete, success_marker_writer, glob_paths

WHOLE, CHANGES = "whole", "changes"


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per ``key``. Key columns are nullable. Concurrent writers are not supported.

    A row's partition is ``part_by``, an integer SQL expression over key columns only, modulo ``parts``. Both must
    stay the same for the lifetime of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    part_by: str = "0"
    parts: int = 16
    compact_every: int = 20

    def next_batch(self) -> int:
        """Return the next batch id, for writes that don't get one from a streaming query."""
        return max([*self._batches(WHOLE), *self._batches(CHANGES)], default=-1) + 1

    def read(
        self,
        before: int | None = None,
        around: DataFrame | None = None,
        matching: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        If ``around`` is given, only the partitions its rows belong to are read. ``matching`` names key columns
        for a Bloom filter, which drops most rows with no match in ``around`` at scan time. The first column is also
        filtered on its own, which still helps when a batch has too many composite keys for a Bloom filter.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            if not matching:
                return df
            lookup_keys = around.select(
                *(col(name).cast(df.schema[name].dataType) for name in matching)
            )
            return apply_bloom_filter(
                apply_bloom_filter(df, lookup_keys, matching[0]),
                lookup_keys,
                ", ".join(matching),
            )

        partitions = (
            range(self.parts)
            if around is None
            else around.agg(collect_set(self._part())).first()[0]
        )
        return self._merged(*self._current(before, before), partitions, prefilter)

    def write(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then insert or replace the rows in ``upserts``."""
        if not self._batches(WHOLE, before=batch_id):
            self._store(upserts, WHOLE, batch_id)
            return
        delta_df = upserts.withColumn("_removed", lit(False))
        if deletes is not None:
            delta_df = delta_df.unionByName(
                deletes.selectExpr(*self.key, "true AS _removed"),
                allowMissingColumns=True,
            )
        self._store(
            delta_df.selectExpr("*", f"{batch_id}L AS _batch"), CHANGES, batch_id
        )

        snapshot_batches, delta_batches = self._current(
            whole_before=batch_id, changes_before=batch_id + 1
        )
        partitions_to_compact = [
            partition
            for partition, batch_ids in delta_batches.items()
            if len(batch_ids) >= self.compact_every
        ]
        if partitions_to_compact or is_complete(
            self.spark, self._folder(WHOLE, batch_id)
        ):
            self._store(
                self._merged(snapshot_batches, delta_batches, partitions_to_compact),
                WHOLE,
                batch_id,
            )

    def _part(self) -> Column:
        return expr(f"pmod({self.part_by}, {self.parts})")

    def _store(self, df: DataFrame, kind: str, batch_id: int) -> None:
        df = df.withColumn("part", self._part())
        if self.part_by != UpsertTable.part_by:
            df = df.hint("rebalance", "part")
        success_marker_writer(df).partitionBy("part").parquet(
            self._folder(kind, batch_id)
        )

    def _merged(
        self,
        snapshot_batches: dict[int, int],
        delta_batches: dict[int, list[int]],
        partitions: Collection[int],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        snapshot_df = prefilter(
            self._load(
                self.schema,
                WHOLE,
                [
                    (snapshot_batches[partition], partition)
                    for partition in partitions
                    if partition in snapshot_batches
                ],
            )
        )
        delta_folders = [
            (batch_id, partition)
            for partition in partitions
            for batch_id in delta_batches.get(partition, ())
        ]
        if not delta_folders:
            return snapshot_df
        delta_schema = (
            StructType([*snapshot_df.schema])
            .add("_batch", "long")
            .add("_removed", "boolean")
        )
        delta_df = prefilter(self._load(delta_schema, CHANGES, delta_folders))
        latest_upserts = top_k(
            delta_df, self.key, [desc("_batch"), "_removed"], 1
        ).filter("NOT _removed")
        return null_safe_anti_join(snapshot_df, delta_df, self.key).union(
            latest_upserts.selectExpr(*snapshot_df.columns)
        )

    def _load(
        self, schema: StructType | str, kind: str, folders: Sequence[tuple[int, int]]
    ) -> DataFrame:
        paths = [
            f"{self._folder(kind, batch_id)}/part={partition}"
            for batch_id, partition in folders
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _current(
        self, whole_before: int | None, changes_before: int | None
    ) -> tuple[dict[int, int], dict[int, list[int]]]:
        """Return, for each partition, the batch id of its latest snapshot and the batch ids of subsequent deltas."""
        snapshot_batches = {
            partition: batch_id
            for batch_id, partition in sorted(self._written(WHOLE, whole_before))
        }
        delta_batches = defaultdict(list)
        for batch_id, partition in self._written(CHANGES, changes_before):
            if batch_id > snapshot_batches.get(partition, -1):
                delta_batches[partition].append(batch_id)
        return snapshot_batches, delta_batches

    def _written(self, kind: str, before: int | None) -> list[tuple[int, int]]:
        """Return the batch id and partition of each committed folder."""
        committed_ids = self._batches(kind, before)
        path_segments = (
            path.split("/")[-2:]
            for path in glob_paths(self.spark, f"{self.path}/{kind}/*/part=*")
        )
        return [
            (int(batch_id), int(partition.removeprefix("part=")))
            for batch_id, partition in path_segments
            if int(batch_id) in committed_ids
        ]

    def _batches(self, kind: str, before: int | None = None) -> set[int]:
        markers = glob_paths(self.spark, f"{self.path}/{kind}/*/_SUCCESS")
        committed_ids = (int(marker.split("/")[-2]) for marker in markers)
        return {
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        }

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{batch_id:08d}"
