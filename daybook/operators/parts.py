"""Join large tables to each other and to any number of lookups, shuffling the large tables only once.

Each lookup that is too large to broadcast would cost another shuffle of the fact rows, which widen with each join.
Instead, the facts are hash-partitioned once, and lookup rows are replicated to the partitions that reference
them, as found by a scan of the key columns. The partitioning never changes a result, only how often a lookup
row is replicated: once if all its facts share a partition, and at most once per matching fact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from daybook.operators.joins import is_file_table, has_join_hint, estimate_size_bytes

PARTITION_COLUMN = "_part"

# Target compressed input size per partition. The in-memory size is roughly 20 times larger.
PART_BYTES = 8 * 2**20

# Rows with nearby ids tend to reference the same lookup rows, so ids are partitioned in blocks of 4,096.
RUN_BITS = 12


def id_block_expr(key: str) -> str:
    """Return SQL for the block of consecutive ids that an id belongs to."""
    return f"shiftright(bigint({key}), {RUN_BITS})"


@dataclass(frozen=True)
class Parts:
    """Assigns rows to ``count`` partitions by a hash of the SQL expressions ``by``.

    ``asking`` is the key source: a table that is cheap to scan and holds every join key that the partitioned
    rows will look up, along with the partitioning columns.
    """

    count: int
    by: str
    asking: DataFrame

    @classmethod
    def sized(cls, table: DataFrame, by: str, asking: DataFrame) -> Parts | None:
        """Create a partitioner sized for a file-based table.

        Returns None for a small table, which needs no partitioning, or a catalog table, which may be bucketed already.
        """
        if not is_file_table(table) or estimate_size_bytes(table) <= PART_BYTES:
            return None
        parallelism = table.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(math.ceil(estimate_size_bytes(table) / PART_BYTES), parallelism),
            by,
            asking,
        )

    def asked_by(self, rows: DataFrame) -> Parts:
        """Return a copy with the same partitioning and ``rows`` as the key source."""
        return replace(self, asking=rows)

    def requests(self, hash_col: str, *keys: str) -> DataFrame:
        """Deduplicate ``asking`` in one scan, to a row per partition and value of each key.

        Once materialized, the result can serve many lookups. ``hash_col`` is the only column that ``by`` reads.
        Each group keeps its minimum value, which hashes back to the group's partition.
        """
        assigned_df = self.asking.withColumn(PARTITION_COLUMN, self._number())
        grouped = assigned_df.groupingSets(
            [[PARTITION_COLUMN, key] for key in keys], PARTITION_COLUMN, *keys
        )
        return grouped.agg(F.min(hash_col).alias(hash_col)).drop(PARTITION_COLUMN)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add ``PARTITION_COLUMN`` and repartition by it.

        Joins and aggregations that include it in their keys need no further shuffle.
        """
        return rows.withColumn(PARTITION_COLUMN, self._number()).repartitionById(
            self.count, PARTITION_COLUMN
        )

    def look_up(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``lookup_df`` on ``key`` without reshuffling ``partitioned_df``."""
        if has_join_hint(lookup_df):
            return partitioned_df.join(lookup_df, key, how)
        keys_df = self.asking.select(
            self._number().alias(PARTITION_COLUMN), key
        ).distinct()
        replicated_df = keys_df.join(lookup_df, key).repartitionById(
            self.count, PARTITION_COLUMN
        )
        return partitioned_df.join(
            replicated_df.hint("shuffle_hash"), [PARTITION_COLUMN, key], how
        )

    def _number(self) -> Column:
        # Keep the column non-nullable, or joins would infer not-null filters that prevent shuffle reuse.
        return expr(f"coalesce(pmod(hash({self.by}), {self.count}), 0)")
