"""Apply Python functions to Arrow tables of bounded size: per batch, per group or per cogroup."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import daybook
from daybook.llm.support.arrays import slice_by_weight
from daybook.sources.storage import resolve_output_folder, write_file

# Target text size per batch. Intermediate arrays can use up to about 40x this much memory.
BATCH_BYTES = 4 << 20
# Estimated per-row overhead on top of the text, so that batches of very short texts are also bounded.
ROW_BYTES = 64

Columns = dict[str, object]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame,
    work: Callable[[pa.Table], Columns],
    schema: StructType | str,
    sized_by: str | None = "text",
) -> DataFrame:
    """Stream rows through ``work`` in batches of about ``BATCH_BYTES``, measured on the ``sized_by`` column."""
    to_table = _prepare_map(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, sized_by):
            yield from to_table(work(table)).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, work: Callable[[pa.Table], Columns], schema: StructType | str
) -> DataFrame:
    """Apply ``work`` to one row at a time. Intended for rows that each hold megabytes of packed data."""
    to_table = _prepare_map(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from to_table(
                    work(pa.Table.from_batches([batch.slice(i, 1)]))
                ).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Group by ``key`` and apply ``work`` to each group. The caller must choose a key that bounds group size."""
    to_table = _prepare_map(df.sparkSession, schema)
    return df.groupBy(key).applyInArrow(lambda group: to_table(work(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``work`` to each ``left`` group and its matching ``right`` rows, if any."""
    to_table = _prepare_map(left.sparkSession, schema)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: to_table(work(lhs, rhs) if len(lhs) else None), schema
    )


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns defined in ``extra_ddl`` appended."""
    return StructType(
        [
            *(StructField(field.name, field.dataType) for field in df.schema),
            *StructType.fromDDL(extra_ddl),
        ]
    )


def table_to_columns(table: pa.Table) -> Columns:
    """Return a table's columns keyed by name, for passing through alongside new columns."""
    return dict(zip(table.column_names, table.columns))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was loaded from an archive Spark already distributed."""
    root = Path(daybook.__file__).parent
    if spark.sparkContext in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(str(source.relative_to(root.parent)), source.read_bytes())
    spark.sparkContext.addPyFile(
        write_file(
            spark,
            f"{resolve_output_folder(spark, None, 'code')}.zip",
            buffer.getvalue(),
        )
    )
    _contexts_with_package.add(spark.sparkContext)


def _rebatch(
    batches: Iterator[pa.RecordBatch], sized_by: str | None
) -> Iterator[pa.Table]:
    buffer, buffered_size = [], 0
    for batch in batches:
        row_sizes = np.full(len(batch), ROW_BYTES)
        if sized_by:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[sized_by].type)
                else pc.binary_length
            )
            row_sizes += length_func(batch[sized_by]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(row_sizes, BATCH_BYTES // 8):
            buffer.append(batch[row_slice])
            buffered_size += row_sizes[row_slice].sum()
            if buffered_size >= BATCH_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@cache
def _initialize_worker() -> None:
    """Reduce per-task garbage collection and allocation overhead in a reused Python worker."""
    # Workers run garbage collection after every task, which would otherwise traverse all imported modules.
    gc.freeze()
    # After freeing a block this large, glibc reuses memory for smaller arrays instead of calling mmap each time.
    np.empty(30 << 20, np.uint8)


def _prepare_map(
    spark: SparkSession, schema: StructType | str
) -> Callable[[Columns | None], pa.Table]:
    """Ship the package and return a function that converts named columns, or ``None``, to a table with ``schema``."""
    ship_package(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_table(columns: Columns | None) -> pa.Table:
        _initialize_worker()
        return (
            arrow_schema.empty_table()
            if columns is None
            else pa.Table.from_pydict(columns, schema=arrow_schema)
        )

    return to_table
