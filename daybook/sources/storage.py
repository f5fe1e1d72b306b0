"""Helpers for managing folders and tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import partial
from typing import TypeVar
from urllib.parse import unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, or else a unique path for the job's tables on shared storage."""
    return (
        str(output_folder)
        if output_folder
        else f"{get_shared_folder(spark)}/daybook/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Truncate lineage by writing a DataFrame to a new table on shared storage, which survives executor loss.

    Unlike ``checkpoint()``, this computes the DataFrame only once and gives Spark accurate size statistics.
    """
    return write_table(
        rows, resolve_output_folder(rows.sparkSession, None, "scratch"), name
    )


class ScratchSpace:
    """Context manager for a job's intermediate tables, in a new folder on shared storage that is deleted on exit.

    A materialized table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._job = job_name
        self._options = options or {}
        self._folder = resolve_output_folder(spark, None, f"{job_name}-scratch")
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame for use inside the ``with`` block."""
        self._tables += 1
        return self._stored(rows, f"{self._folder}/{self._tables}")

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame to a table that outlives the ``with`` block."""
        return self._stored(rows, resolve_output_folder(self._spark, None, self._job))

    def _stored(self, rows: DataFrame, path: str) -> DataFrame:
        with session_setting(self._spark, SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.options(**self._options).parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame to executor disk and unpersist it on exit. Drop unneeded columns first."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob on any file system Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    with closing(
        spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            fs.getConf(), hadoop_path
        )
    ) as reader:
        return reader.getRecordCount()


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file to any file system Spark can write to, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def success_marker_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its folder and adds a ``_SUCCESS`` marker, even if the cluster disables them."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    return rows.write.mode("overwrite").options(**options)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed ``success_marker_writer`` write."""
    return bool(glob_paths(spark, f"{path}/_SUCCESS"))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame to ``<folder>/<name>`` as Parquet, overwriting any previous output, and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``write_table`` concurrently for several independent tables."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        {name: partial(write_table, df, folder, name) for name, df in tables.items()},
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
