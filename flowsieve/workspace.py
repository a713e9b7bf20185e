"""Utilities for keeping intermediate results in shared storage, Spark's cache or the query plan."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 2**20

# Reference count: a session appears once per active `limit_arrow_batch_size` context using its override.
_small_batch_sessions: list[SparkSession] = []
_batch_lock = threading.Lock()

_temporary_folder: ContextVar[StoragePath | None] = ContextVar(
    "temporary_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting and use a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsieve-"))
        folder = sc.getCheckpointDir()
    return StoragePath(spark, folder)


def get_table_folder(spark: SparkSession) -> StoragePath:
    """Return the folder for intermediate tables: the active `temporary_tables` subfolder, else the shared folder."""
    return _temporary_folder.get() or get_shared_folder(spark)


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, purpose: str
) -> StoragePath:
    """Return `output_path` if given, otherwise a new path under the shared folder."""
    return (
        StoragePath(spark, output_path)
        if output_path
        else get_shared_folder(spark).unused(purpose)
    )


def materialize(
    frame: DataFrame, purpose: str, folder: StoragePath | None = None
) -> DataFrame:
    """Write `frame` to Parquet under `folder` (default: `get_table_folder`) and read it back.

    The table survives executor loss. It also gives Spark accurate size statistics, so joins
    broadcast it when it is small and shuffle it otherwise.
    """
    return _write_and_read_parquet(
        frame, (folder or get_table_folder(frame.sparkSession)).unused(purpose)
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Make `materialize` default to a temporary folder that is deleted on exit.

    Operators return DataFrames backed by these tables, so write or collect results inside the context.
    """
    with get_shared_folder(spark).scratch("tables") as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def compute_small_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Collect a bounded-size result into an in-memory DataFrame and delete its intermediate tables."""
    with temporary_tables(spark):
        result_df = compute()
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)


@contextmanager
def staged_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit."""
    with get_shared_folder(frame.sparkSession).scratch(purpose) as folder:
        yield _write_and_read_parquet(frame, folder)


def _write_and_read_parquet(frame: DataFrame, folder: StoragePath) -> DataFrame:
    frame.write.parquet(str(folder))
    return frame.sparkSession.read.schema(frame.schema).parquet(str(folder))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` in memory or on disk until the context exits. Lost partitions are recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few MB, unless the session already sets a limit.

    By default, Spark sends up to 10,000 rows or 64 MB per batch. When each row holds a block of
    points, Python worker memory would grow with partition size, up to several times that limit.
    Safe to use from concurrent threads.
    """
    with _batch_lock:
        uses_override = (
            spark in _small_batch_sessions
            or spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None
        )
        if uses_override:
            spark.conf.set(_ARROW_BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
            _small_batch_sessions.append(spark)
    try:
        yield
    finally:
        if uses_override:
            with _batch_lock:
                _small_batch_sessions.remove(spark)
                if spark not in _small_batch_sessions:
                    spark.conf.unset(_ARROW_BATCH_BYTES_SETTING)


def get_partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in `frame`."""
    return frame.rdd.getNumPartitions()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def should_repartition(spark: SparkSession, n_partitions: int) -> bool:
    """Return whether the partition count is low enough to justify a shuffle before multi-pass work."""
    return 2 * n_partitions <= get_core_count(spark)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, given as sequences or mappings keyed by column name.

    Using Arrow embeds the rows in the query plan, so reading them starts no Python workers.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
