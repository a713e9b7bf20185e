"""Base class for streaming jobs: output paths, triggers, RocksDB state and idempotent sinks."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsieve.sources.storage import StoragePath
from flowsieve.workspace import get_core_count, is_local_mode, create_local_dataframe

# State grows with the stream, so store it on executor disks rather than on the JVM heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POOL_PROPERTY = "spark.scheduler.pool"

# Serialize query startup across threads, because it temporarily modifies the session config.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under `folder`."""

    def __init__(self, folder: StoragePath):
        self.spark = folder.spark
        self.folder = folder

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` like '10 seconds', or availableNow if None."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self._writer(stream_df).trigger(**trigger)
        with _START_LOCK, _default_stream_conf(stream_df.sparkSession):
            return writer.start(checkpointLocation=str(self.folder / "checkpoint"))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data, then stop the query and return `result()`."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    @contextmanager
    def running(
        self, stream_df: DataFrame, interval: str = "200 milliseconds"
    ) -> Iterator[StreamingQuery]:
        """Run the query in the background during the block, then drain the backlog and stop."""
        query = self.start(stream_df, interval)
        try:
            yield query
            query.processAllAvailable()
        finally:
            query.stop()

    def _append_batch(self, batch_df: DataFrame, table: str, batch_id: int) -> None:
        """Write a micro-batch to its own partition of `table`, overwriting it on replay."""
        with (self.folder / table / f"batch={batch_id}").replacing() as staging_path:
            batch_df.write.parquet(str(staging_path))

    def _read(self, table: str, schema: str) -> DataFrame:
        """Read the `schema` columns of an output table, which is empty before the first batch."""
        if not (self.folder / table).exists():
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .parquet(str(self.folder / table))
            .drop("batch")
        )


@contextmanager
def _default_stream_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store and scheduler pool defaults where they are unset.

    A query copies these settings on startup.
    """
    sc = spark.sparkContext
    defaults = dict(_STATE_STORE_CONF)
    if is_local_mode(spark):
        # Each partition opens its own state store, and Spark never coalesces streaming partitions.
        defaults["spark.sql.shuffle.partitions"] = str(get_core_count(spark))
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    original_pool = sc.getLocalProperty(_POOL_PROPERTY)
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        sc.setLocalProperty(_POOL_PROPERTY, original_pool or "streams")
        yield
    finally:
        sc.setLocalProperty(_POOL_PROPERTY, original_pool)
        for key in unset_keys:
            spark.conf.unset(key)
