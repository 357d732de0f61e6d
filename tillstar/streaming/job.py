"""Base classes and helpers for streaming jobs: incremental table reads and checkpointed execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar import storage
from tillstar.schema import FEED, Table

# Maximum micro-batch size when processing a backlog.
DEFAULT_BATCH_BYTES = 64 * 2**30

# Late data is never dropped, so state grows with the input. Use RocksDB to keep it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, table: Table, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `path` as a stream."""
    if storage.is_file(spark, storage.require_path(spark, path)):
        # The file source accepts a directory or a glob but not a plain file path, so wrap the name in a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    # With the default maxFileAge, Spark skips files that arrive more than a week after they were written.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in `folder` from a stream.

    The checkpoint is stored in the same directory. A job restarted after a stop or crash resumes from it
    with exactly-once semantics.
    """

    # Table definition of the job's input.
    source: Table = FEED

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform `stream_df` and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's output tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'). If omitted, process available input and stop."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class MergingJob(StreamJob):
    """A streaming job that merges each micro-batch into its tables."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the merge."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch. Must be idempotent, since the last batch is replayed after a crash."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
