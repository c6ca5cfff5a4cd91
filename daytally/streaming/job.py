"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daytally.storage import Workspace

# RocksDB keeps state on disk, and changelog checkpointing uploads only the keys that each batch changed.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output in `folder` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def track(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return source_df

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Reduce one micro-batch of `track` output to the changes passed to `store`."""
        return batch_df

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one batch's changes to the output tables. A failed batch is retried with the same `batch_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '5 minutes', or with `availableNow` if none is given."""
        writer = (
            self.track(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _temporary_default_settings(source_df.sparkSession, _STATE_STORE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def drain(self, source_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(source_df).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize and store the summary of one micro-batch.

        Evaluating a batch updates the streaming state, so it is evaluated exactly once, even if already stored.
        """
        with Workspace(self.spark, "batch") as workspace:
            self.store(workspace.save(self.summarize(batch_df)), batch_id)


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings unset in the session. A query started in this context keeps its own copy."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
