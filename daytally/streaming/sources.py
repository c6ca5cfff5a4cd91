"""Streaming sources that read the event logs from directories of incoming Parquet files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally import schemas
from daytally.sources.logs import Logs, feed_log, message_log
from daytally.storage import Location


def stream_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed log as a stream."""
    return _read_log_stream(
        spark, folder, schemas.FEED_EVENT, feed_log, files_per_batch
    )


def stream_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the message log as a stream."""
    return _read_log_stream(
        spark, folder, schemas.MESSAGE_EVENT, message_log, files_per_batch
    )


def stream_events(
    spark: SparkSession, feed: str, messages: str, files_per_batch: int | None = None
) -> DataFrame:
    """Union the feed and message logs into a single event stream."""
    return Logs(
        stream_feed(spark, feed, files_per_batch),
        stream_messages(spark, messages, files_per_batch),
    ).events()


def _read_log_stream(
    spark: SparkSession,
    folder: str,
    event_schema: StructType,
    to_log: Callable[[DataFrame], DataFrame],
    files_per_batch: int | None,
) -> DataFrame:
    source_schema = schemas.columns(
        schemas.to_source_schema(event_schema), inserted_at=schemas.TIMESTAMP
    )

    # A stream would read a missing column as nulls, so validate the schema of any existing files first.
    if Location(spark, folder).holds_data():
        schemas.enforce_schema(spark.read.parquet(folder), source_schema, folder)
    reader = spark.readStream.schema(source_schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return to_log(reader.parquet(folder))
