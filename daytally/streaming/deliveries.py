"""Streaming ingestion of feed delivery files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import as_utc, event_date
from daytally.functions.measures import totals
from daytally.plans.ingest import QUARANTINE_SCHEMA, to_log_rows, to_quarantine_rows
from daytally.sources import deliveries
from daytally.streaming.changes import ChangeTable
from daytally.streaming.job import StreamJob

_LINE_COUNTS_SCHEMA = schemas.counts("headers", "accepted", "rejected")
_LEDGER_SCHEMA = schemas.columns(
    _LINE_COUNTS_SCHEMA,
    file_name=schemas.STRING,
    last_time=schemas.TIMESTAMP,
    event_date=schemas.DATE,
)


class DeliveryStream(StreamJob):
    """Validates each file from `stream_lines` once, writing valid events to `log` and invalid lines to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = ChangeTable(spark, f"{folder}/feed", schemas.FEED_LOG)
        self.quarantine = ChangeTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._ledger = ChangeTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def track(self, source_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the checkpointed batch timestamp, so a replayed batch gets the same value.
        return source_df.withColumn("loaded_at", as_utc(F.current_timestamp()))

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return deliveries.validate_feed_lines(batch_df)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        loaded_at = F.col("loaded_at")
        status = F.col("status")
        self.log.record(
            to_log_rows(deliveries.accepted(changes_df), loaded_at), batch_id
        )
        self.quarantine.record(to_quarantine_rows(changes_df, loaded_at), batch_id)
        file_stats_df = changes_df.groupBy(
            "file_name", event_date(loaded_at).alias("event_date")
        ).agg(
            F.count_if(status == deliveries.STATUS_HEADER).alias("headers"),
            F.count_if(status == deliveries.STATUS_OK).alias("accepted"),
            F.count_if(deliveries.is_rejected()).alias("rejected"),
            F.max("time").alias("last_time"),
        )
        self._ledger.record(file_stats_df, batch_id)

    def read(self) -> DataFrame:
        """Return the ingestion ledger: line counts by status and the latest event time for each loaded file."""
        grouped_by_file = self._ledger.read().groupBy("file_name")
        return grouped_by_file.agg(
            *totals(_LINE_COUNTS_SCHEMA.names), F.max("last_time").alias("last_time")
        )
