"""Sliding-window feed and message metrics for a live dashboard."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import event_date, slot_number, slot_start
from daytally.functions.measures import event_counts
from daytally.operators.reports import union_by_name
from daytally.streaming.changes import ChangeTable
from daytally.streaming.job import StreamJob
from daytally.streaming.state import deduplicate_stream

_COUNTS_SCHEMA = schemas.counts("likes", "views", "messages_sent", "active_users")
_PERIOD_SCHEMA = schemas.columns(
    schemas.columns(period_start=schemas.TIMESTAMP),
    _COUNTS_SCHEMA,
    event_date=schemas.DATE,
)


class DashboardStream(StreamJob):
    """Maintains event totals and exact active user counts over windows of length `period` that slide by `step`.

    The streaming state holds the distinct users of each window. Each batch adds its event counts to the windows that
    contain those events, and counts a user only on their first appearance in a window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: timedelta = timedelta(hours=1),
        step: timedelta = timedelta(minutes=15),
    ):
        if period % step:
            raise ValueError("a period must be a whole number of steps")
        super().__init__(spark, folder)
        self.period = period
        self.step = step
        self._periods = ChangeTable.of_sums(
            spark, f"{folder}/periods", _PERIOD_SCHEMA, _COUNTS_SCHEMA.names
        )

    def track(self, source_df: DataFrame) -> DataFrame:
        slotted_df = source_df.where(F.col("time").isNotNull()).withColumn(
            "slot", slot_number(F.col("time"), self.step)
        )
        window_start_slots = F.sequence(
            F.col("slot") - self.period // self.step + 1, "slot"
        )
        events_df = slotted_df.withColumn("first_slot", F.explode(window_start_slots))
        first_seen_df = deduplicate_stream(
            events_df.select("first_slot", F.col("user_id").alias("newcomer")).dropna()
        )
        return union_by_name(
            [events_df.select("first_slot", "action", "receiver_id"), first_seen_df]
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        period_start = slot_start(F.col("first_slot"), self.step)
        deltas_df = batch_df.groupBy("first_slot").agg(
            *event_counts(), F.count("newcomer").alias("active_users")
        )
        return deltas_df.withColumns(
            {"period_start": period_start, "event_date": event_date(period_start)}
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._periods.record(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self._periods.read()
