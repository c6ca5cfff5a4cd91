"""Streaming jobs that deduplicate messages and track unanswered messages for reminders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from daytally import schemas
from daytally.functions.dates import event_date, slot_number, slot_start
from daytally.functions.measures import explode_records, is_between_two_users
from daytally.streaming.changes import ChangeTable
from daytally.streaming.job import StreamJob
from daytally.streaming.state import deduplicate_stream

_CLEAN_MESSAGE_SCHEMA = schemas.columns(schemas.MESSAGE_EVENT, event_date=schemas.DATE)
_PAIR_SLOT_SCHEMA = schemas.columns(
    schemas.counts("user_id", "receiver_id", "slot"), event_date=schemas.DATE
)
_REMINDER_SCHEMA = schemas.columns(
    _PAIR_SLOT_SCHEMA, unanswered=ArrayType(schemas.TIMESTAMP), batch_id=schemas.BIGINT
)


class DeduplicationStream(StreamJob):
    """Deduplicates messages, no matter how late a duplicate arrives. Messages with a null `time` are dropped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._messages = ChangeTable(spark, f"{folder}/messages", _CLEAN_MESSAGE_SCHEMA)

    def track(self, source_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            source_df.where(F.col("time").isNotNull()).select(
                *_CLEAN_MESSAGE_SCHEMA.names
            )
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._messages.record(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self._messages.read()


class ReminderStream(StreamJob):
    """Tracks messages in the stream that have no reply within `reply_timeout`.

    A message is listed as soon as it arrives and removed when its reply does, even if the reply is delivered late.
    It is due for a reminder once `reply_timeout` has elapsed since its `time`.

    State is keyed by sender, receiver and time slot of length `reply_timeout`. Two timestamps determine which messages
    in a slot are answered: the last reply in the same slot and the first reply in the next slot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        reply_timeout: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.patience = reply_timeout
        self._reminders = ChangeTable(
            spark, f"{folder}/reminders", _REMINDER_SCHEMA, _get_latest_per_pair_slot
        )

    def track(self, source_df: DataFrame) -> DataFrame:
        sender = F.col("user_id")
        receiver = F.col("receiver_id")
        time = F.col("time")
        slot = slot_number(time, self.patience)
        reversed_pair = {"user_id": receiver, "receiver_id": sender}
        state_updates = explode_records(
            {"user_id": sender, "receiver_id": receiver, "slot": slot, "sent": time},
            {**reversed_pair, "slot": slot, "last_answer": time},
            {**reversed_pair, "slot": slot - 1, "next_answer": time},
        )

        def is_unanswered(sent_at: Column) -> Column:
            is_answered = (F.col("last_answer") > sent_at) | (
                F.col("next_answer") <= sent_at + F.lit(self.patience)
            )
            return ~is_answered.eqNullSafe(True)

        grouped_by_pair_slot = (
            source_df.where(is_between_two_users() & time.isNotNull())
            .select(state_updates)
            .groupBy(sender, receiver, "slot")
        )
        return grouped_by_pair_slot.agg(
            F.collect_set("sent").alias("sent"),
            F.max("last_answer").alias("last_answer"),
            F.min("next_answer").alias("next_answer"),
        ).withColumn("unanswered", F.filter("sent", is_unanswered))

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        dated_df = batch_df.withColumn(
            "event_date", event_date(slot_start(F.col("slot"), self.patience))
        )
        return dated_df.where(F.size("sent") > 0).select(
            *_PAIR_SLOT_SCHEMA.names, "unanswered"
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._reminders.record(
            changes_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        time = F.explode("unanswered").alias("time")
        return self._reminders.read().select(
            time, "user_id", "receiver_id", "event_date"
        )


def _get_latest_per_pair_slot(versions: DataFrame) -> DataFrame:
    latest_unanswered = F.max_by("unanswered", "batch_id").alias("unanswered")
    return versions.groupBy(*_PAIR_SLOT_SCHEMA.names).agg(
        latest_unanswered, F.max("batch_id").alias("batch_id")
    )
