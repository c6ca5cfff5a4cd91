"""Streaming jobs that incrementally maintain the per-user activity tables and both reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import ONE_DAY, is_on_days
from daytally.functions.measures import explode_records, is_like, is_view, totals
from daytally.operators import activity
from daytally.operators.reports import collect_distinct_dates, union_by_name
from daytally.plans.targets import ReportTables
from daytally.schemas import (
    ATTRIBUTES,
    FEED_MEASURES,
    MEASURES,
    MESSAGE_MEASURES,
    RECEIVED_MEASURES,
    SENT_MEASURES,
    USER_DAY_KEY,
    WIDE_KEY,
)
from daytally.streaming.changes import ChangeTable
from daytally.streaming.job import StreamJob
from daytally.streaming.state import RunningTotals, deduplicate_stream

_GROUP_KEY_SCHEMA = schemas.columns(
    schemas.columns(event_date=schemas.DATE, user_id=schemas.BIGINT),
    schemas.RAW_ATTRIBUTES,
)
_FEED_ACTIVITY_SCHEMA = schemas.columns(
    _GROUP_KEY_SCHEMA, schemas.counts(*FEED_MEASURES)
)
_MESSAGE_COUNTS_SCHEMA = schemas.columns(
    _GROUP_KEY_SCHEMA, schemas.counts(*MESSAGE_MEASURES), side=schemas.STRING
)
_SEGMENT_SCHEMA = schemas.columns(schemas.WIDE_REPORT, members=schemas.BIGINT)
_USER_DAY_TOTALS = RunningTotals(USER_DAY_KEY, MEASURES)


class FeedActivityStream(StreamJob):
    """Maintains likes and views per user and day from the feed stream. The counts are additive, so it is stateless.

    A day's cutoff is `grace_period` after it ends. Events that miss it or have no timestamp are written to `set_aside`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        grace_period: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, output_dir)
        self.grace = grace_period
        self.set_aside = ChangeTable(spark, f"{output_dir}/set_aside", schemas.FEED_LOG)
        self._counts = ChangeTable.of_sums(
            spark, f"{output_dir}/feed_activity", _FEED_ACTIVITY_SCHEMA, FEED_MEASURES
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        cutoff = F.col("event_date").cast("timestamp_ntz") + F.lit(ONE_DAY + self.grace)
        is_on_time = (F.col("inserted_at") < cutoff).eqNullSafe(True)
        self.set_aside.record(changes_df.where(~is_on_time), batch_id)
        self._counts.record(
            activity.feed_activity(changes_df.where(is_on_time)), batch_id
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class MessageActivityStream(StreamJob):
    """Maintains the four message measures per user and day from the message stream.

    The state holds each day's sender-receiver pairs. A pair increments the distinct counts when it first appears.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._tallies = ChangeTable.of_sums(
            spark,
            f"{output_dir}/message_activity",
            _MESSAGE_COUNTS_SCHEMA,
            MESSAGE_MEASURES,
        )

    def track(self, source_df: DataFrame) -> DataFrame:
        return _compute_message_increments(
            source_df.where(F.col("event_date").isNotNull())
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*_GROUP_KEY_SCHEMA.names, "side").agg(
            *totals(MESSAGE_MEASURES)
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._tallies.record(changes_df, batch_id)

    def read(self) -> DataFrame:
        return _build_message_activity(self._tallies.read())


class ReportStream(StreamJob):
    """Incrementally updates the report `tables` from the combined event stream of both services.

    A single event can move a user's counts to another segment. The state therefore holds each user's daily counts,
    and a micro-batch retracts its users' previous contributions and adds their updated ones. Segments with no
    remaining users are dropped.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, tables: ReportTables | None = None
    ):
        super().__init__(spark, output_dir)
        self.tables = tables or ReportTables.in_folder(spark, output_dir)
        self.tables.create()
        self._segments = ChangeTable.of_sums(
            spark, f"{output_dir}/segments", _SEGMENT_SCHEMA, [*MEASURES, "members"]
        )

    def track(self, source_df: DataFrame) -> DataFrame:
        events_df = source_df.where(F.col("event_date").isNotNull())
        is_feed_event = F.col("service") == "feed"
        likes = is_like().cast("int").alias("likes")
        views = is_view().cast("int").alias("views")
        feed_df = events_df.where(is_feed_event).select(
            *_GROUP_KEY_SCHEMA.names, F.lit("feed").alias("side"), likes, views
        )
        increments_df = union_by_name(
            [feed_df, _compute_message_increments(events_df.where(~is_feed_event))]
        )
        zero_filled_df = increments_df.withColumns(
            {name: F.zeroifnull(name).cast("bigint") for name in MEASURES}
        )
        return _USER_DAY_TOTALS.track(zero_filled_df)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return _USER_DAY_TOTALS.revisions(batch_df)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        deltas_df = union_by_name(
            _compute_segment_deltas(changes_df, sign) for sign in (-1, 1)
        )
        self._segments.record(
            deltas_df.groupBy(*WIDE_KEY).agg(*totals([*MEASURES, "members"])), batch_id
        )
        affected_days = collect_distinct_dates(changes_df)
        segments_df = self._segments.read().where(
            is_on_days(F.col("event_date"), affected_days) & (F.col("members") > 0)
        )
        self.tables.replace_days(segments_df, affected_days)

    def read(self) -> DataFrame:
        return self.tables.read()


def _compute_message_increments(messages_df: DataFrame) -> DataFrame:
    """Convert a message stream into count increments for senders and receivers, labeled by `side`."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    sent_record = {
        "side": F.lit("sent"),
        "user_id": sender,
        "other": receiver,
        **{name: F.col(name) for name in ATTRIBUTES},
    }
    received_record = {"side": F.lit("received"), "user_id": receiver, "other": sender}
    participants_df = messages_df.select(
        "event_date", explode_records(sent_record, received_record)
    ).where(F.col("user_id").isNotNull())
    has_counterparty = F.col("other").isNotNull()

    def build_increments(measure: str) -> dict[str, Column]:
        return {
            f"{measure}_{side}": (has_counterparty & (F.col("side") == side)).cast(
                "int"
            )
            for side in ("sent", "received")
        }

    new_pairs_df = deduplicate_stream(participants_df.where(has_counterparty))
    return union_by_name(
        [
            participants_df.withColumns(build_increments("messages")),
            new_pairs_df.withColumns(build_increments("users")),
        ]
    ).drop("other")


def _build_message_activity(counts_df: DataFrame) -> DataFrame:
    sent_df = counts_df.where(F.col("side") == "sent").select(
        *_GROUP_KEY_SCHEMA.names, *SENT_MEASURES
    )
    received_df = counts_df.where(F.col("side") == "received").select(
        *USER_DAY_KEY, *RECEIVED_MEASURES
    )
    return activity.join_sent_received(
        sent_df, received_df.withColumnRenamed("user_id", "receiver_id")
    )


def _compute_segment_deltas(revisions_df: DataFrame, sign: int) -> DataFrame:
    counts_df = revisions_df.where(F.col("sign") == sign)
    activity_df = activity.merge_by_segment(
        counts_df.where(F.col("side") == "feed"), _build_message_activity(counts_df)
    )
    return activity_df.withColumns(
        {"members": F.lit(sign), **{name: F.col(name) * sign for name in MEASURES}}
    )
