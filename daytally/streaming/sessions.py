"""Incremental sessionization of feed events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.analytics.users import SESSION_GAP
from daytally.functions.dates import event_date
from daytally.functions.measures import action_counts
from daytally.operators.ordered import merge_sessions, build_partial_sessions
from daytally.streaming.changes import ChangeTable
from daytally.streaming.job import StreamJob

_SESSION_SCHEMA = schemas.columns(
    schemas.columns(
        user_id=schemas.BIGINT,
        session_start=schemas.TIMESTAMP,
        session_end=schemas.TIMESTAMP,
    ),
    schemas.counts("events", *schemas.FEED_MEASURES),
    event_date=schemas.DATE,
)


class SessionStream(StreamJob):
    """Sessionizes the feed stream by user, assigning each session to its end date.

    A late event can extend a session or connect two. Merging is order-independent, so each batch stores only the
    partial sessions built from its own events, and the table merges those that overlap or fall within `gap`.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self._sessions = ChangeTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, self._merged
        )

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return self._merged(
            build_partial_sessions(
                batch_df.dropna(subset=["time", "user_id"]), self.gap, action_counts()
            )
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._sessions.record(changes_df, batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _merged(self, partial_sessions_df: DataFrame) -> DataFrame:
        sessions_df = merge_sessions(partial_sessions_df.drop("event_date"), self.gap)
        return sessions_df.withColumn("event_date", event_date(F.col("session_end")))
