"""Schema-validated feed and message event logs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import (
    Days,
    day_bounds,
    date_literal,
    event_date,
    is_on_days,
    timestamp_literal,
)

# The reports do not require these input columns, so a log may omit them.
_OPTIONAL_COLUMNS = ("post_id", "inserted_at", "event_date")


def feed_log(raw: DataFrame) -> DataFrame:
    """Enforce the feed log schema and add `event_date` if it is missing."""
    return _ensure_event_date(
        schemas.enforce_schema(raw, schemas.FEED_LOG, "feed log", _OPTIONAL_COLUMNS)
    )


def message_log(raw: DataFrame) -> DataFrame:
    """Fix the spelling of `receiver_id`, enforce the message log schema and add `event_date` if it is missing."""
    renamed_df = raw.withColumnRenamed(schemas.SOURCE_RECEIVER_COLUMN, "receiver_id")
    return _ensure_event_date(
        schemas.enforce_schema(
            renamed_df, schemas.MESSAGE_LOG, "message log", _OPTIONAL_COLUMNS
        )
    )


def _ensure_event_date(df: DataFrame) -> DataFrame:
    """Add `event_date`, the UTC date of `time`. An existing column is kept to allow partition pruning."""
    return (
        df
        if "event_date" in df.columns
        else df.withColumn("event_date", event_date(F.col("time")))
    )


@dataclass(frozen=True)
class Logs:
    """The feed and message logs, as returned by `feed_log` and `message_log`."""

    feed: DataFrame
    messages: DataFrame

    @classmethod
    def checked(cls, feed_df: DataFrame, messages_df: DataFrame) -> "Logs":
        """Validate and wrap two batch or streaming DataFrames. A missing or mistyped column raises `SchemaError`."""
        return cls(feed_log(feed_df), message_log(messages_df))

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        feed_path: str,
        messages_path: str,
        format: str = "parquet",
    ) -> "Logs":
        """Read both logs from a self-describing file format, such as Parquet or ORC."""
        return cls.checked(
            spark.read.load(feed_path, format), spark.read.load(messages_path, format)
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, feed_table: str, messages_table: str
    ) -> "Logs":
        """Read both logs from catalog tables or views."""
        return cls.checked(spark.table(feed_table), spark.table(messages_table))

    @property
    def spark(self) -> SparkSession:
        return self.feed.sparkSession

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Logs":
        """Apply the same transformation to both logs."""
        return Logs(transform(self.feed), transform(self.messages))

    def where(self, condition: Column) -> "Logs":
        return self.map(lambda df: df.where(condition))

    def dated(self) -> "Logs":
        """Drop rows with a null `event_date`."""
        return self.where(F.col("event_date").isNotNull())

    def on_days(self, days: Days) -> "Logs":
        return self.where(is_on_days(F.col("event_date"), days))

    def in_zone(self, time_zone: str) -> "Logs":
        """Recompute `event_date` in `time_zone` instead of UTC. The `time` column stays in UTC."""
        if time_zone == "UTC":
            return self
        return self.map(
            lambda df: df.withColumn("event_date", event_date(F.col("time"), time_zone))
        )

    def on_day(self, day: date, time_zone: str = "UTC") -> "Logs":
        """Filter to one calendar day in `time_zone`, with predicate pushdown."""
        return self.between(day, day, time_zone)

    def between(
        self, first_day: date, last_day: date, time_zone: str = "UTC"
    ) -> "Logs":
        """Filter to an inclusive date range in `time_zone`, with predicate pushdown and partition pruning."""
        (start, _), (_, end) = day_bounds(first_day, time_zone), day_bounds(
            last_day, time_zone
        )
        partition_filter = F.col("event_date").between(
            date_literal(start.date()), date_literal((end - end.resolution).date())
        )
        return self.where(
            partition_filter
            & (F.col("time") >= timestamp_literal(start))
            & (F.col("time") < timestamp_literal(end))
        ).in_zone(time_zone)

    def events(self) -> DataFrame:
        """Union both logs, setting `service` to 'feed' or 'message' and filling missing columns with null."""
        feed_df = self.feed.withColumn("service", F.lit("feed"))
        messages_df = self.messages.withColumn("service", F.lit("message"))
        return feed_df.unionByName(messages_df, allowMissingColumns=True)

    def user_events(self) -> DataFrame:
        """Return the events from both logs that have a non-null `event_date` and `user_id`."""
        return self.dated().where(F.col("user_id").isNotNull()).events()

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a Spark SQL query that references the logs as `{feed}` and `{messages}` and parameters as `:name`."""
        return self.spark.sql(
            query, args=dict(parameters or {}), feed=self.feed, messages=self.messages
        )
