"""Source read queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.schemas import ATTRIBUTES
from daytally.sources.dataset import read_feed, read_logs, read_messages

_DAILY_ACTIONS_SQL = """
    SELECT event_date, action, count(*) AS events, count(DISTINCT user_id) AS users
    FROM {feed}
    WHERE event_date IS NOT NULL
    GROUP BY event_date, action
"""


def sql_source(
    spark: SparkSession, data_dir: str, query: str = _DAILY_ACTIONS_SQL
) -> DataFrame:
    """Run a SQL query over the logs. The default counts events and distinct users per day and feed action."""
    return read_logs(spark, data_dir).sql(query)


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the feed log, selecting the columns used by the reports."""
    return read_feed(spark, data_dir).select("time", "user_id", "action", *ATTRIBUTES)


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the message log, selecting the columns used by the reports."""
    return read_messages(spark, data_dir).select(
        "time", "user_id", "receiver_id", *ATTRIBUTES
    )


def filter_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return one day of events from both services, which is the input to a nightly run."""
    events_df = read_logs(spark, data_dir).on_day(day).events()
    return events_df.select(
        "service", "time", "user_id", "action", "receiver_id", *ATTRIBUTES
    )
