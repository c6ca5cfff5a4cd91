"""Queries that run each step of the logs-to-reports pipeline over all dates in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import activity, reports
from daytally.operators.publication import filter_as_published
from daytally.schemas import ATTRIBUTES, USER_DAY_KEY
from daytally.sources.dataset import (
    read_feed,
    read_logs,
    read_messages,
    read_run_history,
)
from daytally.storage import Workspace


def group_by_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by date, user and raw attributes, which is the grain of both extracts."""
    return activity.aggregate_by_user_day(
        read_feed(spark, data_dir), F.count("*").alias("events")
    )


def feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and views per user and day."""
    return activity.feed_activity(read_feed(spark, data_dir))


def messages_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct recipients per sender and day."""
    return activity.messages_sent(read_messages(spark, data_dir))


def messages_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct senders per receiver and day."""
    return activity.messages_received(read_messages(spark, data_dir))


def join_sent_received(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join the sent and received counts on user and date."""
    return activity.join_sent_received(
        messages_sent(spark, data_dir), messages_received(spark, data_dir), how
    )


def message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four daily message measures for users who both sent and received messages."""
    return activity.message_activity(read_messages(spark, data_dir))


def message_activity_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four daily message measures, including users who only sent or only received messages."""
    return activity.message_activity(read_messages(spark, data_dir), how="full")


def join_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed and message extracts per user and day, keeping the attribute columns of both."""
    return activity.join_services(
        feed_activity(spark, data_dir), message_activity(spark, data_dir)
    )


def coalesce_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged activity per user and day, with the raw attributes coalesced into one set."""
    return activity.merged_activity(read_logs(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the identifying columns of merged activity. A duplicate row indicates a double-counted user."""
    return coalesce_attributes(spark, data_dir).select(
        *USER_DAY_KEY, "gender", "os", F.col("age").alias("age_years")
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged activity with labelled attributes and no user id, which is the basis of all reports."""
    return activity.user_activity(read_logs(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment totals, including those with a null os, with every measure as a non-null 64-bit integer."""
    return reports.segment_totals(_read_segment_activity(spark, data_dir))


def sum_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the wide report, computed without being stored."""
    return reports.wide_report(_read_segment_activity(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str, key: str = "os") -> DataFrame:
    """Sum the measures by `key` across all dates."""
    return reports.sum_measures(_read_segment_activity(spark, data_dir), [key])


def stamp_event_date(spark: SparkSession, data_dir: str, key: str = "os") -> DataFrame:
    """Sum the measures by event date and `key`."""
    return reports.wide_report(_read_segment_activity(spark, data_dir), [key])


def tag_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each segment's totals into one row per dimension, with that dimension's name and value."""
    return reports.unpivot_dimensions(
        reports.segment_totals(_read_segment_activity(spark, data_dir))
    )


def rename_columns(
    spark: SparkSession, data_dir: str, name: str = "platform"
) -> DataFrame:
    """Summarize by operating system in the long report's schema, using `name` as the dimension name."""
    return reports.summarize_by_dimension(
        _read_segment_activity(spark, data_dir), "os", name
    )


def dimension_slice(
    spark: SparkSession, data_dir: str, dimension: str = "age", name: str = "age_years"
) -> DataFrame:
    """Return a long-format summary by any raw attribute, defaulting to age in years."""
    labels = {**dict.fromkeys(ATTRIBUTES, F.lit("any")), dimension: F.col(dimension)}
    activity_df = activity.build_segment_activity(
        read_logs(spark, data_dir), labels=labels
    )
    return reports.summarize_by_dimension(activity_df, dimension, name)


def slice_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender rows of the long report."""
    return reports.summarize_by_dimension(
        _read_segment_activity(spark, data_dir), "gender"
    )


def slice_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating-system rows of the long report."""
    return reports.summarize_by_dimension(_read_segment_activity(spark, data_dir), "os")


def slice_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age-band rows of the long report."""
    return reports.summarize_by_dimension(
        _read_segment_activity(spark, data_dir), "age"
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three dimensions separately and union the results, producing the same rows as the long report."""
    totals_df = Workspace(spark, "totals").save(
        reports.segment_totals(_read_segment_activity(spark, data_dir))
    )
    return reports.union_by_name(
        reports.summarize_by_dimension(totals_df, dimension) for dimension in ATTRIBUTES
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all daily subtotals over gender, operating system and age band."""
    return reports.engagement_cube(
        reports.segment_totals(_read_segment_activity(spark, data_dir))
    )


def local_day_report(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Kolkata"
) -> DataFrame:
    """Compute the long report using local dates in the time zone `zone`."""
    return reports.long_report(
        activity.build_segment_activity(read_logs(spark, data_dir).in_zone(zone))
    )


def reports_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide report as of each day's last successful run."""
    logs = filter_as_published(
        read_logs(spark, data_dir), read_run_history(spark, data_dir)
    )
    return reports.wide_report(activity.build_segment_activity(logs))


def _read_segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.build_segment_activity(read_logs(spark, data_dir))
