"""Queries that demonstrate how each column expression handles the logged values in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions import dates, labels
from daytally.functions.measures import action_counts
from daytally.sources.dataset import read_feed, read_logs, read_messages


def to_event_date(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return the event count and the first and last event time per service and date in time zone `zone`."""
    events = read_logs(spark, data_dir).in_zone(zone).events()
    return events.groupBy("service", "event_date").agg(
        F.count("*").alias("events"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ingestion date, return its report day and the number of late-arriving events for that day."""
    run_date = dates.event_date(F.col("inserted_at"))
    report_day = dates.previous_day(run_date)
    events = read_logs(spark, data_dir).events()
    return events.groupBy(
        run_date.alias("run_date"), report_day.alias("report_day")
    ).agg(F.count_if(F.col("event_date") == report_day).alias("stragglers"))


def gender_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged gender code with its report label and event count."""
    gender_counts = (
        read_logs(spark, data_dir)
        .events()
        .groupBy("gender")
        .agg(F.count("*").alias("events"))
    )
    return gender_counts.select(
        "gender", labels.gender_label(F.col("gender")).alias("label"), "events"
    )


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged age with its age band and event count."""
    age_counts = (
        read_logs(spark, data_dir)
        .events()
        .groupBy("age")
        .agg(F.count("*").alias("events"))
    )
    return age_counts.select(
        "age", labels.age_band(F.col("age")).alias("band"), "events"
    )


def count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total feed events, likes and views per day."""
    return (
        read_feed(spark, data_dir)
        .groupBy("event_date")
        .agg(F.count("*").alias("events"), *action_counts())
    )


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day: in total, with a receiver (counted as sent) and with a sender (counted as received)."""
    return (
        read_messages(spark, data_dir)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("messages"),
            F.count("receiver_id").alias("with_receiver"),
            F.count("user_id").alias("with_sender"),
        )
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct senders and receivers per day."""
    return (
        read_messages(spark, data_dir)
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_id").alias("senders"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )
