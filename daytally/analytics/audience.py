"""Audience size and retention metrics.

Every metric starts from one row per user and date, so each per-user window is bounded by the number of dates,
regardless of how many events the user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import week_start
from daytally.functions.labels import first_match
from daytally.functions.measures import explode_records, total, totals
from daytally.operators.activity import active_days, compute_daily_user_measures
from daytally.schemas import MEASURES
from daytally.sources.logs import Logs
from daytally.storage import Workspace


def rolling_active_users(
    logs: Logs, week_days: int = 7, month_days: int = 28
) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and `stickiness` (DAU / MAU).

    Each active day covers the interval until the user's next active day. Counting user-days by interval length
    turns the sliding distinct counts into sums over a small table whose size depends only on the number of dates.
    """
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    interval_days = F.least(
        F.datediff(next_active_date, "event_date"), F.lit(month_days)
    )
    interval_counts = (
        active_days(logs)
        .withColumn("stretch", interval_days)
        .groupBy("event_date", "stretch")
        .count()
    )
    days_ago = F.col("days_ago")
    return (
        interval_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("stretch") - 1))
        )
        .groupBy(F.date_add("event_date", days_ago).alias("event_date"))
        .agg(
            total("count", where=days_ago == 0).alias("daily_users"),
            total("count", where=days_ago < week_days).alias("weekly_users"),
            total("count").alias("monthly_users"),
        )
        .where(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("monthly_users"))
    )


def service_overlap(logs: Logs) -> DataFrame:
    """Aggregate daily user counts and activity by the combination of services used."""
    in_feed = F.col("feed_rows") > 0
    in_messenger = F.col("message_rows") > 0
    audience = first_match(
        [
            (in_feed & in_messenger, "both"),
            (in_feed, "feed_only"),
            (in_messenger, "messenger_only"),
        ],
        "receive_only",
    )
    return (
        compute_daily_user_measures(logs)
        .groupBy("event_date", audience.alias("audience"))
        .agg(F.count("*").alias("users"), *totals(MEASURES))
    )


def cohort_retention(logs: Logs) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active date."""
    return (
        active_days(logs)
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("retained"))
        .withColumn(
            "cohort_size", F.max("retained").over(Window.partitionBy("cohort_date"))
        )
        .select("cohort_date", "day_offset", "cohort_size", "retained")
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def weekly_audience_flow(logs: Logs) -> DataFrame:
    """Count new, retained, returning and churned users per week, up to the last week with any activity."""
    week = F.col("week_start")
    user_weeks = (
        logs.user_events()
        .select("user_id", week_start(F.col("event_date")).alias("week_start"))
        .distinct()
    )
    days_since_active = F.datediff(
        week, F.lag(week).over(Window.partitionBy("user_id").orderBy(week))
    )
    gap_counts = (
        user_weeks.withColumn("days_away", days_since_active)
        .groupBy(week, "days_away")
        .count()
    )
    gap_counts = Workspace(logs.spark, "arrivals").save(gap_counts)

    # Count every user as churned in the week after each active week, then subtract those who were retained.
    user_count = F.col("count")
    gap_days = F.col("days_away")
    flows = explode_records(
        {
            "week_start": week,
            "new_users": F.when(gap_days.isNull(), user_count),
            "retained_users": F.when(gap_days == 7, user_count),
            "returned_users": F.when(gap_days > 7, user_count),
            "lost_users": F.when(gap_days == 7, -user_count),
        },
        {"week_start": F.date_add(week, 7), "lost_users": user_count},
    )
    return (
        gap_counts.select(flows)
        .groupBy(week)
        .agg(*totals(["new_users", "retained_users", "returned_users", "lost_users"]))
        .where(week <= gap_counts.agg(F.max(week)).scalar())
    )


def activity_streaks(logs: Logs) -> DataFrame:
    """Summarize each user's streaks of consecutive active days: streak count, longest streak and current streak."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    streaks = Workspace(logs.spark, "streaks").save(
        active_days(logs)
        .withColumn("streak", F.date_sub("event_date", row_number))
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("event_date").alias("start"),
            F.max("event_date").alias("end"),
        )
    )
    flagged_streaks = streaks.withColumn(
        "is_current", F.col("end") == streaks.agg(F.max("end")).scalar()
    )
    return flagged_streaks.groupBy("user_id").agg(
        total("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
        total("days", where=F.col("is_current")).alias("current_days"),
    )
