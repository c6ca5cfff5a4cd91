"""Query entry points that run each analysis against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daytally.analytics import (
    audience,
    messaging,
    posts,
    quality,
    reconciliation,
    segments,
    users,
)
from daytally.operators.activity import build_segment_activity
from daytally.sources.dataset import (
    read_feed,
    read_logs,
    read_messages,
    read_run_history,
)
from daytally.storage import new_scratch_path


def lossless_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide report that counts each known user's activity exactly once."""
    return segments.lossless_segment_report(read_logs(spark, data_dir))


def weekly_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly measures by gender and age band, with week-over-week changes."""
    return segments.weekly_segment_trend(
        build_segment_activity(read_logs(spark, data_dir))
    )


def segment_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by their contribution to each day's week-over-week change in views."""
    return segments.segment_view_changes(read_feed(spark, data_dir))


def segment_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users, viewers, likers, senders and receivers per day and segment."""
    return segments.segment_distinct_people(read_logs(spark, data_dir))


def like_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes per view by day and segment, both pooled and averaged over users."""
    return segments.like_rate_by_segment(read_feed(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users."""
    return audience.rolling_active_users(read_logs(spark, data_dir))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily user counts and activity by the combination of services used."""
    return audience.service_overlap(read_logs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active date."""
    return audience.cohort_retention(read_logs(spark, data_dir))


def weekly_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per week."""
    return audience.weekly_audience_flow(read_logs(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's streaks of consecutive active days."""
    return audience.activity_streaks(read_logs(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across both services."""
    return users.sessionize_events(read_logs(spark, data_dir))


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's gender, operating system and age history as validity intervals (SCD Type 2)."""
    return users.build_attribute_history(read_logs(spark, data_dir))


def user_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-week measures and recency per user and day."""
    return users.compute_trailing_features(read_logs(spark, data_dir))


def top_users_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per day and measure."""
    return users.top_users(read_logs(spark, data_dir))


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how concentrated each daily measure is across users."""
    return users.engagement_distribution(read_logs(spark, data_dir))


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the view that preceded it."""
    return posts.like_attribution(read_feed(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top twenty posts by distinct likers."""
    return posts.top_posts(read_feed(spark, data_dir))


def conversation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pair of users who exchanged messages."""
    return messaging.conversation_pairs(read_messages(spark, data_dir))


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply counts and median reply latency per day and receiver."""
    return messaging.reply_times(read_messages(spark, data_dir))


def burst_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who messaged at least twenty distinct receivers within ten minutes."""
    return messaging.find_burst_senders(read_messages(spark, data_dir))


def segment_message_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages by sender and receiver age band."""
    return messaging.age_band_flows(read_logs(spark, data_dir))


def feed_after_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receiver's feed views in the 15 minutes before and after each message, aggregated by day."""
    return messaging.feed_after_message(read_logs(spark, data_dir))


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per service and load date, and quarantine invalid rows in a scratch directory."""
    return quality.audit_logs(
        read_logs(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's events that arrived after midnight or that no successful run processed."""
    return quality.count_late_arrivals(
        read_logs(spark, data_dir), read_run_history(spark, data_dir)
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-days with more than one set of attributes."""
    return quality.attribute_conflicts(read_logs(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's report totals with the logs."""
    return reconciliation.report_reconciliation(read_logs(spark, data_dir))


def intraday_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic anomalies by comparing each 15-minute slot with the previous seven days."""
    return quality.detect_intraday_anomalies(read_logs(spark, data_dir))
