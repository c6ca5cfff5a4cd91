"""Demographic segment metrics that cannot be derived from the two published reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import week_start
from daytally.functions.labels import UNKNOWN, age_band, gender_label, report_labels
from daytally.functions.measures import (
    action_counts,
    explode_records,
    is_like,
    is_view,
    totals,
)
from daytally.operators.activity import (
    compute_daily_user_measures,
    aggregate_by_user_day,
)
from daytally.operators.reports import sum_measures, unpivot_dimensions, wide_report
from daytally.schemas import ATTRIBUTES, FEED_MEASURES, LONG_KEY, USER_DAY_KEY, WIDE_KEY
from daytally.sources.logs import Logs


def lossless_segment_report(logs: Logs) -> DataFrame:
    """Build a wide report that counts each known user's activity exactly once.

    Each user is assigned to the segment of their latest event of the day. Users who only sent or only received
    messages are kept, and missing attributes are reported as 'unknown' rather than dropped or mislabelled.
    """
    latest_attributes = (
        aggregate_by_user_day(logs.user_events(), F.max("time").alias("time"))
        .groupBy(*USER_DAY_KEY)
        .agg(F.max(F.struct("time", *ATTRIBUTES)).alias("latest"))
    )
    age = F.col("latest.age")
    labels = {
        "gender": gender_label(F.col("latest.gender"), fallback=UNKNOWN),
        "os": F.coalesce("latest.os", F.lit(UNKNOWN)),
        "age": age_band(F.when(age >= 0, age), missing=UNKNOWN),
    }
    return wide_report(
        compute_daily_user_measures(logs)
        .join(latest_attributes, list(USER_DAY_KEY), "left")
        .withColumns(labels)
    )


def weekly_segment_trend(activity: DataFrame) -> DataFrame:
    """Aggregate weekly measures by gender and age band, with week-over-week changes in views and messages sent."""
    activity_with_week = activity.withColumn(
        "week_start", week_start(F.col("event_date"))
    )
    prior_week_window = (
        Window.partitionBy("gender", "age")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )

    def weekly_change(measure: str) -> Column:
        return F.col(measure) - F.sum(measure).over(prior_week_window)

    weekly_totals = sum_measures(activity_with_week, ["week_start", "gender", "age"])
    return weekly_totals.withColumns(
        {
            "views_change": weekly_change("views"),
            "sent_change": weekly_change("messages_sent"),
        }
    )


def segment_view_changes(feed: DataFrame, lag_days: int = 7) -> DataFrame:
    """Compare each segment's daily views with those `lag_days` earlier, and rank segments by absolute change.

    `audience_effect` is the part of the change explained by the change in viewer count, holding views per
    viewer at the prior level. A date is included only if both it and its comparison date have views.
    """
    daily_views = (
        feed.where(is_view())
        .dropna(subset=[*USER_DAY_KEY, "os"])
        .withColumns(report_labels())
        .groupBy(*WIDE_KEY)
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers"))
    )
    day = F.col("event_date")
    views = F.col("views")
    viewers = F.col("viewers")
    prior_views = F.col("prior_views")
    prior_viewers = F.col("prior_viewers")
    current_and_prior = explode_records(
        {"event_date": day, "views": views, "viewers": viewers},
        {
            "event_date": F.date_add(day, lag_days),
            "prior_views": views,
            "prior_viewers": viewers,
        },
    )
    day_window = Window.partitionBy("event_date")
    audience_effect = F.try_divide(
        (viewers - prior_viewers).cast("double") * prior_views, prior_viewers
    )
    return (
        daily_views.select(*ATTRIBUTES, current_and_prior)
        .groupBy(*WIDE_KEY)
        .agg(*totals(["views", "prior_views", "viewers", "prior_viewers"]))
        .withColumn(
            "compared",
            (F.max(views).over(day_window) > 0)
            & (F.max(prior_views).over(day_window) > 0),
        )
        .where("compared")
        .drop("compared")
        .withColumn(
            "audience_effect", F.coalesce(audience_effect, views.cast("double"))
        )
        .withColumn(
            "driver_rank",
            F.rank().over(day_window.orderBy(F.abs(views - prior_views).desc())),
        )
    )


def segment_distinct_people(logs: Logs) -> DataFrame:
    """Compute exact distinct user counts per day and segment for five roles; the reports only sum per-user counts.

    Each user is aggregated to one row of role flags, which is far cheaper than five distinct counts.
    """
    has_receiver = F.col("receiver_id").isNotNull()
    actor_flags = {
        "active_users": F.lit(True),
        "viewers": is_view(),
        "likers": is_like(),
        "senders": has_receiver,
    }
    roles = [*actor_flags, "people_reached"]
    participants = explode_records(
        {"person": F.col("user_id"), **actor_flags},
        {"person": F.col("receiver_id"), "people_reached": F.lit(True)},
    )
    role_aggs = [F.bool_or(role).alias(role) for role in roles]
    segment_user_roles = (
        logs.user_events()
        .select(*WIDE_KEY, participants)
        .where(F.col("person").isNotNull())
        .groupBy(*WIDE_KEY, "person")
        .agg(*role_aggs)
        .withColumns(report_labels())
    )
    return (
        unpivot_dimensions(segment_user_roles)
        .groupBy(*LONG_KEY, "person")
        .agg(*role_aggs)
        .groupBy(*LONG_KEY)
        .agg(*(F.count_if(role).alias(role) for role in roles))
    )


def like_rate_by_segment(feed: DataFrame) -> DataFrame:
    """Compute likes per view by day and segment, both pooled and averaged over users so that no account dominates."""
    interactions = feed.where(F.col("user_id").isNotNull() & (is_like() | is_view()))
    per_user = (
        unpivot_dimensions(
            aggregate_by_user_day(interactions, *action_counts()).withColumns(
                report_labels()
            )
        )
        .groupBy(*LONG_KEY, "user_id")
        .agg(*totals(FEED_MEASURES))
    )
    return per_user.groupBy(*LONG_KEY).agg(
        *totals(FEED_MEASURES),
        F.try_divide(F.sum("likes"), F.sum("views")).alias("like_rate"),
        F.avg(F.try_divide("likes", "views")).alias("mean_user_rate"),
    )
