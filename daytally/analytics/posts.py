"""Post-level feed engagement metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import interval_seconds
from daytally.functions.measures import action_counts, is_like, is_view, totals
from daytally.operators.ordered import (
    apply_with_hot_key_chunking,
    time_chunk,
    top_n_per_group,
    with_nearest_non_null,
)
from daytally.schemas import FEED_MEASURES


def like_attribution(
    feed: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Attribute each distinct like to the user's latest view of the post within `lookback`, if any."""
    keys = ["user_id", "post_id"]
    time = F.col("time")
    last_view = F.col("last_view")

    def with_last_view(events: DataFrame, chunk: Column | None) -> DataFrame:
        per_timestamp = events.groupBy(*keys, time).agg(
            F.bool_or(is_like()).alias("liked"), F.bool_or(is_view()).alias("viewed")
        )
        viewed_at = F.when(F.col("viewed"), time)
        liked = F.col("liked")
        return with_nearest_non_null(
            per_timestamp,
            "last_view",
            viewed_at,
            keys=keys,
            order="time",
            chunk=chunk,
            inclusive=True,
            keep=liked,
        )

    interactions = feed.where(is_like() | is_view()).dropna(subset=["time", *keys])
    likes = apply_with_hot_key_chunking(
        interactions, with_last_view, keys=keys, chunk=time_chunk()
    )
    view_time = F.when(last_view >= time - F.lit(lookback), last_view)
    return likes.select(
        *keys,
        time.alias("like_time"),
        view_time.alias("view_time"),
        interval_seconds(time - view_time).alias("seconds_to_like"),
    )


def top_posts(feed: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top posts by distinct likers, breaking ties by most viewers and then by smallest post id."""
    has_user_id = F.col("user_id").isNotNull()
    post_metrics = (
        feed.where(is_like() | is_view())
        .dropna(subset=["event_date", "post_id"])
        .groupBy("event_date", "post_id", "user_id")
        .agg(*action_counts())
        .groupBy("event_date", "post_id")
        .agg(
            F.count_if(has_user_id & (F.col("likes") > 0)).alias("likers"),
            F.count_if(has_user_id & (F.col("views") > 0)).alias("viewers"),
            *totals(FEED_MEASURES),
        )
    )
    ranked_posts = top_n_per_group(
        post_metrics,
        ["event_date"],
        [F.desc("likers"), F.desc("viewers"), "post_id"],
        limit,
    )
    return ranked_posts.select(
        "event_date", "place", "post_id", "likers", "viewers", *FEED_MEASURES
    )
