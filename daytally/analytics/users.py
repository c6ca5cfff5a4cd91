"""Per-user analytics: sessions, attribute history, rolling features and daily rankings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.measures import (
    action_counts,
    explode_records,
    event_counts,
    total,
    totals,
)
from daytally.operators.activity import positive_amounts
from daytally.operators.ordered import (
    filter_value_changes,
    apply_with_hot_key_chunking,
    merge_sessions,
    build_partial_sessions,
    time_chunk,
    top_n_per_group,
    with_nearest_non_null,
    with_row_number,
)
from daytally.operators.reports import union_by_name
from daytally.schemas import (
    ATTRIBUTES,
    MEASURES,
    RECEIVED_MEASURES,
    SENT_MEASURES,
    USER_DAY_KEY,
)
from daytally.sources.logs import Logs

SESSION_GAP = timedelta(minutes=30)


def sessionize_events(logs: Logs, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events across both services, splitting on inactivity longer than `gap`."""
    return merge_sessions(
        build_partial_sessions(logs.user_events(), gap, event_counts()), gap
    )


def build_attribute_history(logs: Logs) -> DataFrame:
    """Build an SCD Type 2 history of user attributes, with version numbers and contiguous validity intervals.

    Events with a null attribute are ignored, and timestamp ties resolve to the greatest attribute struct. A
    shared account can change on every event, so hot keys are chunked to avoid sorting their versions in one task.
    """
    events = logs.user_events().dropna(subset=list(ATTRIBUTES))
    return apply_with_hot_key_chunking(
        events, _build_attribute_versions, keys=["user_id"], chunk=F.col("hour")
    )


def _build_attribute_versions(events: DataFrame, chunk: Column | None) -> DataFrame:
    by_user = {"keys": ["user_id"], "chunk": chunk}
    snapshots = (
        events.groupBy("user_id", "time")
        .agg(F.max(F.struct(*ATTRIBUTES)).alias("attributes"))
        .withColumn("hour", time_chunk())
    )
    changes = filter_value_changes(snapshots, "attributes", order="time", **by_user)
    intervals = with_nearest_non_null(
        changes, "valid_to", F.col("time"), order="time", forward=True, **by_user
    )
    versions = with_row_number(intervals, "version", order=["time"], **by_user)
    return versions.select(
        "user_id",
        "version",
        "attributes.*",
        F.col("time").alias("valid_from"),
        "valid_to",
    )


def compute_trailing_features(logs: Logs, days: int = 7) -> DataFrame:
    """Compute measures over the trailing `days`, and recency, for each date a user acted or received a message.

    Distinct partners are counted over the whole window. Each contact day adds +1, offset by -1 on the pair's next
    contact day or after `days`, whichever is first. The count is thus a running sum, with no partner set collected.
    """
    dated_logs = logs.dated()
    feed_daily = dated_logs.feed.groupBy(*USER_DAY_KEY).agg(
        F.lit(1).alias("present"), *action_counts()
    )
    daily = (
        union_by_name([feed_daily, _partner_count_deltas(dated_logs.messages, days)])
        .where(F.col("user_id").isNotNull())
        .groupBy(*USER_DAY_KEY)
        .agg(*totals([*MEASURES, "present"]))
    )
    user_window = Window.partitionBy("user_id").orderBy("day_number")
    trailing_window = user_window.rangeBetween(1 - days, 0)
    windows = {
        **dict.fromkeys(MEASURES, trailing_window),
        "users_sent": user_window,
        "users_received": user_window,
    }
    return (
        daily.withColumn("day_number", F.unix_date("event_date"))
        .withColumns(
            {name: F.sum(name).over(window) for name, window in windows.items()}
        )
        .where(F.col("present") > 0)
        .select(
            "user_id",
            "event_date",
            *MEASURES,
            F.count("*").over(trailing_window).cast("int").alias("days_present"),
            F.datediff("event_date", F.lag("event_date").over(user_window)).alias(
                "days_since_previous"
            ),
        )
    )


def _partner_count_deltas(messages: DataFrame, days: int) -> DataFrame:
    """Emit the message count, a +1 partner delta and a later -1 delta for both users of each pair and contact day."""
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    day = F.col("event_date")
    delta = (sender.isNotNull() & receiver.isNotNull()).cast("bigint")
    rows = []
    for user, (message_count, partner_count) in (
        (sender, SENT_MEASURES),
        (receiver, RECEIVED_MEASURES),
    ):
        contact = {
            "present": F.lit(1),
            message_count: delta * F.col("count"),
            partner_count: delta,
        }
        rows.append({"user_id": user, "event_date": day, **contact})
        rows.append(
            {"user_id": user, "event_date": F.col("leaves"), partner_count: -delta}
        )
    next_contact = F.lead(day).over(Window.partitionBy(sender, receiver).orderBy(day))
    pair_days = messages.groupBy(sender, receiver, day).count()
    return pair_days.withColumn(
        "leaves", F.least(next_contact, F.date_add(day, days))
    ).select(explode_records(*rows))


def top_users(logs: Logs, limit: int = 10) -> DataFrame:
    """Return the top `limit` users per day and measure, breaking ties by ascending user id."""
    ranked = top_n_per_group(
        positive_amounts(logs),
        ["event_date", "measure"],
        [F.desc("amount"), "user_id"],
        limit,
    )
    return ranked.select("event_date", "measure", "place", "user_id", "amount")


def engagement_distribution(
    logs: Logs, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the Gini coefficient per day and measure, over users with a positive amount.

    Both are derived from a histogram of amounts. Positive amounts that sum to n have fewer than sqrt(2n)
    distinct values, so a day's histogram is small enough to sort in one task.
    """
    histogram = (
        positive_amounts(logs).groupBy("event_date", "measure", "amount").count()
    )
    window = Window.partitionBy("event_date", "measure")
    amount = F.col("amount")
    frequency = F.col("count")
    cum_users = F.col("up_to")
    total_users = F.col("all_users")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(frequency).over(window.orderBy(amount)),
            "all_users": F.sum(frequency).over(window),
        }
    )
    below_minus_above = (cum_users - frequency) - (total_users - cum_users)
    pairwise_diff_sum = F.sum(
        (amount * frequency).cast("decimal(19,0)") * below_minus_above
    ).cast("double")
    return cumulative.groupBy("event_date", "measure").agg(
        total(frequency).alias("users"),
        total(amount * frequency).alias("total"),
        *(
            F.min(F.when(cum_users * 100 >= total_users * p, amount)).alias(f"p{p}")
            for p in percentiles
        ),
        (
            pairwise_diff_sum
            / (F.sum(frequency).cast("double") * F.sum(amount * frequency))
        ).alias("gini"),
    )
