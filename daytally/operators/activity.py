"""Per-user daily activity: aggregates for each service and the joins that merge them.

The defaults preserve two behaviours of the published reports that downstream consumers rely on:

* a user who only sent or only received on a day has no message counts for it;
* counts are grouped by user *and* attributes, but the attributes are not in the join key, so a user with two sets of
  attributes on a day has the other side's counts duplicated (join fan-out).

`user_measures` has neither behaviour.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.labels import report_labels
from daytally.functions.measures import (
    COUNTED_ACTIONS,
    action_counts,
    explode_records,
    is_like,
    is_view,
    totals,
)
from daytally.schemas import (
    ATTRIBUTES,
    FEED_MEASURES,
    MEASURES,
    MESSAGE_MEASURES,
    USER_DAY_KEY,
    WIDE_KEY,
)
from daytally.sources.logs import Logs


def aggregate_by_user_day(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate events with a non-null date by date, user and raw attributes; other null keys are kept."""
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(*USER_DAY_KEY, *ATTRIBUTES)
        .agg(*aggregates)
    )


def feed_activity(
    feed: DataFrame, actions: Mapping[str, str] = COUNTED_ACTIONS
) -> DataFrame:
    """Count likes and views per date, user and raw attributes; `actions` maps each output column to its action."""
    return aggregate_by_user_day(feed, *action_counts(actions))


def messages_sent(messages: DataFrame) -> DataFrame:
    """Count messages and distinct recipients per date, sender and raw attributes."""
    return aggregate_by_user_day(
        messages,
        F.count("receiver_id").alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )


def messages_received(messages: DataFrame) -> DataFrame:
    """Count messages and distinct senders per date and receiver.

    The distinct count shuffles by receiver and sender first, which spreads a hot receiver across partitions.
    """
    return (
        messages.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "receiver_id")
        .agg(
            F.count("user_id").alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def join_sent_received(
    sent_counts: DataFrame, received_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each user's received counts to all of their sent rows for the same date.

    'inner' keeps users who both sent and received; 'left', 'right' and 'full' keep unmatched users, filled with zeros.
    """
    senders = sent_counts.where(F.col("user_id").isNotNull())
    receivers = received_counts.withColumnRenamed("receiver_id", "user_id").where(
        F.col("user_id").isNotNull()
    )
    return senders.join(receivers, list(USER_DAY_KEY), how).fillna(0, MESSAGE_MEASURES)


def message_activity(messages: DataFrame, how: str = "inner") -> DataFrame:
    """Compute the four message measures per date, user and raw attributes."""
    return join_sent_received(messages_sent(messages), messages_received(messages), how)


def join_services(feed_counts: DataFrame, message_counts: DataFrame) -> DataFrame:
    """Full outer join feed and message counts on date and user, with attributes as `feed_*` and `message_*`."""
    feed_side = feed_counts.withColumnsRenamed(
        {name: f"feed_{name}" for name in ATTRIBUTES}
    )
    message_side = message_counts.withColumnsRenamed(
        {name: f"message_{name}" for name in ATTRIBUTES}
    )
    return feed_side.join(message_side, list(USER_DAY_KEY), "full")


def merge_services(feed_counts: DataFrame, message_counts: DataFrame) -> DataFrame:
    """Join feed and message counts and coalesce each attribute, preferring the feed value.

    The measures of a service that the user did not use stay null.
    """
    attributes = [
        F.coalesce(f"feed_{name}", f"message_{name}").alias(name) for name in ATTRIBUTES
    ]
    return join_services(feed_counts, message_counts).select(
        *USER_DAY_KEY, *attributes, *MEASURES
    )


def merged_activity(logs: Logs, how: str = "inner") -> DataFrame:
    """Compute the six measures per date, user and coalesced raw attributes; see `join_sent_received` for `how`."""
    return merge_services(
        feed_activity(logs.feed), message_activity(logs.messages, how)
    )


def label_segments(
    merged_df: DataFrame, labels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Label gender and age and drop the user id, keeping every row. `labels` overrides any attribute's label."""
    return merged_df.withColumns({**report_labels(), **(labels or {})}).select(
        *WIDE_KEY, *MEASURES
    )


def user_activity(
    logs: Logs, how: str = "inner", labels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the labelled per-user rows, without user ids, that the reports aggregate."""
    return label_segments(merged_activity(logs, how), labels)


def merge_by_segment(
    feed_counts: DataFrame,
    message_counts: DataFrame,
    labels: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge and label feed and message counts, producing the same totals as `user_activity` in fewer rows.

    A shared account can have thousands of attribute combinations in each service, making the join fan-out
    quadratic. A user's groups with the same labels are therefore pre-aggregated, reusing the join's shuffle,
    and their counts are multiplied by the number of groups they would have matched.
    """
    labels = {
        **{name: F.col(name) for name in ATTRIBUTES},
        **report_labels(),
        **(labels or {}),
    }
    not_null_flags = {f"knows_{name}": F.col(name).isNotNull() for name in ATTRIBUTES}
    feed = _aggregate_counts(
        feed_counts, {**labels, **not_null_flags}, FEED_MEASURES, size="feed_groups"
    )
    messages = _aggregate_counts(
        message_counts, labels, MESSAGE_MEASURES, size="message_groups"
    )

    def resolve_label(name: str) -> Column:
        use_feed = F.col(f"knows_{name}") | F.col("message_groups").isNull()
        return (
            F.when(use_feed, F.col(f"feed_{name}"))
            .otherwise(F.col(f"message_{name}"))
            .alias(name)
        )

    def scale_by_fanout(name: str) -> Column:
        fanout_col = "message_groups" if name in FEED_MEASURES else "feed_groups"
        return (F.col(name) * F.coalesce(fanout_col, F.lit(1))).alias(name)

    return join_services(feed, messages).select(
        "event_date", *map(resolve_label, ATTRIBUTES), *map(scale_by_fanout, MEASURES)
    )


def _aggregate_counts(
    counts: DataFrame, keys: Mapping[str, Column], measures: Sequence[str], size: str
) -> DataFrame:
    grouped = counts.repartition(*USER_DAY_KEY).groupBy(
        *USER_DAY_KEY, *(key.alias(name) for name, key in keys.items())
    )
    return grouped.agg(
        F.count("*").alias(size), *(F.sum(name).alias(name) for name in measures)
    )


def build_segment_activity(
    logs: Logs, how: str = "inner", labels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return `user_activity` pre-aggregated as in `merge_by_segment`. Use this as the input to any report."""
    return merge_by_segment(
        feed_activity(logs.feed), message_activity(logs.messages, how), labels
    )


def user_measures(logs: Logs, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per non-null user and value of `by`, counting each action and received message once.

    Besides the six measures, it includes `feed_rows` and `message_rows`, the user's row count in each log. Each
    log is scanned once, with no joins: a sender-receiver pair is exploded into one record for each user.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    message_count = F.col("count")
    pair_counts = logs.messages.groupBy(*by, sender, receiver).count()
    message_records = pair_counts.select(
        *by,
        explode_records(
            {
                "user_id": sender,
                "message_rows": message_count,
                "messages_sent": F.when(receiver.isNotNull(), message_count),
                "users_sent": F.when(receiver.isNotNull(), 1),
            },
            {
                "user_id": receiver,
                "messages_received": F.when(sender.isNotNull(), message_count),
                "users_received": F.when(sender.isNotNull(), 1),
            },
        ),
    )
    feed_records = logs.feed.select(
        *by,
        "user_id",
        F.lit(1).alias("feed_rows"),
        is_like().cast("int").alias("likes"),
        is_view().cast("int").alias("views"),
    )
    return (
        feed_records.unionByName(message_records, allowMissingColumns=True)
        .where(F.col("user_id").isNotNull())
        .groupBy(*by, "user_id")
        .agg(*totals([*MEASURES, "feed_rows", "message_rows"]))
    )


def compute_daily_user_measures(logs: Logs) -> DataFrame:
    """Compute `user_measures` per date."""
    return user_measures(logs.dated(), by=["event_date"])


def positive_amounts(logs: Logs) -> DataFrame:
    """Unpivot to one row per date, user and `measure`, keeping rows with a positive `amount`."""
    amounts = compute_daily_user_measures(logs).unpivot(
        list(USER_DAY_KEY), list(MEASURES), "measure", "amount"
    )
    return amounts.where(F.col("amount") > 0)


def active_days(logs: Logs) -> DataFrame:
    """Return the distinct dates on which each user was active in either service. Receiving a message does not count."""
    return logs.user_events().select(*USER_DAY_KEY).distinct()
