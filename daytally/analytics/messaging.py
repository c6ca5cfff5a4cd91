"""Messenger analytics: conversations, reply times, bursts and impact on feed activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import (
    epoch_micros,
    event_date,
    interval_seconds,
    slot_number,
)
from daytally.functions.labels import UNKNOWN, age_band
from daytally.functions.measures import (
    explode_records,
    is_between_two_users,
    is_view,
    total,
    totals,
)
from daytally.operators.ordered import (
    apply_with_hot_key_chunking,
    time_chunk,
    with_nearest_non_null,
    with_running_total,
)
from daytally.operators.reports import union_by_name
from daytally.sources.logs import Logs

_MESSAGE_KEY = ("user_id", "receiver_id", "time")


def conversation_pairs(messages: DataFrame) -> DataFrame:
    """Summarize each pair of users who exchanged messages: count per direction, duration and initiator."""
    is_low_to_high = F.col("user_id") < F.col("receiver_id")
    pairs = (
        _filter_valid_messages(messages)
        .groupBy(
            F.least("user_id", "receiver_id").alias("user_low"),
            F.greatest("user_id", "receiver_id").alias("user_high"),
        )
        .agg(
            F.count_if(is_low_to_high).alias("low_to_high"),
            F.count_if(~is_low_to_high).alias("high_to_low"),
            (F.bool_or(is_low_to_high) & F.bool_or(~is_low_to_high)).alias("mutual"),
            F.count_distinct("event_date").alias("active_days"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.min(F.when(is_low_to_high, F.col("time")))
            .eqNullSafe(F.min("time"))
            .alias("low_opened"),
            F.min(F.when(~is_low_to_high, F.col("time")))
            .eqNullSafe(F.min("time"))
            .alias("high_opened"),
        )
    )
    opened_by = F.when(~F.col("high_opened"), F.col("user_low")).when(
        ~F.col("low_opened"), F.col("user_high")
    )
    return pairs.withColumn("opened_by", opened_by).drop("low_opened", "high_opened")


def with_reply_times(messages: DataFrame, reply_timeout: timedelta) -> DataFrame:
    """Return one row per sender, receiver and time, with its message count (`copies`) and reply time (`answered_at`).

    The reply is the first strictly later message in the opposite direction, if it is sent within `reply_timeout`.
    """
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    time = F.col("time")
    both_directions = explode_records(
        {"user_id": sender, "receiver_id": receiver, "copies": F.lit(1)},
        {"user_id": receiver, "receiver_id": sender, "answer": time},
    )
    keys = ["user_id", "receiver_id"]

    def with_next_reply(events: DataFrame, chunk: Column | None) -> DataFrame:
        per_timestamp = events.groupBy(*keys, time).agg(
            total("copies").alias("copies"), F.max("answer").alias("answer")
        )
        reply_time = F.col("answer")
        is_sent = F.col("copies") > 0
        return with_nearest_non_null(
            per_timestamp,
            "next",
            reply_time,
            keys=keys,
            order="time",
            chunk=chunk,
            forward=True,
            keep=is_sent,
        )

    message_events = _filter_valid_messages(messages).select(time, both_directions)
    sent = apply_with_hot_key_chunking(
        message_events, with_next_reply, keys=keys, chunk=time_chunk()
    )
    answered_at = F.when(F.col("next") <= time + F.lit(reply_timeout), F.col("next"))
    return sent.select(*keys, time, "copies", answered_at.alias("answered_at"))


def reply_times(
    messages: DataFrame, reply_timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute received and answered message counts and the exact median reply latency per day and receiver.

    The median is derived from a cumulative count over distinct latencies, which avoids collecting all of a
    high-volume receiver's latencies in one task. Unanswered messages are included with zero weight.
    """
    keys = ["event_date", "receiver_id"]
    latency_seconds = F.coalesce(
        interval_seconds(F.col("answered_at") - F.col("time")), F.lit(0.0)
    )
    latency_counts = (
        with_reply_times(messages, reply_timeout)
        .groupBy(
            event_date(F.col("time")).alias("event_date"),
            "receiver_id",
            latency_seconds.alias("wait"),
        )
        .agg(
            total("copies").alias("received"),
            total("copies", where=F.col("answered_at").isNotNull()).alias("answered"),
        )
    )
    ranked = with_running_total(
        latency_counts,
        F.col("answered"),
        keys=keys,
        order=["wait"],
        chunk=F.floor(F.col("wait") / 10),
    )

    def latency_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(
                (F.col("answered") > 0) & (F.col("running_total") >= rank),
                F.col("wait"),
            )
        )

    midpoint = F.col("key_total") / 2
    median = (
        latency_at_rank(F.ceil(midpoint)) + latency_at_rank(F.floor(midpoint) + 1)
    ) / 2
    return ranked.groupBy(*keys).agg(
        *totals(["received", "answered"]), median.alias("median_wait_seconds")
    )


def find_burst_senders(
    messages: DataFrame,
    window_size: timedelta = timedelta(minutes=10),
    threshold: int = 20,
) -> DataFrame:
    """Find senders who messaged at least `threshold` distinct receivers within a sliding window of `window_size`.

    Time is bucketed into slots of `window_size`. Within a slot, a receiver is counted from the first message
    to them onward, and before that for as long as the last message to them in the previous slot is still in the
    window. This reduces the sliding distinct count to a running sum partitioned by sender and slot.
    """
    slot = F.col("slot")
    first_time = F.col("first")
    time = F.col("time")
    receiver_count = F.col("reach")
    receiver_intervals = (
        messages.dropna(subset=_MESSAGE_KEY)
        .withColumn("slot", slot_number(time, window_size))
        .select(
            "user_id",
            "receiver_id",
            explode_records(
                {"slot": slot, "first": time},
                {"slot": slot + 1, "expires": time + F.lit(window_size)},
            ),
        )
        .groupBy("user_id", "slot", "receiver_id")
        .agg(F.min("first").alias("first"), F.max("expires").alias("expires"))
    )
    is_carried_over = F.col("expires").isNotNull()
    deltas = explode_records(
        {"time": first_time, "step": F.lit(1)},
        {
            "time": F.when(is_carried_over, F.least(first_time, "expires")),
            "step": F.lit(-1),
        },
    )
    slot_window = Window.partitionBy("user_id", "slot")
    carryover_count = F.count_if(F.col("step") < 0).over(slot_window)
    return (
        receiver_intervals.select("user_id", "slot", deltas)
        .where(time.isNotNull())
        .withColumn(
            "reach", carryover_count + F.sum("step").over(slot_window.orderBy(time))
        )
        .where((F.col("step") > 0) & (receiver_count >= threshold))
        .groupBy("user_id")
        .agg(
            F.min(time).alias("first_alert"),
            F.max(receiver_count).alias("peak_receivers"),
            F.min_by(time, F.struct(-receiver_count, time)).alias("peak_time"),
        )
    )


def age_band_flows(logs: Logs) -> DataFrame:
    """Count daily messages and distinct sender-receiver pairs by sender and receiver age band.

    Messages record only the sender's age. The receiver's age comes from an as-of lookup of their latest
    non-null age in either service.
    """
    sent = logs.messages.select("receiver_id", "time", "user_id", "age").dropna(
        subset=_MESSAGE_KEY
    )
    observed_ages = (
        logs.user_events()
        .select("user_id", "time", "age")
        .dropna()
        .toDF("receiver_id", "time", "shown_age")
    )
    keys = ["receiver_id"]
    observed_age = F.col("shown_age")
    is_message = F.col("messages") > 0

    def with_last_known_age(events: DataFrame, chunk: Column | None) -> DataFrame:
        per_timestamp = events.groupBy(*sent.columns).agg(
            F.count("user_id").alias("messages"), F.max(observed_age).alias("shown_age")
        )
        return with_nearest_non_null(
            per_timestamp,
            "known_age",
            observed_age,
            keys=keys,
            order="time",
            chunk=chunk,
            inclusive=True,
            keep=is_message,
        )

    received = apply_with_hot_key_chunking(
        union_by_name([sent, observed_ages]),
        with_last_known_age,
        keys=keys,
        chunk=time_chunk(),
    )
    return received.groupBy(
        event_date(F.col("time")).alias("event_date"),
        age_band(F.col("age"), missing=UNKNOWN).alias("sender_age"),
        age_band(F.col("known_age"), missing=UNKNOWN).alias("receiver_age"),
    ).agg(
        total("messages").alias("messages"),
        F.count_distinct("user_id", "receiver_id").alias("pairs"),
    )


def feed_after_message(
    logs: Logs, window_size: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Count the receiver's feed views within `window_size` before and after each message, aggregated by day.

    `woke_feed` counts messages with no views before and at least one after. To avoid a range join of views to
    messages, each count is a difference of running totals partitioned by user and slot. Slots are twice
    `window_size` long, and each view is replicated to the two slots it can affect.
    """
    time = F.col("time")

    def to_slot(timestamp: Column) -> Column:
        return slot_number(timestamp, 2 * window_size)

    views = (
        logs.feed.where(is_view())
        .dropna(subset=["time", "user_id"])
        .select("user_id", time, F.lit(1).alias("views"))
        .withColumn(
            "slot",
            F.explode(
                F.array(
                    to_slot(time - F.lit(window_size)),
                    to_slot(time + F.lit(window_size)),
                )
            ),
        )
    )
    received = (
        _filter_valid_messages(logs.messages)
        .select(F.col("receiver_id").alias("user_id"), time, F.lit(1).alias("messages"))
        .withColumn("slot", to_slot(time))
    )
    per_timestamp = (
        union_by_name([views, received])
        .groupBy("user_id", "slot", time)
        .agg(*totals(["views", "messages"]))
    )

    slot_window = Window.partitionBy("user_id", "slot").orderBy("micros")
    window_micros = window_size // timedelta(microseconds=1)

    def cumulative_views(offset: int) -> Column:
        return F.coalesce(
            F.sum("views").over(
                slot_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    message_count = F.col("messages")
    views_before = F.col("before")
    views_after = F.col("after")
    return (
        per_timestamp.withColumn("micros", epoch_micros(time))
        .withColumns(
            {
                "before": cumulative_views(-1) - cumulative_views(-window_micros - 1),
                "after": cumulative_views(window_micros) - cumulative_views(0),
            }
        )
        .where(message_count > 0)
        .groupBy(event_date(time).alias("event_date"))
        .agg(
            total(message_count).alias("messages"),
            total(message_count * views_before).alias("views_before"),
            total(message_count * views_after).alias("views_after"),
            total(message_count, where=(views_before == 0) & (views_after > 0)).alias(
                "woke_feed"
            ),
        )
    )


def _filter_valid_messages(messages: DataFrame) -> DataFrame:
    return messages.where(is_between_two_users() & F.col("time").isNotNull())
