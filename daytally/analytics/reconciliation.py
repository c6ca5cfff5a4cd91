"""Reconciliation of report totals against the source logs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import explode_records, event_counts, total
from daytally.operators.reports import union_by_name
from daytally.schemas import ATTRIBUTES, USER_DAY_KEY
from daytally.sources.logs import Logs


class _Figure(NamedTuple):
    """A total over a user-day's attribute groups in one service, and the subtotal for groups with a null os."""

    whole: Column
    without_os: Column

    @classmethod
    def of(cls, name: str, multiplier: Column | int = 1) -> "_Figure":
        return cls(F.col(name) * multiplier, F.col(f"{name}_without_os") * multiplier)


def report_reconciliation(logs: Logs) -> DataFrame:
    """Reconcile the daily totals of the four additive measures at each step from the logs to the wide report.

    `matched_total` is the total after joining senders to their received messages, `merged_total` includes the
    fan-out from joining the two services, and `wide_total` is what remains after dropping rows with a null os.
    """
    match_flag = F.col("is_matched").cast("int")
    feed_groups = _Figure.of("feed_groups")
    message_groups = _Figure.of("message_groups", match_flag)
    received_per_group = _Figure.of(
        "message_groups", match_flag * F.col("messages_received")
    )
    measures = explode_records(
        _merged_total_columns("likes", _Figure.of("likes"), partners=message_groups),
        _merged_total_columns("views", _Figure.of("views"), partners=message_groups),
        _merged_total_columns(
            "messages_sent",
            _Figure.of("messages_sent", match_flag),
            partners=feed_groups,
        ),
        _merged_total_columns(
            "messages_received", received_per_group, partners=feed_groups
        ),
    )
    return _aggregate_user_day_metrics(logs.dated()).groupBy("event_date").agg(measures)


def _merged_total_columns(
    measure: str, matched: _Figure, partners: _Figure
) -> dict[str, Column]:
    """Build the reconciliation totals for one measure without running the join.

    Each group counts once per matching group in the other service (`partners`), or once if it has no match.
    """
    is_unmatched = partners.whole == 0
    merged = matched.whole * F.when(is_unmatched, 1).otherwise(partners.whole)
    dropped = matched.without_os * F.when(is_unmatched, 1).otherwise(
        partners.without_os
    )
    return {
        "measure": F.lit(measure),
        "logged_total": total(measure),
        "matched_total": total(matched.whole),
        "merged_total": total(merged),
        "wide_total": total(merged - dropped),
    }


def _aggregate_user_day_metrics(logs: Logs) -> DataFrame:
    in_feed = F.col("service") == "feed"
    is_os_null = F.col("os").isNull()
    attribute_groups = (
        logs.events()
        .groupBy(*USER_DAY_KEY, *ATTRIBUTES, "service")
        .agg(*event_counts())
        .withColumns(
            {
                "feed_groups": in_feed.cast("int"),
                "message_groups": (~in_feed).cast("int"),
            }
        )
    )
    received_counts = logs.messages.groupBy("event_date", "receiver_id").agg(
        F.count("user_id").alias("messages_received")
    )
    metric_cols = ("feed_groups", "message_groups", "likes", "views", "messages_sent")
    return (
        union_by_name(
            [
                attribute_groups,
                received_counts.withColumnRenamed("receiver_id", "user_id"),
            ]
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            *(total(name).alias(name) for name in (*metric_cols, "messages_received")),
            *(
                total(name, where=is_os_null).alias(f"{name}_without_os")
                for name in metric_cols
            ),
            (F.col("user_id").isNotNull() & (F.count("messages_received") > 0)).alias(
                "is_matched"
            ),
        )
    )
