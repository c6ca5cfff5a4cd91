"""Boundary tests for the analytics queries, using inputs small enough to verify manually."""

from datetime import timedelta

import pytest

from daytally.analytics import audience, messaging, posts, quality, users
from tests.compare import collect_sorted_rows
from tests.rows import DAY, action, at, create_logs, message


def test_new_session_starts_only_when_inactivity_gap_is_exceeded(spark):
    times = [at("23:20"), at("23:50"), at("00:20", 1), at("00:50:00.000001", 1)]
    logs = create_logs(
        spark,
        [action(time, 1) for time in times if time != times[1]],
        [message(times[1], 1, 2)],
    )
    assert collect_sorted_rows(users.sessionize_events(logs)) == [
        (1, times[0], times[2], 3, 0, 2, 1),
        (1, times[3], times[3], 1, 0, 1, 0),
    ]


def test_reverting_to_previous_attributes_creates_new_version(spark):
    os_values = ["iOS", "iOS", "Web", None, "iOS"]
    logs = create_logs(
        spark, [action(at("12:00", day), 1, os=os) for day, os in enumerate(os_values)]
    )
    assert collect_sorted_rows(
        users.build_attribute_history(logs).select(
            "version", "os", "valid_from", "valid_to"
        )
    ) == [
        (1, "iOS", at("12:00"), at("12:00", 2)),
        (2, "Web", at("12:00", 2), at("12:00", 4)),
        (3, "iOS", at("12:00", 4), None),
    ]


def test_trailing_features_count_distinct_receivers_over_entire_window(spark):
    messages = [
        message(at("12:00", day), 1, receiver)
        for day, receiver in ((0, 2), (0, 3), (6, 2), (7, 2))
    ]
    features = users.compute_trailing_features(
        create_logs(spark, messages=messages)
    ).where("user_id = 1")
    actual = collect_sorted_rows(
        features.select(
            "event_date", "messages_sent", "users_sent", "days_since_previous"
        )
    )
    assert [row[1:] for row in actual] == [(2, 2, None), (3, 2, 6), (2, 1, 1)]


def test_gini_is_the_scaled_sum_of_pairwise_differences(spark):
    feed = [
        action(at("12:00"), user)
        for user, views in enumerate([1, 1, 2, 6])
        for _ in range(views)
    ]
    assert collect_sorted_rows(
        users.engagement_distribution(create_logs(spark, feed))
    ) == [(DAY, "views", 4, 10, 1, 6, 6, 16 / 40)]


def test_rolling_active_users_exclude_activity_outside_window(spark):
    feed = [
        action(at("12:00"), 1),
        *(action(at("12:00", day), 2) for day in (6, 7, 27, 28)),
    ]
    actual = collect_sorted_rows(
        audience.rolling_active_users(create_logs(spark, feed))
    )
    assert [row[2:4] for row in actual] == [(1, 1), (2, 2), (1, 2), (1, 2), (1, 1)]


def test_likes_are_attributed_to_views_only_within_lookback(spark):
    like_times = [at("11:59:59"), at("12:00"), at("12:00", 1), at("12:00:01", 1)]
    logs = create_logs(
        spark,
        [action(at("12:00"), 1), *(action(time, 1, "like") for time in like_times)],
    )
    assert [
        row[-1] for row in collect_sorted_rows(posts.like_attribution(logs.feed))
    ] == [None, 0.0, 86400.0, None]


def test_simultaneous_message_is_not_a_reply(spark):
    messages = [
        message(at(time_of_day), 1, 2)
        for time_of_day in ("12:00:00", "12:00:09.5", "12:00:10")
    ]
    logs = create_logs(spark, messages=[*messages, message(at("12:00:10"), 2, 1)])
    assert collect_sorted_rows(messaging.reply_times(logs.messages)) == [
        (DAY, 1, 1, 0, None),
        (DAY, 2, 3, 2, 5.25),
    ]


def test_burst_window_excludes_receiver_at_lower_bound(spark):
    sent = [
        ("11:55", 2),
        ("12:01", 3),
        ("12:02", 3),
        ("12:05", 4),
        ("12:11", 5),
        ("12:13", 6),
    ]
    logs = create_logs(
        spark,
        messages=[
            message(at(time_of_day), 1, receiver) for time_of_day, receiver in sent
        ],
    )
    assert collect_sorted_rows(
        messaging.find_burst_senders(logs.messages, threshold=3)
    ) == [(1, at("12:11"), 3, at("12:11"))]


def test_view_counts_include_window_bounds_and_exclude_message_time(spark):
    view_times = ["11:44:59", "11:45", "12:00", "12:00:01", "12:15", "12:15:01"]
    logs = create_logs(
        spark,
        [action(at(time_of_day), 2) for time_of_day in view_times],
        [message(at("12:00"), 1, 2)],
    )
    assert collect_sorted_rows(messaging.feed_after_message(logs)) == [
        (DAY, 1, 1, 2, 0)
    ]


def test_flags_outage_with_no_rows(spark):
    baseline = [action(at("12:00", day), 1) for day in range(-7, 0)] * 6
    verdicts_df = quality.detect_intraday_anomalies(
        create_logs(spark, baseline + [action(at("03:00"), 1)] * 6)
    )
    assert verdicts_df.count() == 96
    anomalies_df = verdicts_df.where("verdict <> 'normal'").select(
        "slot_start", "verdict"
    )
    assert collect_sorted_rows(anomalies_df) == [
        (at("03:00"), "high"),
        (at("12:00"), "low"),
    ]
    with pytest.raises(ValueError, match="divide a day"):
        quality.detect_intraday_anomalies(create_logs(spark), slot=timedelta(minutes=7))


def test_audit_quarantines_each_invalid_row_once(spark, tmp_path):
    feed = [action(at("12:00"), 1), action(None, 2, "poke", age=121)]
    logs = create_logs(
        spark, feed, [message(at("12:00"), 3, None), message(at("12:00"), 4, 1)]
    )
    for _ in range(2):
        quality.audit_logs(logs, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).select("user_id", "service", "broken_rules")
    ) == [
        (2, "feed", ["null_time", "bad_age", "unknown_action"]),
        (3, "message", ["null_receiver"]),
    ]
