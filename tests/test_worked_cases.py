"""Test queries on small inputs against hand-computed results rather than a reference implementation."""

from datetime import datetime, timedelta
from typing import NamedTuple

import pytest

from daytally.catalogue import discover_queries
from tests.awkward import write_tables
from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import DAY, RUN_DATE, action, at, message

NOON = at("12:00")
RUNS = [
    (1, RUN_DATE, 1, at("00:00", 1), "success"),
    (2, RUN_DATE, 2, at("12:00", 1), "success"),
    (3, RUN_DATE, 3, at("12:00", 2), "failed"),
]
LATE_VIEWS = [
    action(NOON, 1, inserted=inserted_at)
    for inserted_at in (NOON, at("06:00", 1), at("12:00", 1))
]
COMMON_RULES = [
    "null_time",
    "future_time",
    "zero_time",
    "null_user",
    "bad_gender",
    "bad_age",
    "missing_os",
]


class Case(NamedTuple):
    feed: list[tuple]
    messages: list[tuple]
    expected: list[tuple]


def day(offset):
    return DAY + timedelta(days=offset)


def views(user, *day_offsets, **attributes):
    return [action(at("12:00", offset), user, **attributes) for offset in day_offsets]


CASES = {
    "engagement_cube": Case(
        feed=[action(NOON, 1), action(NOON, 2, "like", os=None)],
        messages=[],
        expected=[
            (DAY, gender, os, age, likes, 1, 0, 0, 0, 0)
            for gender in ("male", None)
            for age in ("25-30", None)
            for os, likes in (("iOS", 0), (None, 1))
        ],
    ),
    "reports_as_published": Case(
        feed=LATE_VIEWS + views(1, 1),
        messages=[],
        expected=[(DAY, "male", "iOS", "25-30", 0, 2, 0, 0, 0, 0)],
    ),
    "late_arrival_audit": Case(
        feed=LATE_VIEWS,
        messages=[message(at("12:00", 1), 1, 2, inserted=at("11:00", 1))],
        expected=[
            ("feed", DAY, at("12:00", 1), 3, 2, 1, 86400.0),
            ("message", day(1), None, 1, 0, 1, -3600.0),
        ],
    ),
    "lossless_segment_report": Case(
        feed=[action(at("08:00"), 1)],
        messages=[message(at("09:00"), 1, 2, gender=2, os=None, age=60)],
        expected=[
            (DAY, "unknown", "unknown", "46-60", 0, 1, 1, 1, 0, 0),
            (DAY, "unknown", "unknown", "unknown", 0, 0, 0, 0, 1, 1),
        ],
    ),
    "weekly_segment_trend": Case(
        feed=views(1, 0, 7, 7, 13, 21) + views(1, 6, os=None),
        messages=[],
        expected=[
            (day(0), "male", "25-30", 0, 2, 0, 0, 0, 0, None, None),
            (day(7), "male", "25-30", 0, 3, 0, 0, 0, 0, 1, 0),
            (day(21), "male", "25-30", 0, 1, 0, 0, 0, 0, None, None),
        ],
    ),
    "segment_change_drivers": Case(
        feed=views(1, 0, 0, 0, 7)
        + views(2, 0)
        + views(3, 0, os="Web")
        + views(4, 7, os="Android"),
        messages=[],
        expected=[
            (day(7), "male", "iOS", "25-30", 1, 4, 1, 2, -2.0, 1),
            (day(7), "male", "Android", "25-30", 1, 0, 1, 0, 1.0, 2),
            (day(7), "male", "Web", "25-30", 0, 1, 0, 1, -1.0, 2),
        ],
    ),
    "segment_distinct_people": Case(
        feed=[*views(1, 0, 0), action(NOON, 1, "like", os="Web")],
        messages=[
            message(NOON, 1, 5),
            message(NOON, 2, 5, os=None),
            message(NOON, 3, None),
        ],
        expected=[
            (DAY, "gender", "male", 3, 1, 1, 2, 1),
            (DAY, "age", "25-30", 3, 1, 1, 2, 1),
            (DAY, "os", "iOS", 2, 1, 0, 1, 1),
            (DAY, "os", "Web", 1, 0, 1, 0, 0),
        ],
    ),
    "like_rate_by_segment": Case(
        feed=[
            *views(1, 0),
            *[action(NOON, 1, "like")] * 2,
            *views(2, 0, 0, 0),
            action(NOON, 3, "like", os="Web"),
        ],
        messages=[],
        expected=[
            (DAY, "gender", "male", 3, 4, 0.75, 1.0),
            (DAY, "age", "25-30", 3, 4, 0.75, 1.0),
            (DAY, "os", "iOS", 2, 4, 0.5, 1.0),
            (DAY, "os", "Web", 1, 0, None, None),
        ],
    ),
    "service_overlap": Case(
        feed=[action(NOON, 1, "share"), action(NOON, 2)],
        messages=[message(NOON, sender, 4) for sender in (2, 3, 3)],
        expected=[
            (DAY, "feed_only", 1, 0, 0, 0, 0, 0, 0),
            (DAY, "both", 1, 0, 1, 1, 1, 0, 0),
            (DAY, "messenger_only", 1, 0, 0, 2, 1, 0, 0),
            (DAY, "receive_only", 1, 0, 0, 0, 0, 3, 2),
        ],
    ),
    "cohort_retention": Case(
        feed=views(1, 0, 2) + views(2, 0),
        messages=[message(at("12:00", 2), 3, 2)],
        expected=[(DAY, 0, 2, 2, 1.0), (DAY, 2, 2, 1, 0.5), (day(2), 0, 1, 1, 1.0)],
    ),
    "weekly_audience_flow": Case(
        feed=views(1, 6, 7) + views(2, 0, 28),
        messages=[],
        expected=[
            (day(0), 2, 0, 0, 0),
            (day(7), 0, 1, 0, 1),
            (day(14), 0, 0, 0, 1),
            (day(28), 0, 0, 1, 0),
        ],
    ),
    "activity_streaks": Case(
        feed=views(1, 0, 1, 1, 3, 4, 6) + views(2, 5),
        messages=[],
        expected=[(1, 5, 3, 2, DAY, 1), (2, 1, 1, 1, day(5), 0)],
    ),
    "top_users_by_measure": Case(
        feed=[action(NOON, user) for user in (*range(12), 11, None, None, None)],
        messages=[message(NOON, None, 3)],
        expected=[
            (DAY, "views", 1, 11, 2),
            *((DAY, "views", user + 2, user, 1) for user in range(9)),
        ],
    ),
    "top_posts_daily": Case(
        feed=[
            action(NOON, user, "like", post=post)
            for user, post in ((1, 1), (1, 1), (1, 1), (1, 2), (2, 3))
        ]
        + [
            action(NOON, 2, post=2),
            action(NOON, None, post=2),
            action(NOON, 1, "share", post=4),
        ],
        messages=[],
        expected=[
            (DAY, 1, 2, 1, 1, 1, 2),
            (DAY, 2, 1, 1, 0, 3, 0),
            (DAY, 3, 3, 1, 0, 1, 0),
        ],
    ),
    "conversation_pairs": Case(
        feed=[],
        messages=[
            message(NOON, *pair) for pair in ((2, 1), (3, 1), (1, 3), (4, 4), (5, 1))
        ]
        + [message(at("09:00", 1), 1, 2)],
        expected=[
            (1, 2, 1, 1, True, 2, NOON, at("09:00", 1), 2),
            (1, 3, 1, 1, True, 1, NOON, NOON, None),
            (1, 5, 0, 1, False, 1, NOON, NOON, 5),
        ],
    ),
    "segment_message_matrix": Case(
        feed=[
            action(at(time_of_day), 2, age=age)
            for time_of_day, age in (("10:00", 17), ("10:00", 40), ("11:00", None))
        ],
        messages=[
            message(at(time_of_day), 1, 2)
            for time_of_day in ("09:00", "10:00", "12:00")
        ],
        expected=[(DAY, "25-30", "31-45", 2, 1), (DAY, "25-30", "unknown", 1, 1)],
    ),
    "attribute_conflicts": Case(
        feed=views(1, 0) + views(1, 0, age=None) + views(2, 0) + views(3, 0, 0),
        messages=[message(NOON, 1, 9), message(NOON, 2, 9, os="iOS ")],
        expected=[
            (DAY, 1, 2, 2, 1, False, False, True),
            (DAY, 2, 2, 1, 1, False, True, False),
        ],
    ),
    "report_reconciliation": Case(
        feed=[
            action(NOON, 1),
            action(NOON, 1, os="Web"),
            action(NOON, 3, "like", os=None),
        ],
        messages=[message(NOON, 1, 1), message(NOON, 2, 1)],
        expected=[
            (DAY, "likes", 1, 1, 1, 0),
            (DAY, "views", 2, 2, 2, 2),
            (DAY, "messages_sent", 2, 1, 2, 2),
            (DAY, "messages_received", 2, 2, 4, 4),
        ],
    ),
    "log_quality_profile": Case(
        feed=[
            action(None, None, "Like", gender=2, os="", age=121),
            action(NOON, 1, "hide", gender=0, os=" ", age=120, inserted=at("11:00")),
            action(datetime(1970, 1, 1), 1, age=0, inserted=NOON),
        ],
        messages=[message(NOON, 1, None)],
        expected=[
            *(("feed", DAY, rule, 3, 1) for rule in [*COMMON_RULES, "unknown_action"]),
            *(("message", DAY, rule, 1, 0) for rule in COMMON_RULES),
            ("message", DAY, "null_receiver", 1, 1),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    feed, messages, expected = CASES[name]
    data_dir = write_tables(
        tmp_path, feed_actions=feed, message_actions=messages, report_runs=RUNS
    )
    assert collect_sorted_rows(discover_queries()[name](spark, data_dir)) == sort_rows(
        expected
    )
