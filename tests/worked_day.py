"""Sample feed and message logs for one day, with hand-computed expected reports."""

from tests.compare import sort_rows
from tests.rows import DAY, action, at, message

FEED = [
    action(at("00:00:00"), 1, "view", 1, "iOS", 17),
    action(at("09:00:00"), 1, "view", 1, "iOS", 17),
    action(at("23:59:59"), 1, "like", 1, "iOS", 17),
    action(at("23:59:59", -1), 1, "like", 1, "iOS", 17),
    action(at("00:00:00", 1), 1, "view", 1, "iOS", 17),
    action(at("10:00:00"), 3, "view", 0, "Android", 25),
    action(at("11:00:00"), 5, "view", 1, "iOS", 60),
    action(at("11:05:00"), 5, "like", 1, "Android", 60),
    action(at("12:00:00"), 6, "share", 2, "iOS", 61),
    action(at("13:00:00"), 7, "view", None, None, None),
]

# User 3 only sends, user 4 only receives, and user 5 messages themselves.
MESSAGES = [
    message(at("08:00"), 1, 2, 1, "iOS", 17),
    message(at("08:01"), 1, 2, 1, "iOS", 17),
    message(at("08:02"), 1, 4, 1, "iOS", 17),
    message(at("08:03"), 2, 1, 0, "Android", 18),
    message(at("08:04"), 2, 5, 0, "Android", 18),
    message(at("08:05"), 3, 1, 0, "Android", 25),
    message(at("08:06"), 5, 5, 1, "iOS", 60),
    message(at("08:00", -1), 4, 3, 1, "iOS", 40),
]


def _make_expected_rows(*rows: tuple) -> list[tuple]:
    return sort_rows((DAY, *row) for row in rows)


EXPECTED_MESSAGE_ACTIVITY = _make_expected_rows(
    (1, 1, "iOS", 17, 3, 2, 2, 2),
    (2, 0, "Android", 18, 2, 2, 2, 1),
    (5, 1, "iOS", 60, 1, 1, 2, 2),
)

EXPECTED_USER_ACTIVITY = _make_expected_rows(
    ("male", "iOS", "0-17", 1, 2, 3, 2, 2, 2),
    ("female", "Android", "18-24", None, None, 2, 2, 2, 1),
    ("female", "Android", "25-30", 0, 1, None, None, None, None),
    ("male", "Android", "46-60", 1, 0, 1, 1, 2, 2),
    ("male", "iOS", "46-60", 0, 1, 1, 1, 2, 2),
    ("female", "iOS", "60+", 0, 0, None, None, None, None),
    ("female", None, "60+", 0, 1, None, None, None, None),
)

EXPECTED_WIDE_REPORT = _make_expected_rows(
    ("female", "Android", "18-24", 0, 0, 2, 2, 2, 1),
    ("female", "Android", "25-30", 0, 1, 0, 0, 0, 0),
    ("female", "iOS", "60+", 0, 0, 0, 0, 0, 0),
    ("male", "Android", "46-60", 1, 0, 1, 1, 2, 2),
    ("male", "iOS", "0-17", 1, 2, 3, 2, 2, 2),
    ("male", "iOS", "46-60", 0, 1, 1, 1, 2, 2),
)

EXPECTED_LONG_REPORT = _make_expected_rows(
    ("gender", "female", 0, 2, 2, 2, 2, 1),
    ("gender", "male", 2, 3, 5, 4, 6, 6),
    ("os", "Android", 1, 1, 3, 3, 4, 3),
    ("os", "iOS", 1, 3, 4, 3, 4, 4),
    ("age", "0-17", 1, 2, 3, 2, 2, 2),
    ("age", "18-24", 0, 0, 2, 2, 2, 1),
    ("age", "25-30", 0, 1, 0, 0, 0, 0),
    ("age", "46-60", 1, 1, 2, 2, 4, 4),
    ("age", "60+", 0, 1, 0, 0, 0, 0),
)
