"""Small synthetic tables covering edge cases: nulls, duplicates, ties, boundaries and extreme values."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daytally.schemas import LONG_KEY, MEASURES, WIDE_KEY

_TIMESTAMP_TYPE = pa.timestamp("us")
_ATTRIBUTE_FIELDS = [("gender", pa.int32()), ("os", pa.string()), ("age", pa.int32())]
_BASE_EVENT_FIELDS = [("time", _TIMESTAMP_TYPE), ("user_id", pa.int64())]
_LINES_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
)
SCHEMAS = {
    "feed_actions": pa.schema(
        [
            *_BASE_EVENT_FIELDS,
            ("action", pa.string()),
            *_ATTRIBUTE_FIELDS,
            ("post_id", pa.int64()),
            ("inserted_at", _TIMESTAMP_TYPE),
        ]
    ),
    "message_actions": pa.schema(
        [
            *_BASE_EVENT_FIELDS,
            ("reciever_id", pa.int64()),
            *_ATTRIBUTE_FIELDS,
            ("inserted_at", _TIMESTAMP_TYPE),
        ]
    ),
    "feed_export": _LINES_SCHEMA,
    "message_export": _LINES_SCHEMA,
    "report_runs": pa.schema(
        {
            "run_id": pa.int64(),
            "run_date": pa.date32(),
            "attempt": pa.int32(),
            "started_at": _TIMESTAMP_TYPE,
            "state": pa.string(),
        }
    ),
    "account_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "user_id": pa.int64(),
            "reviewed_at": _TIMESTAMP_TYPE,
            "decision": pa.string(),
        }
    ),
}
SCHEMAS |= {f"pilot_{log}": SCHEMAS[log] for log in ("feed_actions", "message_actions")}
SCHEMAS |= {
    f"stored_{report}_report": pa.schema(
        {
            "event_date": pa.date32(),
            **dict.fromkeys(key[1:], pa.string()),
            **dict.fromkeys(MEASURES, pa.int64()),
            "extracted_at": _TIMESTAMP_TYPE,
        }
    )
    for report, key in (("wide", WIDE_KEY), ("long", LONG_KEY))
}

_USER_IDS = [None, -(2**63), -5, 0, 1, 1, 1, 1, 2, 2, 3, 4, 2**40, 2**63 - 1]
_OS_VALUES = [
    None,
    "iOS",
    "iOS",
    "Android",
    "Android ",
    "android",
    "",
    "unknown",
    "ｉOS",
    "\U0001f4f1",
]
_AGES = [None, None, -1, 0, 17, 18, 24, 25, 30, 31, 45, 46, 60, 61, 120, 121]
_DAYS = [
    *(datetime(2024, 1, day) for day in (1, *range(8, 18), 15, 15, 22, 31)),
    *(datetime(2024, 2, day) for day in (1, 4, 5, 11)),
    datetime(2024, 3, 10),
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(9999, 12, 1),
    datetime(1970, 1, 1),
]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all tables to `folder` as Parquet. Tables omitted from `rows` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_timestamp():
        if rng.random() < 0.03:
            return None
        minutes = rng.choice([-60, -30, -15, -10, 0, 0, 10, 15, 30, 60, 90, 150, 720])
        return rng.choice(_DAYS) + timedelta(
            minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1, 250_000])
        )

    def generate_attributes():
        if rng.random() < 0.4:
            return 1, "iOS", 30
        return rng.choice([None, 0, 1, 2]), rng.choice(_OS_VALUES), rng.choice(_AGES)

    def generate_feed_event():
        action = rng.choice(
            ["view", "view", "view", "like", "like", "share", "Like", "view ", "", None]
        )
        return (
            generate_timestamp(),
            rng.choice(_USER_IDS),
            action,
            *generate_attributes(),
            rng.choice([None, 7, 7, 7, *range(-2, 3)]),
        )

    def generate_message():
        return (
            generate_timestamp(),
            rng.choice(_USER_IDS),
            rng.choice([*_USER_IDS, 99]),
            *generate_attributes(),
        )

    def simulate_ingestion(events):
        delays = [timedelta(hours=hours) for hours in (0, 0, 0, -1, 2, 3, 26, 600)]
        with_duplicates = events + rng.choices(events, k=len(events) // 8)
        return [
            (*event, max(event[0] or _DAYS[5], _DAYS[0]) + rng.choice(delays))
            for event in with_duplicates
        ]

    feed = [generate_feed_event() for _ in range(2000)]
    messages = (
        [generate_message() for _ in range(1500)]
        + _generate_message_bursts(rng)
        + _generate_mutual_messages(rng)
    )
    exported_feed = [generate_feed_event() for _ in range(150)] + feed[:50]
    exported_messages = [generate_message() for _ in range(150)]
    return write_tables(
        folder,
        feed_actions=simulate_ingestion(feed),
        message_actions=simulate_ingestion(messages),
        feed_export=_assign_lines_to_files(
            rng,
            [_format_feed_line(event) for event in exported_feed + exported_feed[:20]],
        ),
        message_export=_assign_lines_to_files(
            rng, [_format_message_line(event) for event in exported_messages]
        ),
        report_runs=_generate_run_history(rng),
        **_generate_stored_reports(rng),
    )


def _generate_message_bursts(rng: random.Random) -> list[tuple]:
    """Generate bursts that span midnight, with about twenty receivers per sender in ten minutes."""
    start = datetime(2024, 1, 14, 23, 40)
    return [
        (
            start + timedelta(minutes=rng.randrange(45)),
            sender,
            200 + rng.randrange(40),
            0,
            "Web",
            40,
        )
        for sender in range(10, 16)
        for _ in range(110)
    ]


def _generate_mutual_messages(rng: random.Random) -> list[tuple]:
    """Generate two-way messages that form a chain of users and a sparse random graph."""
    pairs = [(user, user + 1) for user in range(300, 312)] + [
        rng.sample(range(200, 240), 2) for _ in range(110)
    ]
    return [
        (datetime(2024, 1, 15, rng.randrange(6)), sender, receiver, 0, "Web", 20)
        for user_a, user_b in pairs
        for sender, receiver in ((user_a, user_b), (user_b, user_a))
    ]


def _format_feed_line(event: tuple) -> str:
    return "\t".join(r"\N" if value is None else str(value) for value in event)


def _format_message_line(event: tuple) -> str:
    return json.dumps(dict(zip(SCHEMAS["message_actions"].names, event)), default=str)


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    # Synthetic malformed lines: empty, truncated or with an extra field.
    malformed_lines = [
        "",
        "",
        *(line[: rng.randrange(len(line))] for line in lines[:15]),
        lines[20] + "\tx",
    ]
    header = "\t".join(SCHEMAS["feed_actions"].names[:-1])
    file_names = ["a.txt", "b c.txt", "50%+x=y.txt", "_d:1.txt"]
    entries = [
        (rng.choice(file_names), line)
        for line in [header, header, *lines, *malformed_lines]
    ]
    edge_case_entries = [
        (name, bom + line)
        for name in ("", "a._COPYING_", "ü/" * 200)
        for line in lines[:9]
        for bom in ("\ufeff", "")
    ]
    return [(index, *entry) for index, entry in enumerate(entries + edge_case_entries)]


def _generate_stored_reports(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate up to three report loads per day, with some rows missing, duplicated or altered."""
    reports = {"stored_wide_report": [], "stored_long_report": []}
    for day in dict.fromkeys(_DAYS):
        for load in range(rng.randint(1, 3)):
            wide_rows = [
                ("male", "iOS", "0-17", 1 + load),
                ("female", "iOS ", "0-17", 2),
            ]
            long_rows = [
                ("os", "iOS", 1 + load),
                ("os", "iOS ", 2),
                ("gender", "male", 1 + load),
                ("gender", "female", 3),
            ]
            for table, rows in zip(
                reports.values(), (wide_rows, [*long_rows, ("age", "0-17", 4 + load)])
            ):
                for *key, base_value in rows:
                    for _ in range(rng.choices([1, 2, 0], [20, 3, 1])[0]):
                        measure_values = [
                            base_value + (rng.random() < 0.01) for _ in MEASURES
                        ]
                        table.append(
                            (
                                day.date(),
                                *key,
                                *measure_values,
                                datetime(2024, 3, 1 + load),
                            )
                        )
    return reports


def _generate_run_history(rng: random.Random) -> list[tuple]:
    days = [rng.choice(_DAYS[:-1]) + timedelta(days=1) for _ in range(30)]
    states = ["success", "success", "failed", "Success", None]
    return [
        (
            index,
            day.date(),
            1,
            day + timedelta(hours=rng.choice([0, 2, 30])),
            rng.choice(states),
        )
        for index, day in enumerate(days)
    ]
