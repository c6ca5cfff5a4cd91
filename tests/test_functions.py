from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytally.functions import dates
from daytally.functions.labels import age_band, gender_label


def values(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def integers(*numbers):
    return [F.lit(number).cast("int") for number in numbers]


@pytest.mark.parametrize(
    ("band", "ages"),
    [
        ("0-17", (-1, 17)),
        ("18-24", (18, 24)),
        ("25-30", (25, 30)),
        ("31-45", (31, 45)),
        ("46-60", (46, 60)),
        ("60+", (61, None)),
    ],
)
def test_age_bands(spark, band, ages):
    assert values(spark, *map(age_band, integers(*ages))) == [band, band]


def test_gender_codes_other_than_1_map_to_female(spark):
    assert values(spark, *map(gender_label, integers(1, 0, 2, None))) == [
        "male",
        "female",
        "female",
        "female",
    ]


def test_labels_are_configurable(spark):
    bands = [
        age_band(age, [("minor", 18)], "adult", missing="?")
        for age in integers(17, 18, None)
    ]
    genders = [gender_label(code, {2: "other"}, "?") for code in integers(2, 1)]
    assert values(spark, *bands, *genders) == ["minor", "adult", "?", "other", "?"]


def test_report_day_is_day_before_run_date():
    assert dates.report_day(date(2024, 3, 1)) == date(2024, 2, 29)
    start_date = datetime.now(UTC).date()
    assert start_date <= dates.report_day() + dates.ONE_DAY <= datetime.now(UTC).date()


def test_day_bounds_span_23_hours_at_dst_start():
    bounds = dates.day_bounds(date(2024, 3, 10), "America/New_York")
    assert bounds == (datetime(2024, 3, 10, 5), datetime(2024, 3, 11, 4))


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Kolkata", "America/New_York", "Pacific/Kiritimati"]
)
def test_local_dates_change_exactly_at_day_bounds(spark, zone):
    for day in (date(1969, 7, 20), date(2024, 3, 10), date(2024, 11, 3)):
        boundary_times = [
            bound - timedelta(microseconds=offset)
            for bound in dates.day_bounds(day, zone)
            for offset in (1, 0)
        ]
        actual = values(
            spark,
            *(
                dates.event_date(dates.timestamp_literal(time), zone)
                for time in boundary_times
            ),
        )
        assert actual == [day - dates.ONE_DAY, day, day, day + dates.ONE_DAY]


def test_time_arithmetic_ignores_session_time_zone(spark):
    new_york_dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    micros = (new_york_dst_gap_time - dates.EPOCH) // timedelta(microseconds=1)
    tz_aware_time = datetime(
        2024, 3, 10, 4, 30, 0, 250_000, timezone(timedelta(hours=2))
    )
    assert values(
        spark,
        dates.epoch_micros(dates.timestamp_literal(new_york_dst_gap_time)),
        dates.as_utc(F.timestamp_micros(F.lit(micros))),
        dates.timestamp_literal(tz_aware_time),
    ) == [micros, new_york_dst_gap_time, new_york_dst_gap_time]


def test_slots_are_half_open_before_and_after_epoch(spark):
    duration = timedelta(minutes=15)
    microsecond = timedelta(microseconds=1)
    boundary_times = [
        dates.EPOCH + duration * slot + microsecond * offset
        for slot in (-1, 0, 1)
        for offset in (-1, 0, 1)
    ]
    times = [*boundary_times, datetime.min, datetime.max]
    slots = values(
        spark,
        *(dates.slot_number(dates.timestamp_literal(time), duration) for time in times),
    )
    assert slots == [(time - dates.EPOCH) // duration for time in times]


@settings(database=None)
@given(st.sets(st.dates()), st.integers(1, 5))
def test_date_ranges_respect_limit_and_cover_each_day_once(days, max_ranges):
    ranges = dates.to_date_ranges(days, max_ranges)
    assert len(ranges) <= max_ranges
    assert all(sum(start <= day <= end for start, end in ranges) == 1 for day in days)


def test_date_ranges_split_at_largest_gap():
    days = [date(1970, 1, 1), date(2024, 1, 1), date(2024, 1, 5), None]
    assert dates.to_date_ranges(days, 2) == [(days[0], days[0]), (days[1], days[2])]


def test_expand_days_stops_at_min_and_max_date():
    assert len(dates.expand_days([date.min, date.max], before=1, after=1)) == 4
