"""Date and time helpers for UTC wall-clock timestamps, independent of the session and system time zones."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
ONE_DAY = timedelta(days=1)

# `None` represents rows with a null date.
Days = Collection[date | None]


def report_day(run_date: date | None = None, zone: str = "UTC") -> date:
    """Return the report date: the day before `run_date`, which defaults to today in `zone`."""
    return (run_date or datetime.now(ZoneInfo(zone)).date()) - ONE_DAY


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def day_bounds(day: date, zone: str = "UTC") -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of `day` in `zone` as naive UTC datetimes."""

    def start_of_day(local_date: date) -> datetime:
        return (
            datetime.combine(local_date, time.min, ZoneInfo(zone))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )

    return start_of_day(day), start_of_day(day + ONE_DAY)


def timestamp_literal(value: datetime) -> Column:
    """Build a UTC `timestamp_ntz` literal. `F.lit` would interpret a naive value in the system time zone."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Build a date literal for any date, even one from a faulty clock. `F.lit` fails before the year 1000."""
    return F.expr(f"DATE '{value.isoformat()}'")


def event_date(ts: Column, zone: str = "UTC") -> Column:
    """Return the calendar date in `zone` of a UTC timestamp."""
    if zone == "UTC":
        return ts.cast("date")
    # Avoid `convert_timezone`, which repeats the time zone lookup for every row.
    local_ts = F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds(ts)), zone)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_ts) / ONE_DAY.total_seconds()).cast("int")
    )


def previous_day(day: Column) -> Column:
    """Return the day before `day`, which maps a run date to its report date."""
    return F.date_sub(day, 1)


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def expand_days(days: Days, before: int = 0, after: int = 0) -> set[date]:
    """Return the non-null dates in `days`, plus the `before` preceding and `after` following days of each."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        if day
        for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def to_date_ranges(days: Days, max_ranges: int = 16) -> list[tuple[date, date]]:
    """Cover `days` with at most `max_ranges` ranges, split at the largest gaps, to keep filter predicates small."""
    dates = sorted({day for day in days if day is not None})
    gaps = [
        (before, after) for before, after in pairwise(dates) if after - before > ONE_DAY
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted(
        [*dates[:1], *(day for gap in largest_gaps for day in gap), *dates[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def is_on_days(day: Column, days: Days) -> Column:
    """Check whether `day` is in `days`, using a predicate that prunes both partitions and Parquet row groups."""
    range_filters = [
        day.between(date_literal(start), date_literal(end))
        for start, end in to_date_ranges(days)
    ]
    dates = sorted(value for value in days if value is not None)
    predicate = reduce(or_, range_filters, F.lit(False)) & day.isin(
        [date_literal(value) for value in dates]
    )
    return predicate | day.isNull() if None in days else predicate


def as_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return from_epoch_micros(F.unix_micros(instant))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC `timestamp_ntz`."""
    return timestamp_literal(EPOCH) + micros * F.lit(timedelta(microseconds=1))


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds as a double."""
    return interval.cast("decimal(18,6)").cast("double")


def epoch_seconds(ts: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even for timestamps before 1970."""
    return (ts - timestamp_literal(datetime.min)).cast("bigint") - int(
        (EPOCH - datetime.min).total_seconds()
    )


def epoch_micros(ts: Column) -> Column:
    """Return epoch microseconds. `timestampdiff` would be an hour off at the session zone's DST transitions."""
    return ((ts - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def slot_number(ts: Column, duration: timedelta) -> Column:
    """Return the index of the half-open, epoch-aligned time slot containing `ts`. `duration` must be whole seconds."""
    return F.floor(epoch_seconds(ts) / duration.total_seconds())


def slot_start(slot_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the time slot at `slot_index`."""
    return timestamp_literal(EPOCH) + slot_index * F.lit(duration)
