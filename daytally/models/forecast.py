"""Forecasts of next week's daily likes, views and messages per gender and age band."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.labels import report_labels
from daytally.functions.measures import event_counts
from daytally.sources.logs import Logs

_SERIES_KEY = ("gender", "age", "measure")

# Prior weight of the global weekly seasonality, expressed as a number of daily events in a segment.
_SHARED_PATTERN_EVENTS = 5000

# Counts are clipped to within this factor, plus this many events, of the centred 7-day rolling median.
_PLAUSIBLE_BOUND_FACTOR = 1.5
_PLAUSIBLE_BOUND_MARGIN = 10


def forecast_segments(
    logs: Logs,
    first_day: date,
    last_day: date,
    horizon_days: int = 7,
    half_life_days: float = 7,
) -> DataFrame:
    """Fit on `first_day` to `last_day` and forecast the following days, alongside their `actual` counts so far.

    A forecast is a segment's level times its weekly seasonality. Small segments are noisy, so their seasonality
    is shrunk towards the global one. The level is an exponentially weighted mean, so it tracks growth.
    Spikes and outages are clipped first so that a single outlier does not distort the following weeks.
    """
    day = F.col("event_date")
    clipped_count = F.col("seen")
    seasonality = F.col("pattern")
    is_past = day <= last_day
    weekday = F.dayofweek(day)
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(day)

    def mean_by(*keys: Column | str) -> Column:
        return F.avg(clipped_count).over(Window.partitionBy(*keys))

    rolling_median = F.percentile(F.when(is_past, F.col("actual")), 0.5).over(
        series_window.rowsBetween(-3, 3)
    )
    lower_bound = rolling_median / _PLAUSIBLE_BOUND_FACTOR - _PLAUSIBLE_BOUND_MARGIN
    upper_bound = rolling_median * _PLAUSIBLE_BOUND_FACTOR + _PLAUSIBLE_BOUND_MARGIN
    global_seasonality = F.try_divide(mean_by("measure", weekday), mean_by("measure"))
    weight = F.when(is_past, 0.5 ** (F.datediff(F.lit(last_day), day) / half_life_days))
    level = F.try_divide(
        F.sum(weight * clipped_count).over(series_window),
        F.sum(weight * seasonality).over(series_window),
    )
    return (
        _build_daily_series(
            logs, first_day, last_day, last_day + timedelta(days=horizon_days)
        )
        .withColumn(
            "seen",
            F.when(is_past, F.least(F.greatest("actual", lower_bound), upper_bound)),
        )
        .withColumn(
            "pattern",
            mean_by(*_SERIES_KEY, weekday)
            + _SHARED_PATTERN_EVENTS * global_seasonality,
        )
        .withColumn("forecast", F.coalesce(level * seasonality, F.lit(0.0)))
        .where(~is_past)
        .drop("seen", "pattern")
    )


def _build_daily_series(
    logs: Logs, first_day: date, last_day: date, horizon_end: date
) -> DataFrame:
    """Return zero-filled daily `actual` counts through `horizon_end` for each series with events by `last_day`."""
    day, actual = F.col("event_date"), F.col("actual")
    return (
        logs.events()
        .where(day.between(first_day, horizon_end))
        .withColumns(report_labels())
        .groupBy(day, "gender", "age")
        .agg(*event_counts())
        .unpivot(["event_date", "gender", "age"], None, "measure", "actual")
        .groupBy(*_SERIES_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, actual))).alias("by_day"),
            F.bool_or((day <= last_day) & (actual > 0)).alias("has_history"),
        )
        .where("has_history")
        .withColumn(
            "event_date", F.explode(F.sequence(F.lit(first_day), F.lit(horizon_end)))
        )
        .select(
            day,
            *_SERIES_KEY,
            F.coalesce(F.try_element_at("by_day", day), F.lit(0)).alias("actual")
        )
    )
