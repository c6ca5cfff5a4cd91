"""Data quality checks on the logs: invalid rows, late arrivals, attribute conflicts and traffic anomalies."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import (
    EPOCH,
    ONE_DAY,
    event_date,
    timestamp_literal,
    interval_seconds,
    slot_number,
    slot_start,
)
from daytally.functions.labels import GENDERS, first_match
from daytally.operators.activity import aggregate_by_user_day
from daytally.operators.publication import with_cutoff
from daytally.schemas import ATTRIBUTES, USER_DAY_KEY
from daytally.sinks import FolderTable
from daytally.sources.logs import Logs

KNOWN_ACTIONS = ("view", "like", "share", "comment", "hide")
VALID_AGE_RANGE = (0, 120)


def quality_rules() -> dict[str, Column]:
    """Return a predicate per rule over the unioned events: true on a violation, null if the rule does not apply."""

    def violates(constraint: Column) -> Column:
        return ~constraint.eqNullSafe(True)

    time = F.col("time")
    in_feed = F.col("service") == "feed"
    return {
        "null_time": time.isNull(),
        "future_time": (time > F.col("inserted_at")).eqNullSafe(True),
        "zero_time": (time <= timestamp_literal(EPOCH)).eqNullSafe(True),
        "null_user": F.col("user_id").isNull(),
        "bad_gender": violates(F.col("gender").isin(*GENDERS)),
        "bad_age": violates(F.col("age").between(*VALID_AGE_RANGE)),
        "missing_os": violates(F.col("os") != ""),
        "unknown_action": F.when(
            in_feed, violates(F.col("action").isin(*KNOWN_ACTIONS))
        ),
        "null_receiver": F.when(~in_feed, F.col("receiver_id").isNull()),
    }


def find_invalid_rows(
    logs: Logs, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per invalid event, with its `load_date` and the violated rule names in `broken_rules`."""
    violations = [
        F.when(is_violated, name)
        for name, is_violated in (rules or quality_rules()).items()
    ]
    events = _with_load_date(logs).withColumn(
        "broken_rules", F.array_compact(F.array(violations))
    )
    return events.where(F.coalesce(*violations).isNotNull())


def build_quality_profile(
    logs: Logs, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count `checked` and `failed` rows per service, load date and rule."""
    rules = rules or quality_rules()
    failure_counts = [
        F.sum(is_violated.cast("bigint")).alias(name)
        for name, is_violated in rules.items()
    ]
    return (
        _with_load_date(logs)
        .groupBy("service", "load_date")
        .agg(F.count("*").alias("checked"), *failure_counts)
        .unpivot(["service", "load_date", "checked"], list(rules), "rule", "failed")
        .where(F.col("failed").isNotNull())
        .select("service", "load_date", "rule", "checked", "failed")
    )


def audit_logs(logs: Logs, quarantine_path: str) -> DataFrame:
    """Quarantine invalid rows and return the data quality profile.

    An invalid row may have no usable event time, so the quarantine table is partitioned by load date.
    Re-auditing a day overwrites its partition.
    """
    invalid_df = (
        find_invalid_rows(logs)
        .withColumn("event_date", F.col("load_date"))
        .drop("load_date")
    )
    FolderTable(logs.spark, quarantine_path, invalid_df.schema).replace_days_of(
        invalid_df
    )
    return build_quality_profile(logs)


def _with_load_date(logs: Logs) -> DataFrame:
    return logs.events().withColumn("load_date", event_date(F.col("inserted_at")))


def count_late_arrivals(logs: Logs, runs: DataFrame) -> DataFrame:
    """Count events that arrived after midnight and events that no successful run processed, per service and day."""
    inserted_at = F.col("inserted_at")
    cutoff = F.col("cutoff")
    return (
        with_cutoff(logs.dated().events(), runs)
        .groupBy("service", "event_date", "cutoff")
        .agg(
            F.count("*").alias("events"),
            F.count_if(event_date(inserted_at) > F.col("event_date")).alias(
                "after_midnight"
            ),
            F.count_if(cutoff.isNull() | (inserted_at >= cutoff)).alias("missed"),
            interval_seconds(F.max(inserted_at - F.col("time"))).alias(
                "max_delay_seconds"
            ),
        )
    )


def attribute_conflicts(logs: Logs) -> DataFrame:
    """Find user-days with more than one set of attributes, whose activity is double-counted in the reports."""
    in_feed = F.col("service") == "feed"
    variants = aggregate_by_user_day(
        logs.user_events(),
        F.bool_or(in_feed).alias("in_feed"),
        F.bool_or(~in_feed).alias("in_messenger"),
    )

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return (is_partially_null | ~F.min(name).eqNullSafe(F.max(name))).alias(
            f"{name}_differs"
        )

    return (
        variants.groupBy(*USER_DAY_KEY)
        .agg(
            F.count("*").alias("variants"),
            F.count_if("in_feed").alias("feed_variants"),
            F.count_if("in_messenger").alias("message_variants"),
            *(has_conflict(name) for name in ATTRIBUTES),
        )
        .where(F.col("variants") > 1)
    )


def detect_intraday_anomalies(
    logs: Logs,
    slot: timedelta = timedelta(minutes=15),
    history_days: int = 7,
    tolerance: int = 5,
) -> DataFrame:
    """Compare each service's event count per time slot with the same slot on the previous `history_days` days.

    `baseline` is the historical median and `spread` the median absolute deviation (MAD), so one outlier in the
    history does not mask the next. A slot is flagged 'high' or 'low' if it deviates by more than `tolerance` MADs.
    Days without a full history are skipped. Empty slots are evaluated, since an outage produces no rows.
    """
    if ONE_DAY % slot or history_days % 2 == 0:
        raise ValueError(
            "slots must divide a day, and the history needs an odd number of days"
        )

    def median(values: Column) -> Column:
        return F.get(F.sort_array(values), history_days // 2)

    slot_window = Window.partitionBy("service", "slot_of_day").orderBy(
        F.unix_date("event_date")
    )
    history = F.col("history")
    baseline = F.col("baseline")
    deviation = F.col("events") - baseline
    threshold = tolerance * F.greatest("spread", F.lit(1))
    return (
        _count_events_per_slot(logs, slot)
        .withColumn(
            "history",
            F.collect_list("events").over(slot_window.rangeBetween(-history_days, -1)),
        )
        .where(F.array_size(history) == history_days)
        .withColumn("baseline", median(history))
        .withColumn(
            "spread",
            median(
                F.transform(history, lambda event_count: F.abs(event_count - baseline))
            ),
        )
        .select("service", "slot_start", "events", "baseline", "spread")
        .withColumn(
            "verdict",
            first_match(
                [(deviation > threshold, "high"), (deviation < -threshold, "low")],
                "normal",
            ),
        )
    )


def _count_events_per_slot(logs: Logs, slot: timedelta) -> DataFrame:
    """Count events per service and slot, zero-filling empty slots on days when the service has any events."""
    slots_per_day = ONE_DAY // slot
    slot_index = F.unix_date("event_date").cast("bigint") * slots_per_day + F.col(
        "slot_of_day"
    )
    event_count = F.coalesce(F.try_element_at("counts", slot_index), F.lit(0))
    return (
        logs.dated()
        .events()
        .groupBy(
            "service", "event_date", slot_number(F.col("time"), slot).alias("slot")
        )
        .count()
        .groupBy("service", "event_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "counts"
            )
        )
        .withColumn(
            "slot_of_day", F.explode(F.sequence(F.lit(0), F.lit(slots_per_day - 1)))
        )
        .withColumns(
            {"slot_start": slot_start(slot_index, slot), "events": event_count}
        )
    )
