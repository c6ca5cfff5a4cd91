"""Anomaly detection for accounts that behave like scripts or shared devices.

The logs are unlabelled, so the model fits a baseline of normal behaviour and scores each account's deviation
from it. The baseline uses quantiles, which are robust to a small number of outliers.
"""

from dataclasses import dataclass
from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import epoch_seconds, slot_number
from daytally.functions.measures import explode_records, is_between_two_users
from daytally.models.fitted import JsonModel
from daytally.operators.joins import salted_join
from daytally.schemas import ATTRIBUTES, USER_DAY_KEY
from daytally.sources.logs import Logs

# Maps each signal to the account type that an extreme value indicates.
SIGNALS = {
    "peak_events": "script",
    "peak_receivers": "script",
    "unanswered_receivers": "script",
    "clockwork_odds": "script",
    "extra_profiles_per_day": "shared",
    "hours_per_day": "shared",
    "events_per_day": "shared",
}

_BURST_WINDOW = timedelta(minutes=10)
_JITTER_SECONDS = 2
_UPPER_QUANTILE = 0.9

# On the log scale. Prevents small deviations from scoring as extreme when a signal has almost no variance.
_MIN_SPREAD = 0.35


@dataclass(frozen=True)
class BehaviourBaseline(JsonModel):
    """The centre and spread of each log-transformed signal."""

    centres: dict[str, float]
    spreads: dict[str, float]


def compute_account_signals(logs: Logs) -> DataFrame:
    """Compute each user's ten-minute event and receiver peaks, one-way contacts, timing regularity and daily usage."""
    slots = (
        logs.user_events()
        .groupBy(
            "user_id",
            "event_date",
            slot_number(F.col("time"), _BURST_WINDOW).alias("slot"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("receiver_id").alias("receivers"),
        )
    )
    active_days = F.count_distinct("event_date")
    activity = slots.groupBy("user_id").agg(
        F.max("events").alias("peak_events"),
        F.max("receivers").alias("peak_receivers"),
        (F.count("*") * (_BURST_WINDOW / timedelta(hours=1)) / active_days).alias(
            "hours_per_day"
        ),
        (F.sum("events") / active_days).alias("events_per_day"),
    )
    sender = F.col("user_id")
    receiver = F.col("receiver_id")
    participants = explode_records(
        {"user_id": sender, "other": receiver},
        {"user_id": receiver, "other": sender, "heard": F.lit(1)},
    )
    unanswered = (
        logs.messages.where(is_between_two_users())
        .select(participants)
        .groupBy("user_id", "other")
        .agg(F.count("heard").alias("heard"))
        .groupBy("user_id")
        .agg(F.count_if(F.col("heard") == 0).alias("unanswered_receivers"))
    )
    profiles = (
        logs.user_events()
        .dropna(subset=ATTRIBUTES)
        .select(*USER_DAY_KEY, *ATTRIBUTES)
        .distinct()
        .groupBy("user_id")
    )
    signals = activity
    for signal_df in (
        unanswered,
        _compute_timing_regularity(logs),
        profiles.agg((F.count("*") / active_days - 1).alias("extra_profiles_per_day")),
    ):
        signals = signals.join(signal_df, "user_id", "left")
    return signals.fillna(0, list(SIGNALS)).select("user_id", *SIGNALS)


def _compute_timing_regularity(logs: Logs) -> DataFrame:
    """Compute each user's odds that consecutive intervals between active minutes are equal, allowing for jitter."""
    active_minutes = logs.user_events().groupBy(
        *USER_DAY_KEY, slot_number(F.col("time"), timedelta(minutes=1))
    )
    window = Window.partitionBy(*USER_DAY_KEY).orderBy("second")
    interval_diff = F.abs(
        F.col("second")
        - 2 * F.lag("second").over(window)
        + F.lag("second", 2).over(window)
    )
    intervals = active_minutes.agg(
        epoch_seconds(F.min("time")).alias("second")
    ).withColumn("steady", interval_diff <= _JITTER_SECONDS)
    odds = F.count_if("steady") / (F.count_if(~F.col("steady")) + 2)
    return intervals.groupBy("user_id").agg(odds.alias("clockwork_odds"))


def train_automation(signals: DataFrame, model_path: str) -> None:
    """Fit and save a baseline of normal behaviour from the output of `compute_account_signals`."""
    quantiles = signals.agg(
        *(
            F.percentile_approx(F.log1p(name), [0.5, _UPPER_QUANTILE])
            for name in SIGNALS
        )
    ).first()
    centres, spreads = {}, {}
    for name, signal_quantiles in zip(SIGNALS, quantiles):
        centres[name], upper = signal_quantiles or (0.0, 0.0)
        spreads[name] = max(
            (upper - centres[name]) / NormalDist().inv_cdf(_UPPER_QUANTILE), _MIN_SPREAD
        )
    BehaviourBaseline(centres, spreads).save(signals.sparkSession, model_path)


def flag_accounts(
    signals: DataFrame, model_path: str, threshold: float = 4.5
) -> DataFrame:
    """Add each account's `strongest_signal`, that signal's robust z-score as `score`, and a `verdict`.

    The verdict is 'script' or 'shared' if the score is at least `threshold`, and 'ordinary' otherwise.
    """
    model = BehaviourBaseline.load(signals.sparkSession, model_path)
    signal_scores = [
        F.struct(
            ((F.log1p(name) - model.centres[name]) / model.spreads[name]).alias(
                "score"
            ),
            F.lit(name).alias("strongest_signal"),
            F.lit(account_type).alias("verdict"),
        )
        for name, account_type in SIGNALS.items()
    ]
    scored = signals.withColumn("strongest", F.greatest(*signal_scores)).select(
        *signals.columns, "strongest.*"
    )
    return scored.withColumn(
        "verdict",
        F.when(F.col("score") >= threshold, F.col("verdict")).otherwise("ordinary"),
    )


def exclude_flagged_accounts(logs: Logs, verdicts: DataFrame) -> Logs:
    """Remove flagged accounts' activity from the logs. Messages sent to them are kept as the senders' activity.

    Messages from flagged accounts get a null sender instead of being dropped, which excludes them from all metrics.
    Their recipients still count as having received a message that day, and so keep their own sent counts.
    """
    flagged = verdicts.where(F.col("verdict") != "ordinary").select(
        "user_id", F.lit(True).alias("flagged")
    )
    messages = salted_join(logs.messages, flagged, "user_id", "left")
    masked_messages = messages.withColumn(
        "user_id", F.when(F.col("flagged").isNull(), F.col("user_id"))
    ).drop("flagged")
    return Logs(
        salted_join(logs.feed, flagged, "user_id", "left_anti"), masked_messages
    )
