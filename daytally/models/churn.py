"""Churn prediction for recently active users."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import ONE_DAY
from daytally.models.fitted import LogisticClassifier
from daytally.schemas import USER_DAY_KEY
from daytally.sources.logs import Logs

# Users active in this period before a cutoff are scored. They have churned if inactive for the same period after it.
CHURN_PERIOD = timedelta(days=14)


def train_churn(logs: Logs, cutoff: date, model_path: str) -> None:
    """Train and save the model, using a cutoff one period earlier so that all labels are known by `cutoff`."""
    training_cutoff = cutoff - CHURN_PERIOD
    training_df = with_churn_label(
        _aggregate_recent_activity(logs, training_cutoff), logs, training_cutoff
    )
    LogisticClassifier.fit(
        training_df, _feature_columns(), F.col("churned"), penalty=0.03
    ).save(logs.spark, model_path)


def score_churn(logs: Logs, cutoff: date, model_path: str) -> DataFrame:
    """Return the `churn_probability` of each user active in the period before `cutoff`. Later rows are not read."""
    probability = LogisticClassifier.load(logs.spark, model_path).probability(
        _feature_columns()
    )
    return _aggregate_recent_activity(logs, cutoff).select(
        "user_id", probability.alias("churn_probability")
    )


def with_churn_label(users: DataFrame, logs: Logs, cutoff: date) -> DataFrame:
    """Add `churned`, which is true if the user has no events in the period starting at `cutoff`."""
    retained_users = (
        _events_in_period(logs, cutoff)
        .groupBy("user_id")
        .agg(F.lit(False).alias("churned"))
    )
    return users.join(retained_users, "user_id", "left").fillna({"churned": True})


def _events_in_period(logs: Logs, first_day: date) -> DataFrame:
    return logs.user_events().where(
        F.col("event_date").between(first_day, first_day + CHURN_PERIOD - ONE_DAY)
    )


def _aggregate_recent_activity(logs: Logs, cutoff: date) -> DataFrame:
    days_ago = F.datediff(F.lit(cutoff), "event_date")
    return (
        _events_in_period(logs, cutoff - CHURN_PERIOD)
        .groupBy(*USER_DAY_KEY)
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.count_if(days_ago <= 7).alias("active_days_last_week"),
            F.min(days_ago).alias("days_since_active"),
            F.sum("count").alias("events"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    inactive_days = F.col("days_since_active") - 1
    activity_rate = F.col("active_days") / (CHURN_PERIOD.days + 2 - inactive_days)
    return {
        "active_days": F.log("active_days"),
        "active_days_last_week": F.log1p("active_days_last_week"),
        "events": F.log("events"),
        "silent_days": F.log1p(inactive_days),
        "missed_days": F.log1p(inactive_days * activity_rate),
    }
