"""Query entry points that run the models on a data directory.

A query with a `model` setting scores with the model at that path. If none exists yet, it trains one and saves it
there first. Without the setting, it trains a model and saves it to a scratch directory.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.models import (
    ages,
    automation,
    churn,
    clusters,
    propensity,
    recommendations,
    reviews,
)
from daytally.models.forecast import forecast_segments
from daytally.operators.activity import build_segment_activity, user_measures
from daytally.operators.reports import wide_report
from daytally.sources.dataset import read_feed, read_logs, read_pilot_logs, read_raw
from daytally.storage import Location, Workspace, new_scratch_path


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 29),
    model: str = "",
) -> DataFrame:
    """Return the two-week churn probability and actual outcome for users active in the two weeks before `cutoff`."""
    logs = read_logs(spark, data_dir)
    model = _ensure_trained(
        spark, model, lambda path: churn.train_churn(logs, cutoff, path)
    )
    scored_df = churn.with_churn_label(
        churn.score_churn(logs, cutoff, model), logs, cutoff
    )
    return scored_df.select("user_id", "churned", "churn_probability")


def engagement_clusters(
    spark: SparkSession, data_dir: str, model: str = ""
) -> DataFrame:
    """Return each user's lifetime measures and their assignment to one of five behavioural clusters."""
    users = Workspace(spark, "user-measures").save(
        user_measures(read_logs(spark, data_dir))
    )
    return clusters.assign_clusters(
        users,
        _ensure_trained(
            spark, model, lambda path: clusters.train_clusters(users, path)
        ),
    )


def like_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 5), model: str = ""
) -> DataFrame:
    """Return the like probability and actual outcome for each user-post pair first viewed on or after `cutoff`."""
    feed = read_feed(spark, data_dir)
    model = _ensure_trained(
        spark, model, lambda path: propensity.train_propensity(feed, cutoff, path)
    )
    holdout_pairs = (
        propensity.get_viewed_pairs(feed)
        .where(F.col("first_view") >= cutoff)
        .drop("first_view")
    )
    return propensity.score_propensity(
        Workspace(spark, "newest-views").save(holdout_pairs), model
    )


def post_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 5), model: str = ""
) -> DataFrame:
    """Recommend ten unseen posts to every user who liked a post before `cutoff`."""
    feed = read_feed(spark, data_dir)
    model = _ensure_trained(
        spark, model, lambda path: recommendations.train_recommender(feed, cutoff, path)
    )
    return recommendations.recommend(feed, cutoff, model)


def segment_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 2, 4),
) -> DataFrame:
    """Return forecast and actual counts per gender and age band for the week after `last_day`."""
    return forecast_segments(read_logs(spark, data_dir), first_day, last_day)


def age_band_imputation(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5, model: str = ""
) -> DataFrame:
    """Return each user's known and predicted age band. One id in `hold_out_every` is held out from training."""
    features_df = ages.age_evidence(
        read_logs(spark, data_dir), held_out=F.col("user_id") % hold_out_every == 0
    )
    return ages.predict_age_bands(
        features_df,
        _ensure_trained(
            spark, model, lambda path: ages.train_age_bands(features_df, path)
        ),
    )


def automated_account_detection(
    spark: SparkSession, data_dir: str, model: str = ""
) -> DataFrame:
    """Return each active account's signals and whether it is flagged as a script or a shared device."""
    signals = Workspace(spark, "signals").save(
        automation.compute_account_signals(read_logs(spark, data_dir))
    )
    model = _ensure_trained(
        spark, model, lambda path: automation.train_automation(signals, path)
    )
    return automation.flag_accounts(signals, model)


def account_review_queue(
    spark: SparkSession, data_dir: str, model: str = ""
) -> DataFrame:
    """Predict the moderator verdict for each active account, using a model trained on the pilot region."""
    verdicts = reviews.get_majority_verdicts(
        read_raw(spark, data_dir, "account_reviews")
    )

    def train(path: str) -> None:
        reviews.train_review_classifier(
            automation.compute_account_signals(read_pilot_logs(spark, data_dir)),
            verdicts,
            path,
        )

    signals = automation.compute_account_signals(read_logs(spark, data_dir))
    return reviews.predict_verdicts(signals, _ensure_trained(spark, model, train)).join(
        verdicts, "user_id", "left"
    )


def organic_wide_report(
    spark: SparkSession, data_dir: str, model: str = ""
) -> DataFrame:
    """Build the wide report, excluding activity from scripts and shared devices."""
    logs = automation.exclude_flagged_accounts(
        read_logs(spark, data_dir), automated_account_detection(spark, data_dir, model)
    )
    return wide_report(build_segment_activity(logs))


def _ensure_trained(
    spark: SparkSession, path: str, train: Callable[[str], None]
) -> str:
    path = path or new_scratch_path(spark, "model")
    if not Location(spark, path).exists():
        train(path)
    return path
