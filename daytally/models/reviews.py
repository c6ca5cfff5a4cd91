"""Classifier trained on moderator reviews to identify scripts and shared devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.labels import first_match
from daytally.models.automation import SIGNALS
from daytally.models.fitted import LogisticClassifier

VERDICTS = ["ordinary", "script", "shared"]


def get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return accounts where a strict majority of valid decisions agree, with that verdict as `reviewed_as`."""
    decision = F.lower(F.trim("decision"))
    majority_cases = [
        (2 * F.count_if(decision == verdict) > F.count("*"), verdict)
        for verdict in VERDICTS
    ]
    valid_reviews_by_user = reviews.where(decision.isin(VERDICTS)).groupBy("user_id")
    return valid_reviews_by_user.agg(
        first_match(majority_cases, None).alias("reviewed_as")
    ).dropna()


def train_review_classifier(
    signals: DataFrame, verdicts: DataFrame, model_path: str
) -> None:
    """Train on the `compute_account_signals` rows labelled by `get_majority_verdicts`, and save the model."""
    label = F.array_position(F.lit(VERDICTS), F.col("reviewed_as")) - 1
    classifier = LogisticClassifier.fit(
        signals.join(verdicts, "user_id"),
        _build_features(),
        label,
        len(VERDICTS),
        penalty=0.003,
    )
    classifier.save(signals.sparkSession, model_path)


def predict_verdicts(signals: DataFrame, model_path: str) -> DataFrame:
    """Return each account's `likeliest_verdict` and the `misuse_probability` used to order the review queue."""
    classifier = LogisticClassifier.load(signals.sparkSession, model_path)
    features = _build_features()
    return signals.select(
        "user_id",
        F.lit(VERDICTS)[classifier.likeliest(features)].alias("likeliest_verdict"),
        classifier.probability(features).alias("misuse_probability"),
    )


def _build_features() -> dict[str, Column]:
    return {name: F.log1p(name) for name in SIGNALS}
