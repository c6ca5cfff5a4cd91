"""Propensity model for the probability that a user likes a post they view."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import is_like, is_view
from daytally.models.fitted import LogisticClassifier
from daytally.operators.joins import HotKeys
from daytally.storage import Workspace

_ENTITY_KEYS = {"users": "user_id", "posts": "post_id"}

# Pseudo-count of views used to smooth each user's and post's like rate towards the global rate.
_PRIOR_VIEWS = 20


def get_viewed_pairs(feed: DataFrame) -> DataFrame:
    """Return one row per user and viewed post, with the `first_view` date and a `liked` flag."""
    return (
        feed.where(is_like() | is_view())
        .dropna(subset=["event_date", "user_id", "post_id"])
        .groupBy("user_id", "post_id")
        .agg(
            F.min(F.when(is_view(), F.col("event_date"))).alias("first_view"),
            F.bool_or(is_like()).alias("liked"),
        )
        .where(F.col("first_view").isNotNull())
    )


def train_propensity(feed: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train on the events before `cutoff` and save the model to a new directory.

    Each user and post gets a `lift`: the log-odds difference between its smoothed like rate and the global
    rate. A logistic regression is then fitted on the two lifts. Training features use leave-one-out encoding,
    excluding each pair from its own lifts to prevent target leakage.
    """
    workspace = Workspace(feed.sparkSession, "propensity")
    liked = F.col("liked").cast("int")
    history, metrics = workspace.save_and_measure(
        get_viewed_pairs(feed.where(F.col("event_date") < cutoff)),
        views=F.count("*"),
        likes=F.count_if("liked"),
    )
    global_rate = (metrics["likes"] + 1) / (metrics["views"] + 2)

    def compute_lift(likes: Column, views: Column) -> Column:
        return F.log(likes / global_rate + _PRIOR_VIEWS) - F.log(
            (views - likes) / (1 - global_rate) + _PRIOR_VIEWS
        )

    training_df = history
    likes = F.col("likes")
    views = F.col("views")
    for entity, key in _ENTITY_KEYS.items():
        entity_counts = history.groupBy(key).agg(
            F.sum(liked).alias("likes"), F.count("*").alias("views")
        )
        entity_counts.select(
            key, compute_lift(likes, views).alias(f"{entity}_lift")
        ).write.parquet(f"{model_dir}/{entity}")
        training_df = HotKeys(history, key).join(training_df, entity_counts, key)
        training_df = training_df.withColumn(
            f"{entity}_lift", compute_lift(likes - liked, views - 1)
        ).drop("likes", "views")
    classifier = LogisticClassifier.fit(
        training_df, _build_features(), liked, penalty=0.001
    )
    classifier.save(feed.sparkSession, f"{model_dir}/classifier.json")
    workspace.discard(history)


def score_propensity(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Add `like_probability` to materialised (`user_id`, `post_id`) pairs. Unseen users and posts get zero lift."""
    spark, features_df = pairs.sparkSession, pairs
    for entity, key in _ENTITY_KEYS.items():
        features_df = HotKeys(pairs, key).join(
            features_df, spark.read.parquet(f"{model_dir}/{entity}"), key, "left"
        )
    probability = LogisticClassifier.load(
        spark, f"{model_dir}/classifier.json"
    ).probability(_build_features())
    return features_df.select(*pairs.columns, probability.alias("like_probability"))


def _build_features() -> dict[str, Column]:
    return {
        f"{entity}_lift": F.coalesce(f"{entity}_lift", F.lit(0.0))
        for entity in _ENTITY_KEYS
    }
