"""Age band prediction from behaviour and contacts, for users without a valid age."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.analytics.quality import VALID_AGE_RANGE
from daytally.functions.labels import BAND_LABELS, age_band
from daytally.functions.measures import action_counts, total
from daytally.graph.links import symmetrize_edges, contacts
from daytally.models.fitted import LogisticClassifier
from daytally.operators.joins import HotKeys, salted_join
from daytally.sources.logs import Logs
from daytally.storage import Workspace

_DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 16),
    "evening": (17, 20),
    "late": (21, 23),
}

# Other users' ages are centred on this value before averaging, so 0 is a neutral default when there is no data.
_TYPICAL_AGE = 30


def age_evidence(logs: Logs, held_out: Column | None = None) -> DataFrame:
    """Return one row per user with their `known_band`, activity counts and age statistics of related users.

    Related users are their contacts and the audiences of the posts they interacted with, excluding the user.
    `held_out` is a predicate on `user_id` for users whose ages are reserved for evaluation and excluded from
    features and training.
    """
    with Workspace(logs.spark, "ages") as workspace:
        users = workspace.save(_aggregate_user_behaviour(logs, held_out))
        age_distance = (F.log((F.col("age") + 1) / _TYPICAL_AGE) * 1000).cast("int")
        ages = users.select("user_id", "age", age_distance.alias("distance"))
        edges = workspace.save(contacts(logs.messages))
        user_posts = workspace.save(
            logs.feed.select("user_id", "post_id").dropna().distinct()
        )
        enriched = users.join(_contact_age_stats(edges, ages), "user_id", "left")
        enriched = enriched.join(
            _audience_age_stats(user_posts, ages), "user_id", "left"
        )
        features = enriched.fillna(
            0, [name for name in enriched.columns if name not in users.columns]
        )
        return Workspace(logs.spark, "age-evidence").save(features)


def _aggregate_user_behaviour(logs: Logs, held_out: Column | None) -> DataFrame:
    hour, age = F.hour("time"), F.col("age")
    return (
        logs.events()
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.when(age.between(*VALID_AGE_RANGE), age)).alias("age"),
            F.count("time").alias("events"),
            *action_counts(),
            *(
                F.count_if(hour.between(*hours)).alias(day_part)
                for day_part, hours in _DAY_PARTS.items()
            ),
        )
        .withColumn("known_band", F.when(age.isNotNull(), age_band(age)))
        .withColumn("age", age if held_out is None else F.when(~held_out, age))
    )


def train_age_bands(features: DataFrame, model_path: str) -> None:
    """Train and save a classifier on the `age_evidence` rows with a valid age that is not held out."""
    label = F.array_position(F.lit(list(BAND_LABELS)), age_band(F.col("age"))) - 1
    classifier = LogisticClassifier.fit(
        features.where(F.col("age").isNotNull()),
        _feature_columns(),
        label,
        len(BAND_LABELS),
    )
    classifier.save(features.sparkSession, model_path)


def predict_age_bands(features: DataFrame, model_path: str) -> DataFrame:
    """Return each user's `known_band`, if any, and the `predicted_band` from the saved model."""
    prediction = LogisticClassifier.load(features.sparkSession, model_path).likeliest(
        _feature_columns()
    )
    return features.select(
        "user_id",
        "known_band",
        F.lit(list(BAND_LABELS))[prediction].alias("predicted_band"),
    )


def _contact_age_stats(edges: DataFrame, ages: DataFrame) -> DataFrame:
    log_weight = F.ceil(F.log2("weight"))
    band = age_band(F.col("age"))
    return (
        salted_join(
            symmetrize_edges(edges),
            ages.dropna().withColumnRenamed("user_id", "dst"),
            "dst",
        )
        .groupBy(F.col("src").alias("user_id"))
        .agg(
            total(log_weight).alias("contacts"),
            total(log_weight * F.col("distance")).alias("contact_distance"),
            *(
                total(log_weight, where=band == label).alias(f"contacts_{label}")
                for label in BAND_LABELS
            ),
        )
    )


def _audience_age_stats(user_posts: DataFrame, ages: DataFrame) -> DataFrame:
    viewers = salted_join(user_posts, ages, "user_id")
    audiences = viewers.groupBy("post_id").agg(
        total("distance").alias("sum"), F.count("distance").alias("size")
    )
    others_sum = F.col("sum") - F.coalesce("distance", F.lit(0))
    others_count = F.col("size") - F.col("distance").isNotNull().cast("int")
    return (
        HotKeys(user_posts, "post_id")
        .join(viewers, audiences, "post_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("posts"),
            total((others_sum / (others_count + 5)).cast("int")).alias(
                "audience_distance"
            ),
        )
    )


def _feature_columns() -> dict[str, Column]:
    def smoothed_ratio(numerator: str, denominator: str, smoothing: int) -> Column:
        return F.col(numerator) / (F.col(denominator) + smoothing)

    return {
        "contact_distance": smoothed_ratio("contact_distance", "contacts", 1) / 1000,
        "audience_distance": smoothed_ratio("audience_distance", "posts", 5) / 1000,
        "like_rate": (F.col("likes") + 2) / (F.col("likes") + F.col("views") + 12),
        **{
            f"contacts_{label}": smoothed_ratio(f"contacts_{label}", "contacts", 1)
            for label in BAND_LABELS
        },
        **{day_part: smoothed_ratio(day_part, "events", 20) for day_part in _DAY_PARTS},
    }
