"""Recommendations of unseen posts that a user is likely to like.

Posts go stale within days, so a score is the product of two terms: the post's recency-weighted popularity
and the relative affinity of the user's taste cluster for it. Taste clusters group users by their latent
factors from implicit-feedback ALS. Ranking posts once per cluster avoids scoring every user against every post.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import is_like
from daytally.models.factors import RANK, fit_user_factors
from daytally.models.fitted import ClusterModel
from daytally.operators.joins import HotKeys, salted_join
from daytally.operators.ordered import top_n_per_group, with_row_number
from daytally.storage import Workspace, held

# Pseudo-count used to smooth a cluster's share of a post's likes towards its share of all likes.
_PRIOR_LIKES = 4

# Recency scores are summed as scaled integers so that row order cannot affect the ranking.
_RECENCY_SCORE_SCALE = 1_000_000
_TIE_BREAK_BUCKETS = 256


def train_recommender(
    feed: DataFrame, cutoff: date, model_dir: str, groups: int = 10, seed: int = 0
) -> None:
    """Train on the events before `cutoff`; save cluster assignments (`tastes`) and per-cluster post `rankings`."""
    with held(_get_interaction_history(feed, cutoff), "history") as history:
        recency_score = F.ceil(
            _RECENCY_SCORE_SCALE / F.datediff(F.lit(cutoff), "first_seen") ** 2
        )
        post_stats = (
            history.groupBy("post_id")
            .agg(
                F.count_if("liked").alias("likers"),
                F.sum(recency_score).alias("momentum"),
            )
            .where(F.col("likers") > 0)
        )
        with held(
            salted_join(history.where("liked"), post_stats, "post_id"), "likes"
        ) as likes:
            _train_taste_clusters(likes, groups, seed, f"{model_dir}/tastes")
            user_clusters = feed.sparkSession.read.parquet(f"{model_dir}/tastes")
            _rank_posts(
                salted_join(likes, user_clusters, "user_id"), groups
            ).write.parquet(f"{model_dir}/rankings")


def recommend(
    feed: DataFrame, cutoff: date, model_dir: str, limit: int = 10
) -> DataFrame:
    """Return each clustered user's top `limit` posts, excluding those they interacted with before `cutoff`.

    Seen posts form consecutive runs in a user's ranking (gaps and islands). The top unseen posts directly follow the
    first `limit` runs, so the number of candidates per user is bounded regardless of the size of their history.
    """
    spark = feed.sparkSession
    position = F.col("position")
    user_clusters, rankings = (
        spark.read.parquet(f"{model_dir}/{name}") for name in ("tastes", "rankings")
    )
    with Workspace(spark, "recommend") as workspace:
        history = workspace.save(
            _get_interaction_history(feed, cutoff).select("user_id", "post_id")
        )
        seen_positions = HotKeys(history, "post_id").join(
            salted_join(history, user_clusters, "user_id"),
            rankings,
            ["post_id", "taste"],
        )
        seen_positions = workspace.save(
            seen_positions.drop("post_id").unionByName(
                user_clusters.withColumn("position", F.lit(0))
            )
        )

        def get_top_unseen(candidates: DataFrame) -> DataFrame:
            unseen_positions = candidates.join(
                seen_positions, ["user_id", "position"], "left_anti"
            )
            return top_n_per_group(unseen_positions, ["user_id"], [position], limit)

        gap_starts = get_top_unseen(
            seen_positions.withColumn("position", position + 1)
        ).drop("place")
        candidates = gap_starts.withColumn(
            "position", F.explode(F.sequence(position, position + limit - 1))
        ).distinct()
        top_positions = Workspace(spark, "recommended").save(get_top_unseen(candidates))
    return (
        HotKeys(top_positions, "position")
        .join(top_positions, rankings, ["position", "taste"])
        .select("user_id", "place", "post_id")
    )


def _get_interaction_history(feed: DataFrame, cutoff: date) -> DataFrame:
    return (
        feed.where(F.col("event_date") < cutoff)
        .dropna(subset=["user_id", "post_id"])
        .groupBy("user_id", "post_id")
        .agg(
            F.min("event_date").alias("first_seen"),
            (F.count_if(is_like()) > 0).alias("liked"),
        )
    )


def _train_taste_clusters(
    likes: DataFrame, groups: int, seed: int, output_dir: str
) -> None:
    """Assign each user a `taste` cluster from 0 to `groups - 1` and save the assignments.

    Factor vectors are L2-normalised because direction captures preference, while magnitude reflects activity level.
    """
    factors = [F.col("factors")[dim] for dim in range(RANK)]
    norm = F.greatest(F.sqrt(sum(factor * factor for factor in factors)), F.lit(1.0))
    unit_vector = [F.round(factor / F.col("length"), 2) for factor in factors]
    with Workspace(likes.sparkSession, "factors") as workspace:
        user_factors = fit_user_factors(likes, workspace, seed=seed).withColumn(
            "length", norm
        )
        cluster_id = ClusterModel.fit(user_factors, unit_vector, groups, seed).nearest(
            unit_vector
        )
        user_factors.select("user_id", cluster_id.alias("taste")).write.parquet(
            output_dir
        )


def _rank_posts(likes: DataFrame, groups: int) -> DataFrame:
    like_counts = dict(likes.groupBy("taste").count().collect())
    like_shares = [
        like_counts.get(cluster_id, 1) / max(sum(like_counts.values()), 1)
        for cluster_id in range(groups)
    ]
    smoothed_likes = [
        F.count_if(F.col("taste") == cluster_id) + _PRIOR_LIKES * share
        for cluster_id, share in enumerate(like_shares)
    ]
    scored_df = (
        likes.groupBy("post_id", "likers", "momentum")
        .agg(F.array(smoothed_likes).alias("appeal"))
        .select(
            "post_id",
            "likers",
            "momentum",
            F.posexplode("appeal").alias("taste", "appeal"),
        )
        .withColumn(
            "cost",
            -F.log(
                F.col("momentum") * F.col("appeal") / (F.col("likers") + _PRIOR_LIKES)
            ),
        )
    )
    # Long-tail posts tie on cost. Break near ties by hash first to spread row numbering across tasks.
    sort_bucket = F.floor(F.col("cost") * 1000) * _TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("post_id"), _TIE_BREAK_BUCKETS
    )
    ranked_df = with_row_number(
        scored_df, "position", keys=["taste"], order=["post_id"], chunk=sort_bucket
    )
    return ranked_df.select("taste", "position", "post_id")
