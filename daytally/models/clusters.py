"""Behavioural segmentation by k-means clustering of users' six lifetime measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.models.fitted import ClusterModel
from daytally.schemas import MEASURES


def train_clusters(users: DataFrame, model_path: str, num_clusters: int = 5) -> None:
    """Cluster the output of `user_measures` and save the centroids."""
    ClusterModel.fit(users, _log_scaled_features(), num_clusters).save(
        users.sparkSession, model_path
    )


def assign_clusters(users: DataFrame, model_path: str) -> DataFrame:
    """Assign each user the `cluster_id` of the nearest saved centroid; 0 is the least engaged cluster."""
    cluster_id = ClusterModel.load(users.sparkSession, model_path).nearest(
        _log_scaled_features()
    )
    return users.select("user_id", *MEASURES, cluster_id.alias("cluster_id"))


def _log_scaled_features() -> list[Column]:
    """Log-transform the measures so that a few outlier accounts do not dominate the clustering."""
    return [F.log1p(name) for name in MEASURES]
