"""Queries that run the graph algorithms on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daytally.graph import propagation, spread
from daytally.graph.components import connected_components
from daytally.graph.links import contacts
from daytally.graph.suggestions import suggest_contacts
from daytally.graph.triangles import count_triangles
from daytally.sources.dataset import read_messages


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by two-way messaging."""
    return connected_components(contacts(read_messages(spark, data_dir)))


def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence by PageRank on the message graph."""
    return propagation.compute_pagerank(read_messages(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into communities by label propagation on the contact graph."""
    return propagation.detect_communities(read_messages(spark, data_dir))


def message_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival time at each user reachable from the sender with the most distinct receivers."""
    return spread.compute_message_spread(read_messages(spark, data_dir))


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each user belongs to in the contact graph."""
    return count_triangles(contacts(read_messages(spark, data_dir)))


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new contacts for each messenger user."""
    return suggest_contacts(read_messages(spark, data_dir))
