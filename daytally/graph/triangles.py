"""Per-user triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import totals
from daytally.graph.links import symmetrize_edges
from daytally.operators.joins import HotKeys
from daytally.operators.reports import union_by_name
from daytally.storage import Workspace


def count_triangles(pairs: DataFrame) -> DataFrame:
    """Compute each user's degree, exact triangle count and clustering coefficient from distinct, undirected `pairs`.

    Each edge is oriented towards its higher-degree endpoint. With m edges, this bounds every out-degree at
    sqrt(2m), and a service account with millions of contacts has almost no outgoing edges. Each triangle
    is found once, as a common out-neighbour of an edge's two endpoints.
    """
    edges = symmetrize_edges(
        Workspace(pairs.sparkSession, "triangles").save(pairs.select("src", "dst"))
    )
    degrees = edges.groupBy(F.col("src").alias("user_id")).agg(
        F.count("*").alias("contacts")
    )
    hubs = HotKeys(edges, "src")
    with_src_degree = hubs.join(edges, degrees.toDF("src", "src_degree"), "src")
    adjacency = (
        hubs.join(with_src_degree, degrees.toDF("dst", "dst_degree"), "dst")
        .where(F.struct("src_degree", "src") < F.struct("dst_degree", "dst"))
        .groupBy("src")
        .agg(F.collect_list("dst").alias("targets"))
    )
    triangle_nodes = (
        hubs.join(
            adjacency.withColumn("dst", F.explode("targets")),
            adjacency.toDF("dst", "their_targets"),
            "dst",
        )
        .select(
            "src",
            "dst",
            F.explode(F.array_intersect("targets", "their_targets")).alias("third"),
        )
        .select(
            F.explode(F.array("src", "dst", "third")).alias("user_id"),
            F.lit(1).alias("triangles"),
        )
    )
    max_triangles = F.col("contacts") / 2 * (F.col("contacts") - 1)
    counts = (
        union_by_name([degrees, triangle_nodes])
        .groupBy("user_id")
        .agg(*totals(["contacts", "triangles"]))
    )
    return counts.withColumn("clustering", F.try_divide("triangles", max_triangles))
