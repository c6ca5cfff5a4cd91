"""Iterative algorithms that propagate values along edges. Each iteration is checkpointed to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import explode_records, total
from daytally.graph.links import Network, symmetrize_edges, contacts, directed_edges
from daytally.operators.joins import salted_join
from daytally.operators.reports import union_by_name
from daytally.storage import Workspace


def compute_pagerank(
    messages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the sender-to-receiver graph, weighted by message count. Scores sum to 1.

    The scores of dangling nodes (users who sent nothing) are redistributed evenly across all users.
    """
    workspace = Workspace(messages.sparkSession, "influence")
    edges = workspace.save(
        directed_edges(messages).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    endpoints = edges.select(
        explode_records(
            {"user_id": F.col("src"), "sent": F.col("weight")},
            {"user_id": F.col("dst")},
        )
    )
    is_dangling = F.col("sent") == 0
    metric_exprs = {
        "users": F.count("*"),
        "unspent": F.sum(F.when(is_dangling, F.col("score")).otherwise(0.0)),
    }

    # Scores are kept at a mean of 1 and divided by the number of users at the end.
    initial_scores = endpoints.groupBy("user_id").agg(
        total("sent").alias("sent"), F.lit(1.0).alias("score")
    )
    scores, metrics = workspace.save_and_measure(initial_scores, **metric_exprs)
    with Network(edges) as network:
        for _ in range(iterations if metrics["users"] else 0):
            contributions = scores.where(~is_dangling).select(
                "user_id", (F.col("score") / F.col("sent")).alias("share")
            )
            incoming_score = F.coalesce(
                F.sum(F.col("share") * F.col("weight")), F.lit(0.0)
            )
            base_score = 1 - damping + damping * metrics["unspent"] / metrics["users"]
            updated_scores = (
                union_by_name([scores.drop("score"), network.send(contributions)])
                .groupBy("user_id")
                .agg(
                    total("sent").alias("sent"),
                    (base_score + damping * incoming_score).alias("score"),
                )
            )
            previous_scores = scores
            scores, metrics = workspace.save_and_measure(updated_scores, **metric_exprs)
            workspace.discard(previous_scores)
    workspace.discard(edges)
    return scores.select(
        "user_id", F.try_divide("score", F.lit(metrics["users"])).alias("score")
    )


def detect_communities(messages: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect contact communities by label propagation, weighted by message count. Ties go to the smallest label.

    Each user gets a self-loop with their maximum edge weight, which prevents labels from oscillating
    between two strongly connected contacts.
    """
    workspace = Workspace(messages.sparkSession, "communities")
    contact_edges = symmetrize_edges(contacts(messages))
    self_loops = contact_edges.groupBy("src").agg(
        F.col("src").alias("dst"), F.max("weight").alias("weight")
    )
    edges = workspace.save(
        union_by_name([contact_edges, self_loops]).withColumn(
            "is_own", F.col("src") == F.col("dst")
        )
    )
    labels = workspace.save(
        edges.where("is_own").select(
            F.col("src").alias("user_id"), F.col("dst").alias("label")
        )
    )
    with Network(edges) as network:
        for _ in range(iterations):
            updated_labels = (
                network.send(labels.select("user_id", "label"))
                .groupBy("user_id", "label")
                .agg(
                    F.sum("weight").alias("votes"), F.bool_or("is_own").alias("is_own")
                )
                .groupBy("user_id")
                .agg(
                    F.min(F.struct(-F.col("votes"), "label", "is_own")).alias("winner")
                )
                .select("user_id", "winner.label", "winner.is_own")
            )
            previous_labels = labels
            labels, metrics = workspace.save_and_measure(
                updated_labels, changed=F.count_if(~F.col("is_own"))
            )
            workspace.discard(previous_labels)
            if not metrics["changed"]:
                break
    workspace.discard(edges)
    members = labels.select("user_id", F.col("label").alias("community_id"))
    sizes = members.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return salted_join(members, sizes, "community_id").select("user_id", *sizes.columns)
