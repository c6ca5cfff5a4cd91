"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.graph.links import symmetrize_edges
from daytally.operators.joins import (
    MAX_HOT_KEYS,
    HotKeys,
    salted_join,
    get_shuffle_partitions,
)
from daytally.storage import Workspace

# A single task easily handles this many edges, even if they make up a large fraction of a small graph.
_MIN_HUB_DEGREE = 1000


class _ContractionStep(NamedTuple):
    """One step's `user_id` to `leader` mapping, and the `hubs` with more than one partition's share of edges."""

    leaders: DataFrame
    hubs: HotKeys


def connected_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Label each user in `edges` with their component's smallest id and size.

    Each step merges every node into the neighbour with the lowest hash. This removes a constant fraction of
    the nodes, so even a long chain takes a logarithmic number of steps, each on a smaller graph. The first step
    compares raw ids, which immediately collapses cliques and stars centred on their smallest member.
    Every join is salted on the hubs or the giant components. The result is backed by a table in `workspace`.
    """
    workspace = workspace or Workspace(edges.sparkSession, "components")
    remaining, metrics = workspace.save_and_measure(
        edges.select("src", "dst"), links=F.count("*")
    )
    steps: list[_ContractionStep] = []
    while metrics["links"] or not steps:
        steps.append(
            _choose_leaders(remaining, metrics["links"], len(steps), workspace)
        )
        contracted, metrics = workspace.save_and_measure(
            _contract_edges(remaining, steps[-1]), links=F.count("*")
        )
        workspace.discard(remaining)
        remaining = contracted

    # Only neighbours merge into a leader, so any skewed leader key is already a hub of its step.
    roots = steps[-1].leaders.select("user_id", "leader")
    for leaders, hubs in reversed(steps[:-1]):
        with_roots = hubs.join(
            leaders.select("user_id", "leader"),
            roots.toDF("leader", "root"),
            "leader",
            "left",
        )
        roots = with_roots.select(
            "user_id", F.coalesce("root", "leader").alias("leader")
        )
    roots = workspace.save(roots)
    workspace.discard(remaining, *(step.leaders for step in steps))
    components = roots.groupBy("leader").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(roots, components, "leader").drop("leader")


def _choose_leaders(
    edges: DataFrame, num_edges: int, seed: int, workspace: Workspace
) -> _ContractionStep:
    """Choose each node's leader, collecting the hubs (fewer than two per partition) during the same write."""
    src_hash, dst_hash = (
        F.xxhash64(F.lit(seed), name) if seed else F.col(name)
        for name in ("src", "dst")
    )
    min_endpoint = F.when(src_hash < dst_hash, F.col("src")).otherwise(F.col("dst"))
    leader = F.min_by(min_endpoint, F.least(src_hash, dst_hash)).alias("leader")
    assignments = (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("user_id"))
        .agg(leader, F.count("*").alias("degree"))
    )
    num_partitions = min(get_shuffle_partitions(edges), MAX_HOT_KEYS)
    hub = F.when(
        F.col("degree") > max(num_edges // num_partitions, _MIN_HUB_DEGREE),
        F.struct("user_id", "degree"),
    )
    leaders, metrics = workspace.save_and_measure(assignments, hubs=F.collect_list(hub))
    return _ContractionStep(
        leaders, HotKeys.from_counts(metrics["hubs"], num_edges, num_partitions)
    )


def _contract_edges(edges: DataFrame, step: _ContractionStep) -> DataFrame:
    leaders = step.leaders.select("user_id", "leader")
    with_src_leader = step.hubs.join(edges, leaders.toDF("src", "one"), "src")
    return (
        step.hubs.join(with_src_leader, leaders.toDF("dst", "other"), "dst")
        .where(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("src"),
            F.greatest("one", "other").alias("dst"),
        )
        .distinct()
    )
