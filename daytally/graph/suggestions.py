"""Contact suggestions ("people you may know"), ranked by the number of shared contacts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.measures import total, totals
from daytally.graph.links import undirected_edges, symmetrize_edges
from daytally.operators.joins import HotKeys, salted_join, get_shuffle_partitions
from daytally.operators.ordered import (
    top_n_per_group,
    with_row_number,
    explode_positions,
)
from daytally.operators.reports import union_by_name
from daytally.storage import Workspace

_NUM_ID_RANGES = 256
_SMALL_SUBSET_GROUPS = 16


def suggest_contacts(
    messages: DataFrame, limit: int = 5, min_shared: int = 2, hub_size: int = 200
) -> DataFrame:
    """Return each user's top `limit` non-neighbours by number of shared contacts. Ties go to the smaller id.

    The result is exact; `hub_size` only affects how it is computed. Candidates are generated through
    contacts whose degree is at most `hub_size`, which bounds the work at `hub_size` times the number of
    edges. The edges of a higher-degree account (a hub) are never self-joined: shared hubs are counted
    per candidate, and `_find_hub_candidates` adds the few who could qualify through hubs alone.
    """
    with Workspace(messages.sparkSession, "suggestions") as workspace:
        neighbours = symmetrize_edges(
            workspace.save(undirected_edges(messages).drop("weight"))
        ).toDF("user_id", "other", "mutual")
        edges = neighbours.where("mutual").select(
            "user_id", F.col("other").alias("via")
        )
        hub_degrees = edges.groupBy("via").count().where(F.col("count") > hub_size)
        hubs, metrics = workspace.save_and_measure(hub_degrees, hubs=F.count("*"))
        hot_keys = HotKeys(edges, "via")
        hub_edges = workspace.save(
            hot_keys.join(edges, hubs, "via").select(
                "user_id", F.col("via").alias("hub")
            )
        )

        # Spark sizes tasks by their input, so repartition explicitly before a join that multiplies rows.
        non_hub_edges = hot_keys.join(edges, hubs, "via", "left_anti").repartition(
            get_shuffle_partitions(edges), "via"
        )
        two_hop_paths = non_hub_edges.join(
            non_hub_edges.withColumnRenamed("user_id", "other"), "via"
        )
        pair_dfs = [
            two_hop_paths.withColumn("shared", F.lit(1)),
            neighbours.withColumn("known", F.lit(1)),
        ]
        if metrics["hubs"] >= min_shared:
            pair_dfs.append(
                _find_hub_candidates(
                    hub_edges, neighbours, limit, min_shared, workspace
                )
            )
        unconnected_pairs = workspace.save(
            union_by_name(pair_dfs)
            .where(F.col("user_id") != F.col("other"))
            .groupBy("user_id", "other")
            .agg(*totals(["shared", "known"]))
            .where(F.col("known") == 0)
        )
        candidates = (
            union_by_name(
                [
                    unconnected_pairs,
                    _count_shared_hubs(
                        unconnected_pairs, "user_id", "other", hub_edges
                    ),
                ]
            )
            .groupBy("user_id", F.col("other").alias("suggested_id"))
            .agg(total("shared").alias("shared_contacts"))
            .where(F.col("shared_contacts") >= min_shared)
        )
        top_candidates = top_n_per_group(
            candidates, ["user_id"], [F.desc("shared_contacts"), "suggested_id"], limit
        )
        suggestions = top_candidates.select(
            "user_id", "place", "suggested_id", "shared_contacts"
        )
        return Workspace(messages.sparkSession, "suggested").save(suggestions)


def _count_shared_hubs(
    pairs: DataFrame, left_key: str, right_key: str, hub_edges: DataFrame
) -> DataFrame:
    """Count the hubs `shared` by each user pair in the materialised `pairs`, omitting pairs that share none."""
    with_left_hubs = salted_join(
        pairs.select(left_key, right_key), hub_edges.toDF(left_key, "hub"), left_key
    )
    shared_hubs = HotKeys(pairs, right_key).join(
        with_left_hubs,
        hub_edges.toDF(right_key, "hub"),
        [right_key, "hub"],
        "left_semi",
    )
    return shared_hubs.groupBy(left_key, right_key).agg(F.count("*").alias("shared"))


def _find_hub_candidates(
    hub_edges: DataFrame,
    neighbours: DataFrame,
    limit: int,
    min_shared: int,
    workspace: Workspace,
) -> DataFrame:
    """Return (`user_id`, `other`) pairs that include each user's top `limit` non-neighbours by shared hubs alone.

    Users with the same set of hubs form a group and share one candidate ranking. Each user takes the top `depth`
    rows of it: `limit`, plus one for themselves and one per existing neighbour. Any lower-ranked candidate is
    outranked by `limit` non-neighbours and can only qualify through a non-hub contact.
    """
    digest = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "hub")) for seed in range(2))
    )
    hub_sets = hub_edges.groupBy("user_id").agg(
        digest.alias("digest"), F.count("*").alias("hubs")
    )
    depths = neighbours.groupBy("user_id").agg(
        (F.count("*") + limit + 1).alias("depth")
    )
    eligible = workspace.save(
        hub_sets.where(F.col("hubs") >= min_shared).join(depths, "user_id")
    )
    agg_exprs = (
        F.min("user_id").alias("group"),
        F.count("*").alias("members"),
        F.max("depth").alias("depth"),
    )
    groups = workspace.save(eligible.groupBy("digest").agg(*agg_exprs))
    users = workspace.save(
        salted_join(eligible, groups.select("digest", "group"), "digest")
    )

    members = users.select(
        "group",
        F.col("user_id").alias("other"),
        _id_range_bucket(users, "user_id").alias("id_range"),
    )
    ranked_members = with_row_number(
        members, "position", keys=["group"], order=["other"], chunk=F.col("id_range")
    )
    related = workspace.save(
        _find_related_groups(groups, hub_edges, min_shared, workspace)
    )
    candidates = _join_top_ranked(related, ranked_members, "group").select(
        F.col("asking").alias("group"), "other", "shared", "id_range"
    )
    chunk_key = F.struct(-F.col("shared"), "id_range")
    ranked_candidates = with_row_number(
        candidates, "position", keys=["group"], order=["other"], chunk=chunk_key
    )
    return _join_top_ranked(users, ranked_candidates, "group").select(
        "user_id", "other"
    )


def _find_related_groups(
    groups: DataFrame, hub_edges: DataFrame, min_shared: int, workspace: Workspace
) -> DataFrame:
    """For each query group (`asking`), return the groups that can enter its ranking and the scan `depth` for each.

    A group is identified by its smallest user id, so each related group has at least one user who outranks
    all later groups. Only the first `depth` groups are therefore needed.
    """
    depths = groups.select("group", "depth")
    group_hubs = workspace.save(hub_edges.toDF("group", "hub").join(depths, "group"))
    pairs = workspace.save(find_candidate_groups(group_hubs, min_shared, workspace))
    related = _count_shared_hubs(pairs, "asking", "group", hub_edges).where(
        F.col("shared") >= min_shared
    )
    rank = F.row_number().over(
        Window.partitionBy("asking").orderBy(F.desc("shared"), "group")
    )
    ranked = related.join(depths.toDF("asking", "depth"), "asking").withColumn(
        "rank", rank
    )
    top_groups = HotKeys(pairs, "group").join(
        ranked.where("rank <= depth"), groups.select("group", "members"), "group"
    )
    return top_groups.select(
        "asking", "group", "shared", F.least("depth", "members").alias("depth")
    )


def find_candidate_groups(
    group_hubs: DataFrame, min_shared: int, workspace: Workspace
) -> DataFrame:
    """Return (`asking`, `group`) pairs that include each group's top `depth` matches by shared hubs, then by id.

    `group_hubs` has one row per `group` and `hub`, with the group's `depth`. A top match is among the first `depth`
    groups containing all the hubs that the pair shares, because every earlier such group outranks it. So for each
    subset of its hubs, a group scans only that many of the groups containing the subset. Subsets are extended one hub
    at a time while that reduces the number of group pairs. If it would not, or the subset's support (the number of
    groups containing it) is low, all of those groups are scanned instead.
    """
    support, levels = F.col("holders"), []
    extension_hubs = group_hubs.select("group", F.col("hub").alias("further"))
    level = group_hubs.withColumn("subset", F.col("hub").cast("string"))
    support_counts = level.groupBy("subset").agg(F.count("*").alias("holders"))
    while True:
        level = salted_join(level, support_counts, "subset").withColumn(
            "size", F.lit(len(levels) + 1)
        )
        level, metrics = workspace.save_and_measure(level, most=F.max(support))
        if (metrics["most"] or 0) <= _SMALL_SUBSET_GROUPS:
            levels.append(
                level.withColumns(
                    {"is_final": F.lit(True), "implies_more": F.lit(False)}
                )
            )
            break
        children = (
            level.where(support > _SMALL_SUBSET_GROUPS)
            .join(extension_hubs, "group")
            .where(F.col("further") > F.col("hub"))
            .select(
                "subset",
                F.concat_ws(",", "subset", "further"),
                "group",
                "depth",
                "further",
            )
            .toDF("parent", "subset", "group", "depth", "hub")
        )
        # An extended subset with a support of 1 yields no pairs, and one with its parent's support is implied by it.
        child_counts = (
            children.groupBy("parent", "subset")
            .count()
            .join(support_counts.toDF("parent", "holders"), "parent")
        )
        child_counts = workspace.save(child_counts.where(F.col("count") > 1))
        is_implied = F.col("count") == support
        parents = child_counts.groupBy("parent").agg(
            (
                F.sum(F.when(~is_implied, F.pow("count", 2)))
                >= F.pow(F.max(support), 2)
            ).alias("is_final"),
            F.bool_or(is_implied).alias("implies_more"),
        )
        levels.append(
            salted_join(
                level, parents.withColumnRenamed("parent", "subset"), "subset", "left"
            )
        )
        next_subsets = child_counts.where(~is_implied).join(
            parents.where("is_final"), "parent", "left_anti"
        )
        level = children
        support_counts = next_subsets.select("subset", F.col("count").alias("holders"))

    scan_depths = workspace.save(_subset_scan_depths(union_by_name(levels), min_shared))
    ranked_groups = with_row_number(
        scan_depths,
        "position",
        keys=["subset"],
        order=["group"],
        chunk=_id_range_bucket(group_hubs, "group"),
    )
    queries = scan_depths.withColumnRenamed("group", "asking")
    return (
        _join_top_ranked(queries, ranked_groups.drop("depth"), "subset")
        .select("asking", "group")
        .distinct()
    )


def _subset_scan_depths(subsets: DataFrame, min_shared: int) -> DataFrame:
    """Compute the scan `depth` per `group` and hub `subset`: how many of the groups containing the subset to read.

    Once a subset fills a group's ranking, the first groups of its smaller subsets can no longer qualify.
    """
    support = F.col("holders")
    depth = F.col("depth")
    group_window = Window.partitionBy("group")
    min_size = F.greatest(
        F.max(F.when(support >= depth, F.col("size"))).over(group_window),
        F.lit(min_shared),
    )
    can_qualify = (F.col("size") >= min_size) | F.bool_or("implies_more").over(
        group_window
    )
    scan_depth = F.when(
        F.col("is_final") | (support <= _SMALL_SUBSET_GROUPS), support
    ).when(can_qualify, F.least(depth, support))
    return subsets.select("subset", "group", scan_depth.alias("depth"))


def _join_top_ranked(queries: DataFrame, ranked: DataFrame, key: str) -> DataFrame:
    """Join each query row to the top `depth` ranked rows for its `key`. Salted, as many may match the same few rows."""
    join_key = F.concat_ws(":", key, "position")
    exploded = (
        explode_positions(queries, F.col("depth"))
        .withColumn("place", join_key)
        .drop(key, "position")
    )
    return salted_join(exploded, ranked.withColumn("place", join_key), "place")


def _id_range_bucket(df: DataFrame, column: str) -> Column:
    """Return the quantile bucket index of the id in `column`. Buckets have approximately equal row counts."""
    probabilities = [index / _NUM_ID_RANGES for index in range(1, _NUM_ID_RANGES)]
    boundaries = df.approxQuantile(column, probabilities, 0.25 / _NUM_ID_RANGES)
    return F.array_size(
        F.filter(
            F.lit(boundaries).cast("array<double>"),
            lambda boundary: boundary < F.col(column),
        )
    )
