"""Near-duplicate detection using MinHash LSH with tensored banding. Every edge is verified on the full shingle sets.

1. Documents with identical shingle sets are collapsed to one representative.
2. LSH table keys are built from pairs of half keys. Half keys unique to one document cannot collide and are skipped.
3. Overlapping buckets are merged into cells, so each text is shuffled roughly once rather than once per table.
4. Each task compares the candidates in its cells and emits only enough edges to connect them, without listing pairs.
5. Cells too large for one task are split into chunks. Replicating the most central document to every chunk connects
   most of the cell in one pass; documents that remain disconnected are then compared across chunks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.graph.components import connected_components
from daytally.llm.corpus import (
    DocIdFilter,
    drop_null_ids,
    map_texts,
    select_clean_texts,
)
from daytally.llm.minhash import SIGNATURE_SCHEMA, TensoredMinHash
from daytally.operators.joins import salted_join, get_shuffle_partitions
from daytally.storage import Workspace

# Fixed per-document cost, in shingles, so that very short documents still count towards the task size limit.
_OVERHEAD_SHINGLES = 100


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    task_shingles: int = 1_000_000,
) -> DataFrame:
    """Cluster documents by linking those whose word shingle sets have a Jaccard similarity of at least `similarity`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` (whether the two ids are
    equal) for each row. Words are split on ASCII whitespace, with A-Z lowercased. There are no false positives. The
    false negative rate is at most `miss_rate` at the threshold, and far lower for more similar pairs. `task_shingles`
    limits the chunk size and does not affect the result.

    A text shorter than `shingle_words` forms a single shingle. Null, empty and blank texts never match. Long texts are
    not truncated. Rows with duplicate ids are all returned, and the id gets the edges of all its texts; rows with null
    ids are dropped. Empty input gives empty output, and other columns are ignored.
    """
    texts = drop_null_ids(select_clean_texts(docs))
    minhash = TensoredMinHash.tuned(shingle_words, similarity, miss_rate)
    with Workspace(docs.sparkSession, "near-copies") as workspace:
        signatures = workspace.save(map_texts(texts, minhash.sign, SIGNATURE_SCHEMA))
        class_ids = (
            signatures.where(F.col("n_shingles") > 0)
            .groupBy("set_digest")
            .agg(F.min("doc_id").alias("class_id"))
        )
        classes = salted_join(signatures, class_ids, "set_digest", "left").drop(
            "set_digest"
        )
        classes = workspace.save(
            classes.withColumn("class_id", F.coalesce("class_id", "doc_id"))
        )
        workspace.discard(signatures)

        members = _build_candidate_cells(
            classes.where(F.col("doc_id") == F.col("class_id")),
            task_shingles,
            workspace,
        )
        components = _CandidateVerifier(
            texts, minhash, task_shingles, workspace
        ).components(members, _cross_class_edges(classes))
        component_id = F.coalesce("group", "class_id")
        clustered = salted_join(
            classes, components.toDF("class_id", "group"), "class_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return Workspace(docs.sparkSession, "near-groups").save(clustered)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the rows of `docs` with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with null ids are dropped.
    """
    clusters = find_near_duplicates(docs, shingle_words, similarity)
    return DocIdFilter(clusters.where(~F.col("kept"))).dropped_from(docs)


def _cross_class_edges(classes: DataFrame) -> DataFrame:
    """Return edges between each id with texts in multiple equivalence classes and those classes' representatives."""
    split_ids = (
        classes.groupBy("doc_id")
        .agg((F.min("class_id") < F.max("class_id")).alias("is_split"))
        .where("is_split")
    )
    duplicates = classes.where(F.col("doc_id") != F.col("class_id")).join(
        split_ids, "doc_id", "left_semi"
    )
    return duplicates.select(
        F.col("class_id").alias("src"), F.col("doc_id").alias("dst")
    )


def _build_candidate_cells(
    signatures: DataFrame, task_shingles: int, workspace: Workspace
) -> DataFrame:
    """Assign documents to cells so that every LSH bucket with two or more documents is fully contained in one cell.

    A document's `home` is the smallest id it shares a bucket with, and a bucket's cell is the smallest `home` of its
    members. Each row also carries its cell's number of `chunks` and `hub`, the member with the largest total bucket size.
    """
    with Workspace(signatures.sparkSession, "buckets") as scratch:
        weight = (F.col("n_shingles") + _OVERHEAD_SHINGLES).alias("weight")
        half_keys = signatures.select(
            "doc_id", weight, F.explode("halves").alias("key")
        )
        shared = (
            _find_key_collisions(half_keys)
            .groupBy("doc_id", "weight")
            .agg(F.sort_array(F.collect_set("key")).alias("halves"))
        )
        keys = scratch.save(shared).select(
            "doc_id", "weight", F.explode(_lsh_table_keys(F.col("halves"))).alias("key")
        )

        doc_window = Window.partitionBy("doc_id")
        home = F.min("first_id").over(doc_window).alias("home")
        centrality = F.sum("holders").over(doc_window).alias("centrality")
        buckets = scratch.save(
            _find_key_collisions(keys).select(
                "key", "doc_id", "weight", home, centrality
            )
        )
        assignments = salted_join(
            buckets, buckets.groupBy("key").agg(F.min("home").alias("cell")), "key"
        )
        members = scratch.save(
            assignments.select("cell", "doc_id", "weight", "centrality").distinct()
        )
        cells = members.groupBy("cell").agg(
            _num_chunks("weight", task_shingles).alias("chunks"),
            F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("hub"),
        )
        return workspace.save(salted_join(members.drop("centrality"), cells, "cell"))


def _find_key_collisions(keys: DataFrame) -> DataFrame:
    """Return the rows with a non-unique `key`, adding the key's row count (`holders`) and smallest id (`first_id`)."""
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_id")
    )
    return salted_join(keys, key_stats.where(F.col("holders") > 1), "key")


def _lsh_table_keys(half_keys: Column) -> Column:
    def hash_with_preceding(half_key: Column, index: Column) -> Column:
        return F.transform(
            F.slice(half_keys, F.lit(1), index),
            lambda other: F.xxhash64(other, half_key),
        )

    return F.flatten(F.transform(half_keys, hash_with_preceding))


def _num_chunks(weight: Column | str, task_shingles: int) -> Column:
    return F.ceil(F.sum(weight) / task_shingles)


def _assign_chunk(num_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_chunks_col))


class _CandidateVerifier:
    """Verifies the candidates in each cell and groups the matches into connected components."""

    def __init__(
        self,
        texts: DataFrame,
        minhash: TensoredMinHash,
        task_shingles: int,
        workspace: Workspace,
    ):
        self._texts = texts
        self._scheme = minhash
        self._task_shingles = task_shingles
        self._workspace = workspace

    def components(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Return each matched `doc_id` with the smallest id in its connected component as `group`."""
        chunked = members.withColumn(
            "tile", F.xxhash64("cell", _assign_chunk("chunks"))
        )
        tiles = chunked.select(
            "tile", F.explode(F.array("doc_id", "hub")).alias("doc_id")
        )
        total_weight, max_chunks = members.agg(F.sum("weight"), F.max("chunks")).first()
        edges = self._link(
            tiles.withColumn("group", F.col("doc_id")), total_weight or 0
        ).union(known_edges)
        groups = self._connect(edges)
        if (max_chunks or 0) <= 1:
            return groups
        oversized = members.where(F.col("chunks") > 1).join(groups, "doc_id", "left")
        oversized = oversized.select(
            "cell", "doc_id", "weight", F.coalesce("group", "doc_id").alias("group")
        )
        tiles, metrics = self._workspace.save_and_measure(
            self._tiles_across_chunks(self._able_to_link(oversized)),
            weight=F.sum("weight"),
        )
        return (
            self._connect(edges.union(self._link(tiles, metrics["weight"])))
            if metrics["weight"]
            else groups
        )

    def _link(self, tiles: DataFrame, total_weight: int) -> DataFrame:
        """Compare the documents within each `tile` and return the verified edges. Small tiles share a task."""
        num_tasks = max(
            get_shuffle_partitions(tiles),
            math.ceil(4 * total_weight / self._task_shingles),
        )
        minhash = self._scheme
        assignments = tiles.select(
            F.pmod("tile", F.lit(num_tasks)).alias("task"), "doc_id", "group"
        ).distinct()
        by_task = self._with_texts(assignments).groupBy("task")
        return self._workspace.save(
            by_task.applyInArrow(
                lambda table: minhash.link(table), "src long, dst long"
            )
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        components = connected_components(edges, self._workspace)
        return components.select(
            F.col("user_id").alias("doc_id"), F.col("component_id").alias("group")
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return df.join(
            DocIdFilter(df, self._workspace).kept_from(self._texts), "doc_id"
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Keep the members that share enough shingles with all other groups combined to possibly reach the threshold.

        This takes linear time and prunes cells whose members only have a passage in common.
        """
        texts = self._with_texts(members.select("doc_id", "group").distinct())
        shingle_sets = map_texts(
            texts,
            self._scheme.list_shingles,
            "doc_id long, group long, shingles array<long>",
        )
        shingles = self._workspace.save(shingle_sets).select(
            "doc_id",
            "group",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        cross_group = (
            shingles.groupBy("shingle")
            .agg((F.min("group") < F.max("group")).alias("crosses"))
            .where("crosses")
        )
        overlaps = (
            salted_join(shingles, cross_group, "shingle", "left_semi")
            .groupBy("doc_id", "size")
            .count()
        )
        threshold = self._scheme.similarity
        eligible = overlaps.where(
            F.col("count") * threshold.denominator
            >= F.col("size").cast("long") * threshold.numerator
        )
        return self._workspace.save(members.join(eligible, "doc_id", "left_semi"))

    def _tiles_across_chunks(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each chunk of members outside a cell's largest group with every chunk of that cell."""
        group_weights = members.groupBy("cell", "group").agg(
            F.sum("weight").alias("weight")
        )
        cells = group_weights.groupBy("cell").agg(
            F.max_by("group", F.struct("weight", "group")).alias("main_group"),
            _num_chunks("weight", self._task_shingles).alias("chunks"),
            F.ceil((F.sum("weight") - F.max("weight")) / self._task_shingles).alias(
                "stray_chunks"
            ),
        )

        def chunk_ids(num_chunks_col: str) -> Column:
            return F.sequence(F.lit(0).cast("long"), F.col(num_chunks_col) - 1)

        member_tiles = F.transform(
            chunk_ids("stray_chunks"),
            lambda chunk: F.xxhash64("cell", chunk, _assign_chunk("chunks")),
        )
        outlier_tiles = F.transform(
            chunk_ids("chunks"),
            lambda chunk: F.xxhash64("cell", _assign_chunk("stray_chunks"), chunk),
        )
        tiles = F.when(F.col("group") == F.col("main_group"), member_tiles).otherwise(
            F.array_union(member_tiles, outlier_tiles)
        )
        unresolved = salted_join(
            members, cells.where(F.col("stray_chunks") > 0), "cell"
        )
        return unresolved.select(
            F.explode(tiles).alias("tile"), "doc_id", "group", "weight"
        )
