import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daytally.llm.sharding import assign_shards
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    get_physical_plan,
)


def assert_valid_sharding(spark, rows, num_shards, **kwargs):
    """Assert one assignment per row, contiguous slots and shard boundaries within tolerance. Return the sorted rows."""
    assignments = collect_sorted_rows(
        assign_shards(documents(spark, rows), num_shards, **kwargs).select(
            "shard", "slot", "size", "doc_id", "text"
        )
    )
    assert sort_rows(row[3:] for row in assignments) == sort_rows(rows)
    assert all(
        size == len((text or "").encode()) + 1 and 0 <= shard < num_shards
        for shard, _, size, _, text in assignments
    )
    total_bytes = sum(row[2] for row in assignments)
    max_row_bytes = max((row[2] for row in assignments), default=0)
    for shard in range(num_shards):
        slots = [row[1] for row in assignments if row[0] == shard]
        assert slots == list(range(len(slots)))
        preceding_bytes = sum(row[2] for row in assignments if row[0] < shard)
        assert abs(preceding_bytes - total_bytes * shard / num_shards) <= max(
            0.001 * total_bytes / num_shards, max_row_bytes / 2
        )
    return assignments


@pytest.mark.parametrize("shards", [1, 3, 8, 20])
def test_shards_are_balanced_when_half_the_texts_are_duplicates(spark, shards):
    rng = random.Random(shards)
    assert_valid_sharding(
        spark,
        [
            (
                doc_id,
                "copy " * 20 if doc_id % 2 else f"{doc_id}" + "é" * rng.randrange(99),
            )
            for doc_id in range(3000)
        ],
        shards,
    )


def test_rows_are_ordered_by_custom_key(spark):
    ids = [-(2**63), *range(-200, 200), 2**40, 2**63 - 1]
    assert [
        row[3]
        for row in assert_valid_sharding(
            spark, [(doc_id, "text") for doc_id in ids], 3, key=F.col("doc_id")
        )
    ] == ids


def test_small_duplicate_groups_share_a_shard(spark):
    shards_by_text = defaultdict(set)
    for shard, *_, text in assert_valid_sharding(
        spark,
        [
            (-1, "x" * 200),
            *((doc_id, f"text {doc_id % 500}") for doc_id in range(2000)),
        ],
        8,
    ):
        shards_by_text[text].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            (9, "twice"),
            (9, "twice"),
            (10, "long " * 500_000),
        ],
    ],
    ids=len,
)
def test_handles_edge_case_inputs(spark, rows):
    assert_valid_sharding(spark, rows, 8)


def test_sharding_preserves_columns_and_shuffles_once(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(50)]).withColumn(
        "odd.name", F.lit(1)
    )
    sharded_df = assign_shards(docs, 4)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert collect_sorted_rows(sharded_df.select("key", "row", "part").distinct()) == [
        ("extra",) * 3
    ]
    assert_no_python_udfs(sharded_df)
