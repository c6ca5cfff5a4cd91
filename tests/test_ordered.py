"""Test the chunked operators against a sequential Python implementation over each key's sorted rows."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from daytally.operators.ordered import (
    filter_value_changes,
    apply_with_hot_key_chunking,
    with_nearest_non_null,
    with_row_number,
    explode_positions,
    with_running_total,
)
from tests.compare import collect_sorted_rows
from tests.metering import tasks_of

_rng = random.Random(3)
ROWS = [
    (key, step, _rng.choice([None, None, None, _rng.randrange(-9, 9)]))
    for key, size in enumerate([1, 5, 400])
    for step in sorted(_rng.sample(range(-300, 300), size))
]
ROWS_BY_KEY = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


def make_chunk_column(width):
    return None if width is None else F.floor(F.col("step") / width)


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(ROWS, "key int, step int, value int").repartition(5)


@pytest.mark.parametrize("width", [1, 7, 1000, None])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_nearest_non_null(frame, width, forward, inclusive):
    def find_nearest(rows, index):
        candidates = rows[index:] if forward else rows[index::-1]
        return next(
            (
                row[2]
                for row in candidates[0 if inclusive else 1 :]
                if row[2] is not None
            ),
            None,
        )

    options = {
        "chunk": make_chunk_column(width),
        "forward": forward,
        "inclusive": inclusive,
    }
    expected = [
        (*row, find_nearest(rows, index))
        for rows in ROWS_BY_KEY
        for index, row in enumerate(rows)
    ]
    for predicate, rows in (
        (None, expected),
        (F.col("value") > 0, [row for row in expected if (row[2] or 0) > 0]),
    ):
        result = with_nearest_non_null(
            frame,
            "nearest",
            F.col("value"),
            keys=["key"],
            order="step",
            keep=predicate,
            **options,
        )
        assert collect_sorted_rows(result) == rows


@pytest.mark.parametrize("width", [1, 7, 1000, None])
def test_filter_value_changes(frame, width):
    expected = [
        (*next(group), flag)
        for rows in ROWS_BY_KEY
        for flag, group in groupby(rows, key=lambda row: row[2] is None)
    ]
    flagged_df = frame.withColumn("flag", F.col("value").isNull())
    chunk = make_chunk_column(width)
    assert (
        collect_sorted_rows(
            filter_value_changes(
                flagged_df, "flag", keys=["key"], order="step", chunk=chunk
            )
        )
        == expected
    )


@pytest.mark.parametrize("depth", [1, 10_000, 20_001])
def test_positions_have_no_gaps_between_blocks(spark, depth):
    assert collect_sorted_rows(explode_positions(spark.range(1), F.lit(depth))) == [
        (0, index + 1) for index in range(depth)
    ]


@pytest.mark.parametrize("width", [1, 7, 1000, None])
def test_running_total(frame, width):
    expected = []
    for rows in ROWS_BY_KEY:
        running_totals = list(accumulate(row[2] or 0 for row in rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(rows, running_totals)
        ]
    chunk = make_chunk_column(width)
    assert (
        collect_sorted_rows(
            with_running_total(
                frame, F.col("value"), keys=["key"], order=["step"], chunk=chunk
            )
        )
        == expected
    )


def test_chunking_applies_only_to_hot_keys(spark):
    num_rows = 60_000
    events_df = spark.range(num_rows).selectExpr(
        "IF(id % 3 = 0, -1, id % 999) AS key", "id AS step"
    )

    def add_row_number(df, chunk):
        return with_row_number(
            df, "position", keys=["key"], order=["step"], chunk=chunk
        )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with tasks_of(spark) as tasks:
            result = sorted(
                apply_with_hot_key_chunking(
                    events_df,
                    add_row_number,
                    keys=["key"],
                    chunk=make_chunk_column(100),
                ).collect()
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert result == sorted(add_row_number(events_df, None).collect())
    assert max(task.rows_from_shuffle for task in tasks) < num_rows / 6
    assert sum(task.rows_from_shuffle for task in tasks) < 1.7 * num_rows
