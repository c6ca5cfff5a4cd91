import pytest
from pyspark.sql import functions as F

from daytally.operators.joins import SALT_COLUMN, HotKeys, salted_join
from tests.compare import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 7 and the null key each account for a third of the rows."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


def test_hot_keys_are_detected_and_salted(rows):
    hot_keys = HotKeys(rows, "key", partitions=20)
    assert set(hot_keys.values) == {7, None}
    max_bucket_size = (
        hot_keys.scatter(rows, "key")
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 6000 / 20


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (5, "d"), (None, "e")],
        "key bigint, label string",
    )
    assert collect_sorted_rows(
        salted_join(rows, lookup_df, "key", how)
    ) == collect_sorted_rows(rows.join(lookup_df, "key", how))
