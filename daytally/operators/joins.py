"""Joins that mitigate data skew by salting hot keys."""

import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
MAX_HOT_KEYS = 10_000

_SPLITS_PER_PARTITION = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for `rows`, with a minimum of one per core."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


class HotKeys:
    """Detects key values with more than one partition's share of `rows` and salts them in joins.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream reuses the partitioning. That rules out a join with an aggregate on the same key, or with a cached side.

    Detection takes one pass with a fixed-size sketch, and there are fewer hot keys than partitions. Each gets salt
    buckets in proportion to its frequency, so total replication stays a small multiple of the partition count.
    An inaccurate count can only unbalance the join, never change its result.
    """

    def __init__(self, rows: DataFrame, key: str, partitions: int | None = None):
        partitions = min(partitions or get_shuffle_partitions(rows), MAX_HOT_KEYS)
        sketch = F.call_function(
            "approx_top_k", F.col(key), F.lit(partitions), F.lit(16 * partitions)
        )
        total_rows, top_counts = rows.agg(F.count("*"), sketch).first()
        self._apportion(top_counts, total_rows, partitions)

    @classmethod
    def from_counts(
        cls, counts: Iterable[tuple[Any, int]], total_rows: int, partitions: int
    ) -> "HotKeys":
        """Detect hot keys from precomputed `counts` out of `total_rows`, without scanning the data again."""
        hot_keys = cls.__new__(cls)
        hot_keys._apportion(counts, total_rows, partitions)
        return hot_keys

    def _apportion(
        self, counts: Iterable[tuple[Any, int]], total_rows: int, partitions: int
    ) -> None:
        skew_ratios = {
            value: count * partitions / total_rows for value, count in counts
        }
        self._ways = {
            value: math.ceil(_SPLITS_PER_PARTITION * ratio)
            for value, ratio in skew_ratios.items()
            if ratio > 1
        }
        self.values = list(self._ways)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed `rows` to `lookup`, salting the first column of `on`. Supports inner and all left join types."""
        join_keys = [on] if isinstance(on, str) else list(on)
        return (
            self.scatter(rows, join_keys[0])
            .join(self.replicate(lookup, join_keys[0]), [*join_keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def scatter(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a salt derived from each row's hash, so that it is deterministic across task retries."""
        return rows.withColumn(
            SALT_COLUMN, F.pmod(F.hash(*rows.columns), self._ways_of(key))
        )

    def replicate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per possible salt value of its key."""
        return lookup.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._ways_of(key) - 1))
        )

    def _ways_of(self, key: str) -> Column:
        buckets_by_key = {
            value: num_buckets
            for value, num_buckets in self._ways.items()
            if value is not None
        }
        num_buckets = F.when(F.col(key).isNull(), self._ways.get(None, 1))
        if buckets_by_key:
            bucket_map = F.map_from_arrays(
                F.lit(list(buckets_by_key)), F.lit(list(buckets_by_key.values()))
            )
            num_buckets = num_buckets.when(
                F.col(key).isin(list(buckets_by_key)),
                F.element_at(bucket_map, F.col(key)),
            )
        return num_buckets.otherwise(1)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys and apply `HotKeys.join`. `rows` should be materialised, as detection adds an extra scan."""
    return HotKeys(rows, key).join(rows, lookup, key, how)
