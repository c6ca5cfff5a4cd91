"""Confidence intervals using the Poisson bootstrap (Chamandy, Muralidharan, Najmi and Naidu, 2012)."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.labels import report_labels
from daytally.functions.measures import action_counts, is_like, is_view, total, totals
from daytally.schemas import FEED_MEASURES

_NUM_BUCKETS = 2048
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))


def like_rate_intervals(
    feed: DataFrame,
    confidence: float = 0.95,
    replicates: int = 2000,
    min_users: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Compute viewers' like rate per gender and age band, with a user-level bootstrap confidence interval.

    Users are hashed into a fixed number of buckets, which preserves independence. Resampling buckets keeps
    the bootstrap cost constant in the number of users, and hash-based weights make it deterministic.
    Segments with fewer than `min_users` users get null bounds.
    """
    segment_cols = ["gender", "age"]
    buckets = (
        feed.where(F.col("user_id").isNotNull() & (is_like() | is_view()))
        .withColumns(report_labels())
        .groupBy(*segment_cols, "user_id")
        .agg(*action_counts())
        .where(F.col("views") > 0)
        .groupBy(
            *segment_cols, F.pmod(F.xxhash64("user_id"), _NUM_BUCKETS).alias("bucket")
        )
        .agg(F.count("*").alias("users"), *totals(FEED_MEASURES))
    )
    observed = buckets.groupBy(*segment_cols).agg(
        total("users").alias("users"),
        (F.sum("likes") / F.sum("views")).alias("like_rate"),
    )
    weight = F.col("weight")
    tail_prob = (1 - confidence) / 2
    resampled = (
        buckets.repartition(feed.sparkSession.sparkContext.defaultParallelism, "bucket")
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn(
            "uniform", F.xxhash64(F.lit(seed), "bucket", "replicate") / 2.0**64 + 0.5
        )
        .withColumn("weight", _uniform_to_poisson(F.col("uniform")))
        .groupBy(*segment_cols, "replicate")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("likes")), F.sum(weight * F.col("views"))
            ).alias("rate")
        )
        .groupBy(*segment_cols)
        .agg(F.percentile("rate", [tail_prob, 1 - tail_prob]).alias("bounds"))
    )
    bounds = F.when(F.col("users") >= min_users, F.col("bounds"))
    return (
        observed.join(resampled, segment_cols)
        .withColumns({"rate_low": bounds[0], "rate_high": bounds[1]})
        .drop("bounds")
    )


def _uniform_to_poisson(uniform: Column) -> Column:
    """Convert a Uniform(0, 1) sample to a Poisson(1) sample using the inverse CDF."""
    return sum((uniform > threshold).cast("int") for threshold in _POISSON_CDF)
