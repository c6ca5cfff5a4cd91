"""Approximate quantiles and heavy hitters, computed from mergeable per-task sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import week_start
from daytally.operators.activity import positive_amounts
from daytally.operators.reports import union_by_name
from daytally.sources.logs import Logs


def weekly_quantiles(
    logs: Logs,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate weekly percentiles of the positive per-user daily measures, with rank error at most `rank_error`."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    return (
        positive_amounts(logs)
        .groupBy(week_start(F.col("event_date")).alias("week_start"), "measure")
        .agg(F.lit(list(percentiles)).alias("percentile"), quantiles.alias("amount"))
        .select("week_start", "measure", F.inline(F.arrays_zip("percentile", "amount")))
    )


def find_heavy_hitters(logs: Logs, min_share: float = 0.005) -> DataFrame:
    """Find users and posts that account for at least `min_share` of their role's rows, without shuffling by id.

    A frequent-items sketch estimates each id's share to within 10% of `min_share`. The reporting threshold is
    90% of `min_share`, so there are no false negatives, and no false positives below 80% of it.
    """
    roles = {
        "feed_user": (logs.feed, "user_id"),
        "post": (logs.feed, "post_id"),
        "sender": (logs.messages, "user_id"),
        "receiver": (logs.messages, "receiver_id"),
    }
    ids = union_by_name(
        log.select(F.lit(role).alias("role"), F.col(name).alias("id"))
        for role, (log, name) in roles.items()
    )

    # With n tracked items, the sketch's count error is at most 3.5 / n of the row count.
    k = int(1.25 / min_share) + 1
    max_items_tracked = int(40 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        ids.where(F.col("id").isNotNull())
        .groupBy("role")
        .agg(F.count("*").alias("rows"), top_k.alias("leaders"))
        .select("role", "rows", F.inline("leaders"))
        .where(F.col("count") >= 0.9 * min_share * F.col("rows"))
        .select("role", F.col("item").alias("id"), F.col("count").alias("row_estimate"))
    )
