"""Deterministic stratified sampling of users, with their full event histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.labels import age_band
from daytally.operators.joins import salted_join
from daytally.operators.ordered import with_row_number
from daytally.sources.logs import Logs

# Chunk by the top 12 bits of the hash, so even the largest age band is ranked in parallel across 4,096 chunks.
_CHUNK_SHIFT = 52


def sample_user_panel(
    logs: Logs, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in every `sampling_interval` users from each age band, rounding the sample size up.

    Users with the lowest id hashes are selected, so the sample is stable across row orderings and retries.
    `weight` is the number of users that each sampled user represents.
    """
    is_feed = F.col("service") == "feed"
    users = (
        logs.events()
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            age_band(F.max("age")).alias("age"),
            F.count_if(is_feed).alias("feed_rows"),
            F.count_if(~is_feed).alias("message_rows"),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "user_id"))
    )
    chunk = F.shiftright("lot", _CHUNK_SHIFT)
    ranked = with_row_number(
        users, "position", keys=["age"], order=["lot", "user_id"], chunk=chunk
    )
    sample_size = F.ceil(F.col("key_total") / sampling_interval)
    weight = (F.col("key_total") / sample_size).alias("weight")
    return ranked.where(F.col("position") <= sample_size).select(
        "user_id", "age", weight, "feed_rows", "message_rows"
    )


def write_panel(
    logs: Logs, output_dir: str, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Write the sampled `users` and all their `feed` and `message` rows to new subdirectories; return the users."""
    panel = sample_user_panel(logs, sampling_interval, seed)
    panel.write.parquet(f"{output_dir}/users")
    users = logs.spark.read.schema(panel.schema).parquet(f"{output_dir}/users")
    panel_logs = logs.map(
        lambda log: salted_join(log, users, "user_id", "left_semi").select(*log.columns)
    )
    panel_logs.feed.write.parquet(f"{output_dir}/feed")
    panel_logs.messages.write.parquet(f"{output_dir}/message")
    return users
