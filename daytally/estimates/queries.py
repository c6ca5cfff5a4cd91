"""Approximate queries over a data directory. Sketches and panels are written to scratch directories."""

from pyspark.sql import DataFrame, SparkSession

from daytally.estimates import distribution, intervals, panel, reach
from daytally.sources.dataset import read_feed, read_logs
from daytally.storage import new_scratch_path


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct users per segment."""
    sketches = reach.store_segment_sketches(
        read_logs(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return reach.segment_reach(sketches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each day's users return on each of the next 28 days."""
    sketches = reach.store_audience_sketches(
        read_logs(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return reach.audience_overlap(sketches)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of the per-user daily measures."""
    return distribution.weekly_quantiles(read_logs(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and posts that account for at least 0.5% of a log's rows."""
    return distribution.find_heavy_hitters(read_logs(spark, data_dir))


def like_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's like rate with a 95% confidence interval."""
    return intervals.like_rate_intervals(read_feed(spark, data_dir))


def user_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of users, stratified by age band."""
    return panel.write_panel(
        read_logs(spark, data_dir), new_scratch_path(spark, "panel")
    )
