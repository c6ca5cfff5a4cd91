"""Point-in-time views of the logs as of the nightly runs, derived from the run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import previous_day
from daytally.sources.logs import Logs


def get_publication_cutoffs(runs_df: DataFrame) -> DataFrame:
    """Return the start time of the last successful run for each reported `event_date` as `cutoff`."""
    return (
        runs_df.where(F.col("state") == "success")
        .groupBy(previous_day(F.col("run_date")).alias("event_date"))
        .agg(F.max("started_at").alias("cutoff"))
    )


def with_cutoff(events_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add each event's `cutoff`, which is null if its day was never published.

    The cutoffs are broadcast because they have one row per calendar day, regardless of log size.
    """
    return events_df.join(
        F.broadcast(get_publication_cutoffs(runs_df)), "event_date", "left"
    )


def filter_as_published(logs: Logs, runs_df: DataFrame) -> Logs:
    """Keep the events inserted before their day's last successful run started."""
    is_before_cutoff = F.col("inserted_at") < F.col("cutoff")
    return logs.map(
        lambda log_df: with_cutoff(log_df, runs_df)
        .where(is_before_cutoff)
        .select(*log_df.columns)
    )
