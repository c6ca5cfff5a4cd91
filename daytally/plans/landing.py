"""Store the logs partitioned by date, so that a run reads only the partitions it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import event_date, timestamp_literal
from daytally.operators.reports import collect_distinct_dates
from daytally.sinks import FolderTable
from daytally.sources.logs import Logs
from daytally.storage import held

CLEAN_FEED_LOG_SCHEMA = schemas.columns(schemas.FEED_LOG, copies=schemas.BIGINT)


def land_logs(logs: Logs, log_dir: str) -> Logs:
    """Write both logs to the `feed` and `message` subdirectories, partitioned by event date, and read them back.

    Rows without a timestamp go to the null date partition. Only rows not yet stored are appended, so loads may
    overlap, be rerun, or contain individual late-arriving events for past dates.
    """
    return Logs(
        _append_missing_rows(logs.feed, f"{log_dir}/feed").read(),
        _append_missing_rows(logs.messages, f"{log_dir}/message").read(),
    )


def get_landed_tables(spark: SparkSession, log_dir: str) -> dict[str, FolderTable]:
    """Return the tables that `land_logs` writes to `log_dir`, keyed by service."""
    return {
        service: FolderTable.existing(spark, f"{log_dir}/{service}")
        for service in ("feed", "message")
    }


def read_landed_logs(spark: SparkSession, log_dir: str) -> Logs:
    return Logs(*(table.read() for table in get_landed_tables(spark, log_dir).values()))


def _append_missing_rows(df: DataFrame, table_dir: str) -> FolderTable:
    """Append rows missing from the table. A row that occurs three times in `df` and twice in the table is added once."""
    table = FolderTable(df.sparkSession, table_dir, df.schema)
    if not table.days():
        table.append(df)
        return table
    existing_df = table.read(collect_distinct_dates(df))
    if "inserted_at" in df.columns and (
        min_inserted_at := df.agg(F.min("inserted_at")).first()[0]
    ):
        existing_df = existing_df.where(
            F.col("inserted_at") >= timestamp_literal(min_inserted_at)
        )
    with held(df.exceptAll(existing_df), "new-rows") as new_df:
        table.append(new_df)
    return table


def summarize_logs(logs: Logs) -> DataFrame:
    """Return row count, user count and time range per service and day, to reconcile a log copy with its source."""
    return (
        logs.events()
        .groupBy("service", "event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
    )


def write_deduplicated_feed(feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the deduplicated feed, with each event's earliest `inserted_at` and number of `copies`.

    Rows are first landed in the `arrivals` subdirectory, from which the affected date partitions of `clean` are
    rebuilt. Later loads therefore add to a partition, and reruns are idempotent.
    """
    landed_df = _append_missing_rows(feed_df, f"{output_dir}/arrivals").read(
        collect_distinct_dates(feed_df)
    )
    deduplicated_df = landed_df.groupBy(*schemas.FEED_EVENT.names).agg(
        F.min("inserted_at").alias("inserted_at"), F.count("*").alias("copies")
    )
    table = FolderTable(
        feed_df.sparkSession, f"{output_dir}/clean", CLEAN_FEED_LOG_SCHEMA
    )
    table.replace_days_of(
        deduplicated_df.withColumn("event_date", event_date(F.col("time")))
    )
    return table.read()
