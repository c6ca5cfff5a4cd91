"""Queries that run the batch jobs over a data directory. Each writes to new scratch tables and reads them back."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally import schemas
from daytally.analytics.audit import audit_report_tables
from daytally.functions.dates import event_date, timestamp_literal
from daytally.functions.measures import totals
from daytally.operators.activity import build_segment_activity
from daytally.operators.reports import union_by_name
from daytally.plans import erasure, history, ingest, landing
from daytally.plans.profiles import ProfileTable
from daytally.plans.repair import repair_reports
from daytally.sinks import FolderTable
from daytally.sources import deliveries
from daytally.sources.dataset import (
    read_feed,
    read_feed_lines,
    read_logs,
    read_message_lines,
    read_run_history,
    read_stored_reports,
)
from daytally.storage import Workspace, new_scratch_path

_RUN_DATE = date(2024, 1, 16)


def report_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the data quality of each day in the stored report tables."""
    return audit_report_tables(*read_stored_reports(spark, data_dir))


def repair_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both stored report tables, keeping only the latest valid load for each day."""
    repaired_df = repair_reports(
        *read_stored_reports(spark, data_dir), new_scratch_path(spark, "repaired")
    ).tables.read()
    return repaired_df.select(*repaired_df.drop("extracted_at").columns, "extracted_at")


def ingest_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each delivered feed line and return its validation result."""
    return _run_ingest(
        deliveries.validate_feed_lines(read_feed_lines(spark, data_dir)),
        schemas.FEED_LOG,
    )


def ingest_message_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or quarantine each delivered message line and return its validation result."""
    return _run_ingest(
        deliveries.validate_message_lines(read_message_lines(spark, data_dir)),
        schemas.MESSAGE_LOG,
    )


def merge_export_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered files into a copy of the feed log and return daily row counts before and after."""
    log_table = FolderTable(
        spark, new_scratch_path(spark, "feed-log"), schemas.FEED_LOG
    )
    log_table.append(read_feed(spark, data_dir))

    def count_rows_by_date(output_col: str) -> DataFrame:
        return (
            log_table.read().groupBy("event_date").agg(F.count("*").alias(output_col))
        )

    counts_before_df = Workspace(spark, "sizes").save(count_rows_by_date("rows_before"))
    merge_stats_df = ingest.merge_into_log(
        deliveries.validate_feed_lines(read_feed_lines(spark, data_dir)), log_table
    )
    count_cols = ["rows_before", "rows_inserted", "lines_skipped", "rows_after"]
    return (
        union_by_name(
            [counts_before_df, merge_stats_df, count_rows_by_date("rows_after")]
        )
        .groupBy("event_date")
        .agg(*totals(count_cols))
    )


def land_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both logs partitioned by event date and summarize each partition."""
    return landing.summarize_logs(
        landing.land_logs(read_logs(spark, data_dir), new_scratch_path(spark, "landed"))
    )


def deduplicate_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed log with duplicate events removed."""
    return landing.write_deduplicated_feed(
        read_feed(spark, data_dir), new_scratch_path(spark, "clean")
    ).drop("event_date")


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 2, 1),
    attempts: int = 2,
) -> DataFrame:
    """Return the profiles after upserting the events inserted before `cutoff`, then the rest `attempts` times."""
    logs = read_logs(spark, data_dir)
    profile_table = ProfileTable(spark, new_scratch_path(spark, "profiles"))
    is_before_cutoff = F.col("inserted_at") < timestamp_literal(cutoff)
    profile_table.upsert(logs.where(is_before_cutoff), "early")
    for _ in range(attempts):
        profile_table.upsert(logs.where(~is_before_cutoff), "late")
    return profile_table.read()


def _run_ingest(validated_df: DataFrame, log_schema: StructType) -> DataFrame:
    spark = validated_df.sparkSession
    log_table = FolderTable(spark, new_scratch_path(spark, "log"), log_schema)
    quarantine_table = FolderTable(
        spark, new_scratch_path(spark, "quarantine"), ingest.QUARANTINE_SCHEMA
    )
    return ingest.ingest(validated_df, log_table, quarantine_table).drop("file_name")
