"""Readers for a data directory that stores each raw table as `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from daytally import schemas
from daytally.sources.logs import Logs, feed_log, message_log

_DELIVERED_LINES_SCHEMA = schemas.columns(
    line_id=schemas.BIGINT, file_name=schemas.STRING, line=schemas.STRING
)


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table without schema validation."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_log(read_raw(spark, data_dir, "feed_actions"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_log(read_raw(spark, data_dir, "message_actions"))


def read_logs(spark: SparkSession, data_dir: str) -> Logs:
    return Logs(read_feed(spark, data_dir), read_messages(spark, data_dir))


def read_pilot_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Read the logs of the pilot region, where moderators review most accounts."""
    return Logs.checked(
        *(
            read_raw(spark, data_dir, f"pilot_{service}_actions")
            for service in ("feed", "message")
        )
    )


def read_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nightly job's run history, with one row per attempt."""
    return schemas.enforce_schema(
        read_raw(spark, data_dir, "report_runs"), schemas.RUN_HISTORY, "run history"
    )


def read_stored_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored wide and long report tables, including the rows from every load."""
    return (
        schemas.enforce_schema(
            read_raw(spark, data_dir, "stored_wide_report"),
            schemas.STAMPED_WIDE_REPORT,
            "wide report",
        ),
        schemas.enforce_schema(
            read_raw(spark, data_dir, "stored_long_report"),
            schemas.STAMPED_LONG_REPORT,
            "long report",
        ),
    )


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the tab-separated feed exports."""
    return schemas.enforce_schema(
        read_raw(spark, data_dir, "feed_export"), _DELIVERED_LINES_SCHEMA, "feed export"
    )


def read_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the JSON messenger exports."""
    return schemas.enforce_schema(
        read_raw(spark, data_dir, "message_export"),
        _DELIVERED_LINES_SCHEMA,
        "message export",
    )
