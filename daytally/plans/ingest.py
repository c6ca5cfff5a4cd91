"""Ingest delivered text files, writing valid events to typed logs and rejected lines to a quarantine table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import event_date, timestamp_literal, utc_now
from daytally.functions.measures import totals
from daytally.operators.activity import build_segment_activity
from daytally.operators.reports import collect_distinct_dates, union_by_name
from daytally.plans.targets import ReportTables
from daytally.sinks import DayTable, FolderTable
from daytally.sources import deliveries
from daytally.sources.logs import Logs
from daytally.storage import Workspace, held

# A rejected line has no reliable timestamp, so its `event_date` is the load date.
QUARANTINE_SCHEMA = schemas.columns(
    file_name=schemas.STRING,
    line=schemas.STRING,
    status=schemas.STRING,
    event_date=schemas.DATE,
)


def to_log_rows(events_df: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the `inserted_at` and `event_date` columns required by the log tables."""
    return events_df.withColumns(
        {"inserted_at": loaded_at, "event_date": event_date(F.col("time"))}
    )


def to_quarantine_rows(validated_df: DataFrame, loaded_at: Column) -> DataFrame:
    """Return the rejected lines in the quarantine schema."""
    rejected_df = validated_df.where(deliveries.is_rejected())
    return rejected_df.withColumn("event_date", event_date(loaded_at)).select(
        *QUARANTINE_SCHEMA.names
    )


def ingest(
    validated_df: DataFrame,
    log_table: DayTable,
    quarantine_table: DayTable,
    deduplicate: bool = False,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Append accepted events to `log_table` and rejected lines to `quarantine_table`.

    With `deduplicate`, events are written through `merge_into_log`. Returns the validation result of every
    line, materialized in `workspace`.
    """
    loaded_at = timestamp_literal(utc_now())
    workspace = workspace or Workspace(log_table.spark, "ingest")
    results_df = workspace.save(validated_df)
    quarantine_table.append(to_quarantine_rows(results_df, loaded_at))
    if deduplicate:
        merge_into_log(results_df, log_table, workspace)
    else:
        log_table.append(to_log_rows(deliveries.accepted(results_df), loaded_at))
    return results_df.drop("line")


def run_report_from_deliveries(
    spark: SparkSession,
    feed_dir: str,
    message_dir: str,
    quarantine_dir: str,
    tables: ReportTables,
) -> None:
    """Run the report job directly on delivered text files, for all dates they contain."""
    feed_lines_df = deliveries.validate_feed_lines(
        deliveries.read_lines(spark, feed_dir)
    )
    message_lines_df = deliveries.validate_message_lines(
        deliveries.read_lines(spark, message_dir)
    )
    with held(feed_lines_df, "feed-lines") as feed_df, held(
        message_lines_df, "message-lines"
    ) as messages_df:
        rejected_df = to_quarantine_rows(
            union_by_name([feed_df, messages_df]), timestamp_literal(utc_now())
        )
        FolderTable(spark, quarantine_dir, QUARANTINE_SCHEMA).append(rejected_df)
        tables.append(
            build_segment_activity(
                Logs.checked(
                    deliveries.accepted(feed_df), deliveries.accepted(messages_df)
                )
            )
        )


def merge_into_log(
    validated_df: DataFrame, log_table: DayTable, workspace: Workspace | None = None
) -> DataFrame:
    """Deduplicate the accepted events and append those missing from `log_table`. The merge is idempotent.

    Only the affected date partitions are read. Existing and incoming rows are compared in one aggregation,
    which is null-safe and combines duplicates before the shuffle. Returns `rows_inserted` and
    `lines_skipped` per `event_date`, computed from a table in `workspace`.
    """
    merge_keys = [name for name in log_table.schema.names if name != "inserted_at"]
    events_df = deliveries.accepted(validated_df).withColumn(
        "event_date", event_date(F.col("time"))
    )
    log_table.create()
    with held(events_df.select(*merge_keys), "delivered") as incoming_df:
        existing_df = log_table.read(collect_distinct_dates(incoming_df)).select(
            *merge_keys
        )
        counts_df = (workspace or Workspace(log_table.spark, "merge")).save(
            union_by_name(
                [
                    incoming_df.withColumn("lines", F.lit(1)),
                    existing_df.withColumn("stored", F.lit(1)),
                ]
            )
            .groupBy(*merge_keys)
            .agg(*totals(["lines", "stored"]))
            .where(F.col("lines") > 0)
        )
    is_new = F.col("stored") == 0
    log_table.append(to_log_rows(counts_df.where(is_new), timestamp_literal(utc_now())))
    return counts_df.groupBy("event_date").agg(
        F.count_if(is_new).alias("rows_inserted"),
        (F.sum("lines") - F.count_if(is_new)).alias("lines_skipped"),
    )
