"""Repair append-only report tables after retries and interrupted loads, without reading the event logs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally import schemas
from daytally.analytics.audit import OK, audit_report_tables
from daytally.operators.reports import collect_distinct_dates, union_by_name
from daytally.plans.targets import ReportTables
from daytally.sinks import FolderTable
from daytally.storage import Location, held

_LOAD_KEY = ["event_date", "extracted_at"]
_QUARANTINE_SCHEMA = schemas.columns(
    schemas.STAMPED_WIDE_REPORT,
    **dict.fromkeys(["metric", "metric_value", "report", "reason"], schemas.STRING),
)


@dataclass(frozen=True)
class RepairResult:
    tables: ReportTables
    quarantine: FolderTable
    days_to_rerun: set[date]


def repair_reports(
    wide_df: DataFrame, long_df: DataFrame, output_dir: str
) -> RepairResult:
    """Write each day's latest valid load, deduplicated, to the `wide` and `long` tables under `output_dir`.

    A load is the rows of both reports that share an `event_date` and `extracted_at`. It is valid if it has wide rows
    and its distinct rows pass `audit_report_tables`. All other rows are appended to the `quarantine` table, with
    `reason` set to 'surplus_copy', 'superseded' or the load's verdict. Days with no valid load are added to `rerun.txt`.

    `output_dir` may contain the input tables, for an in-place repair. The repair is idempotent.
    """
    spark = wide_df.sparkSession
    wide_df = schemas.enforce_schema(
        wide_df, schemas.STAMPED_WIDE_REPORT, "wide report"
    )
    long_df = schemas.enforce_schema(
        long_df, schemas.STAMPED_LONG_REPORT, "long report"
    )
    tables = ReportTables(
        FolderTable(spark, f"{output_dir}/wide", schemas.STAMPED_WIDE_REPORT),
        FolderTable(spark, f"{output_dir}/long", schemas.STAMPED_LONG_REPORT),
    )
    quarantine = FolderTable(spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA)
    rerun_file = Location(spark, output_dir) / "rerun.txt"
    tables.create()
    with held(_with_removal_reasons(wide_df, long_df), "repair") as audited_df:
        valid_df = audited_df.where(F.col("reason").isNull())
        days = collect_distinct_dates(audited_df)
        days_to_rerun = days - collect_distinct_dates(valid_df)
        quarantine.append(audited_df.where(F.col("reason").isNotNull()))
        rerun_file.write_text(
            "".join(
                f"{day}\n"
                for day in sorted(
                    {*rerun_file.read_text().split(), *map(str, days_to_rerun)}
                )
            )
        )
        for name, table in tables.by_name().items():
            table.replace_days(valid_df.where(F.col("report") == name), days)
    return RepairResult(tables, quarantine, days_to_rerun)


def _with_removal_reasons(wide_df: DataFrame, long_df: DataFrame) -> DataFrame:
    """Union both reports and add a removal `reason` column, which is null for rows to keep."""
    verdict = F.col("verdict")
    extracted_at = F.col("extracted_at")
    failure_reason = F.when(F.col("wide_rows") == 0, "incomplete").when(
        verdict != OK, verdict
    )
    latest_valid_time = F.max(F.when(failure_reason.isNull(), extracted_at)).over(
        Window.partitionBy("event_date")
    )
    loads_df = audit_report_tables(
        wide_df.distinct(), long_df.distinct(), _LOAD_KEY
    ).select(
        *_LOAD_KEY,
        F.coalesce(
            failure_reason, F.when(extracted_at < latest_valid_time, "superseded")
        ).alias("reason"),
    )
    combined_df = union_by_name(
        [
            wide_df.withColumn("report", F.lit("wide")),
            long_df.withColumn("report", F.lit("long")),
        ]
    )
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*combined_df.columns).orderBy("report"))
        > 1
    )
    return combined_df.join(loads_df, _LOAD_KEY).withColumn(
        "reason", F.when(is_duplicate, "surplus_copy").otherwise(F.col("reason"))
    )
