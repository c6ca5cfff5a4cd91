"""Jobs that load or correct many days at once: backfills, missed runs and late-arriving events."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import (
    date_literal,
    is_on_days,
    timestamp_literal,
    expand_days,
)
from daytally.operators.activity import build_segment_activity
from daytally.operators.publication import get_publication_cutoffs
from daytally.operators.reports import (
    collect_distinct_dates,
    diff_reports,
    segment_totals,
    wide_report,
)
from daytally.plans.targets import REPORTS, ReportTables
from daytally.schemas import WIDE_REPORT
from daytally.sources.logs import Logs
from daytally.storage import Location, Workspace, held


def backfill(logs: Logs, tables: ReportTables, checkpoint_dir: str) -> list[str]:
    """Load the reports for every day in `logs`, and return the names of the tables loaded by this attempt.

    Each completed step writes a marker to `checkpoint_dir`, so a retry with the same directory resumes where
    the last attempt stopped. The segment totals are also checkpointed there, so a retry does not reread the
    logs and both reports reflect the same events. Partial loads are overwritten.
    """
    checkpoint = Location(logs.spark, checkpoint_dir)
    totals_name = (checkpoint / "totals.done").read_text()
    if not totals_name:
        totals_name = f"totals-{uuid.uuid4().hex}"
        segment_totals(build_segment_activity(logs)).write.parquet(
            (checkpoint / totals_name).path
        )
        (checkpoint / "totals.done").write_text(totals_name)

    pending_tables = [
        name for name in tables.by_name() if not (checkpoint / f"{name}.done").exists()
    ]
    if pending_tables:
        totals_df = logs.spark.read.schema(WIDE_REPORT).parquet(
            (checkpoint / totals_name).path
        )
        days = collect_distinct_dates(totals_df)
        for name in pending_tables:
            tables.by_name()[name].replace_days(REPORTS[name](totals_df), days)
            (checkpoint / f"{name}.done").write_text()
    return pending_tables


def catch_up(
    logs: Logs,
    runs_df: DataFrame,
    tables: ReportTables,
    start_date: date,
    end_date: date = date.max,
) -> set[date]:
    """Append reports for the days from `start_date` to `end_date` with no successful run, and return those days.

    All missed days are computed in one pass over the logs. Days already in a table are skipped, because a run
    may have failed between its two loads. This also makes the job idempotent.
    """
    date_col = F.col("event_date")
    published_days = collect_distinct_dates(get_publication_cutoffs(runs_df))
    missed_logs = logs.where(
        date_col.between(start_date, end_date) & ~is_on_days(date_col, published_days)
    )
    with held(
        segment_totals(build_segment_activity(missed_logs)), "catch-up"
    ) as totals_df:
        days = collect_distinct_dates(totals_df)
        for name, table in tables.by_name().items():
            table.create()
            missing_days = days - collect_distinct_dates(table.read(days))
            table.append(
                REPORTS[name](totals_df.where(is_on_days(date_col, missing_days)))
            )
    return days


def restate(
    logs: Logs,
    tables: ReportTables,
    since: datetime,
    end_date: date = date.max,
    zone: str = "UTC",
) -> DataFrame:
    """Restate reports through `end_date`, a local date in `zone`, to include events inserted at or after `since`.

    Only days with new events are recomputed. Each is recomputed in full, because one late event can move
    a user to another segment, reducing a row's totals or deleting it. Returns the changes to the wide report.
    """
    new_events_df = (
        logs.where(F.col("inserted_at") >= timestamp_literal(since))
        .in_zone(zone)
        .events()
    )
    days = collect_distinct_dates(
        new_events_df.where(F.col("event_date") <= date_literal(end_date))
    )
    # The logs are partitioned by UTC date, and a local day can overlap the previous or next partition.
    padding_days = int(zone != "UTC")
    affected_logs = (
        logs.on_days(expand_days(days, padding_days, padding_days))
        .in_zone(zone)
        .on_days(days)
    )
    tables.create()
    with held(
        segment_totals(build_segment_activity(affected_logs)), "restatement"
    ) as totals_df:
        changes_df = Workspace(logs.spark, "changes").save(
            diff_reports(tables.wide.read(days), wide_report(totals_df))
        )
        for name, table in tables.by_name().items():
            table.replace_days(REPORTS[name](totals_df), days)
    return changes_df
