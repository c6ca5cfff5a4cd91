"""Erase users from the stored logs, on request or under a retention policy."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.dates import timestamp_literal, expand_days
from daytally.operators.activity import build_segment_activity
from daytally.operators.joins import HotKeys
from daytally.operators.reports import collect_distinct_dates
from daytally.plans.landing import read_landed_logs, get_landed_tables
from daytally.plans.targets import ReportTables
from daytally.sources.logs import Logs
from daytally.storage import Workspace


def find_dormant_users(logs: Logs, since: datetime) -> DataFrame:
    """Return users whose last event in either service was before `since`. Received messages do not count."""
    last_seen_df = (
        logs.user_events().groupBy("user_id").agg(F.max("time").alias("last_seen"))
    )
    return last_seen_df.where(F.col("last_seen") < timestamp_literal(since)).select(
        "user_id"
    )


def erase_users(
    users_df: DataFrame, log_dir: str, tables: ReportTables, zone: str = "UTC"
) -> DataFrame:
    """Delete the given users' rows from the landed logs, and null out their `receiver_id` in the remaining rows.

    Only date partitions that reference these users are rewritten, and their reports are restated from the remaining
    rows using local dates in `zone`. Reports are written first, so rerunning completes an interrupted erasure.
    `users_df` may be of any size. Returns `rows_deleted` and `rows_blanked` per affected `service` and `event_date`.
    """
    spark = users_df.sparkSession
    is_deleted = F.col("deleted")
    is_redacted = F.col("blanked")
    with Workspace(spark, "erasure") as workspace:
        user_ids_df = workspace.save(
            schemas.enforce_schema(users_df, schemas.counts("user_id"), "list of users")
            .dropna()
            .distinct()
        )
        flagged_logs = read_landed_logs(spark, log_dir).map(
            lambda log_df: _with_erasure_flags(log_df, user_ids_df)
        )
        matched_logs = flagged_logs.where(is_deleted | is_redacted).map(
            lambda log_df: workspace.save(
                log_df.select("event_date", "time", is_deleted)
            )
        )
        count_exprs = F.count_if(is_deleted).alias("rows_deleted"), F.count_if(
            ~is_deleted
        ).alias("rows_blanked")
        summary_df = Workspace(spark, "erased").save(
            matched_logs.events().groupBy("service", "event_date").agg(*count_exprs)
        )

        report_days = collect_distinct_dates(
            matched_logs.dated().in_zone(zone).events()
        )
        padding_days = int(zone != "UTC")
        affected_logs = flagged_logs.on_days(
            expand_days(report_days, padding_days, padding_days)
            | collect_distinct_dates(summary_df)
        )
        retained_logs = affected_logs.where(~is_deleted).map(workspace.save)
        tables.replace_days(
            build_segment_activity(retained_logs.in_zone(zone)), report_days
        )
        landed_tables = get_landed_tables(spark, log_dir)
        for service, retained_df in (
            ("feed", retained_logs.feed),
            ("message", retained_logs.messages),
        ):
            landed_tables[service].replace_days(
                retained_df,
                collect_distinct_dates(summary_df.where(F.col("service") == service)),
            )
    return summary_df


def _with_erasure_flags(log_df: DataFrame, user_ids_df: DataFrame) -> DataFrame:
    """Flag `user_id` matches as `deleted`, and null out `receiver_id` matches and flag them as `blanked`."""

    def with_flag(df: DataFrame, join_key: str, flag_col: str) -> DataFrame:
        flags_df = user_ids_df.toDF(join_key).withColumn(flag_col, F.lit(True))
        return (
            HotKeys(log_df, join_key)
            .join(df, flags_df, join_key, "left")
            .fillna({flag_col: False})
        )

    flagged_df = with_flag(log_df, "user_id", "deleted")
    if "receiver_id" not in log_df.columns:
        return flagged_df.withColumn("blanked", F.lit(False))
    flagged_df = with_flag(flagged_df, "receiver_id", "blanked")
    return flagged_df.withColumn(
        "receiver_id", F.when(~F.col("blanked"), F.col("receiver_id"))
    )
