"""Helpers for building small event logs in tests."""

from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from daytally.sources.logs import Logs
from tests.awkward import SCHEMAS

DAY = date(2024, 1, 15)
RUN_DATE = date(2024, 1, 16)


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return the timestamp for `time_of_day` on `DAY`, offset by `days`."""
    return datetime.fromisoformat(f"{DAY} {time_of_day}") + timedelta(days=days)


def action(
    time, user, kind="view", gender=1, os="iOS", age=30, post=1, inserted=None
) -> tuple:
    return time, user, kind, gender, os, age, post, inserted or time or at("00:00")


def message(time, sender, receiver, gender=1, os="iOS", age=30, inserted=None) -> tuple:
    return time, sender, receiver, gender, os, age, inserted or time or at("00:00")


def create_raw_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    schema = SCHEMAS[table]
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(
        data, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def create_logs(spark: SparkSession, feed=(), messages=()) -> Logs:
    return Logs.checked(
        create_raw_df(spark, "feed_actions", feed),
        create_raw_df(spark, "message_actions", messages),
    )


def create_lines_df(
    spark: SparkSession, lines: list[str], file_name: str = "delivery"
) -> DataFrame:
    return create_raw_df(
        spark,
        "feed_export",
        [(index, file_name, line) for index, line in enumerate(lines)],
    )
