from datetime import datetime

import pytest
from pyspark.sql import functions as F

from daytally.operators.activity import feed_activity, message_activity
from daytally.schemas import SchemaError
from daytally.sources.logs import Logs, feed_log
from tests import worked_day
from tests.compare import collect_sorted_rows
from tests.rows import DAY, action, at, create_logs, create_raw_df


@pytest.fixture
def feed(spark):
    return create_raw_df(spark, "feed_actions", worked_day.FEED)


@pytest.fixture
def messages(spark):
    return create_raw_df(spark, "message_actions", worked_day.MESSAGES)


def test_schema_error_lists_all_invalid_columns(feed):
    with pytest.raises(
        SchemaError, match="feed log: os is missing; age is double, not int"
    ):
        feed_log(feed.drop("os").withColumn("age", F.col("age").cast("double")))


def test_columns_unused_by_reports_are_optional(feed):
    log_df = feed_log(
        feed.drop("post_id", "inserted_at").withColumn("city", F.lit("x"))
    )
    assert log_df.columns == [
        "time",
        "user_id",
        "action",
        "gender",
        "os",
        "age",
        "event_date",
    ]


def test_accepts_narrow_integers_and_timezone_aware_timestamps(feed):
    tz_aware_time = F.lit("2024-01-14 22:00:00-03:00").cast("timestamp")
    log_df = feed_log(
        feed.limit(1).withColumns(
            {"time": tz_aware_time, "user_id": F.col("user_id").cast("short")}
        )
    )
    assert dict(log_df.dtypes)["user_id"] == "bigint"
    assert collect_sorted_rows(log_df.select("time", "event_date")) == [
        (datetime(2024, 1, 15, 1), DAY)
    ]


def test_local_day_spans_two_utc_days(spark):
    times = [at("18:29:59", -1), at("18:30", -1), at("18:29:59"), at("18:30")]
    day_logs = create_logs(spark, [action(time, 1) for time in times]).on_day(
        DAY, "Asia/Kolkata"
    )
    assert collect_sorted_rows(day_logs.feed.select("time", "event_date")) == [
        (times[1], DAY),
        (times[2], DAY),
    ]


def test_file_and_catalog_sources_return_same_logs(spark, feed, messages, tmp_path):
    for name, df in (("feed", feed), ("messages", messages)):
        df.write.orc(str(tmp_path / name))
        df.createOrReplaceTempView(f"raw_{name}")
    expected = collect_sorted_rows(Logs.checked(feed, messages).events())
    assert (
        collect_sorted_rows(
            Logs.from_files(
                spark, f"{tmp_path}/feed", f"{tmp_path}/messages", "orc"
            ).events()
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            Logs.from_catalog(spark, "raw_feed", "raw_messages").events()
        )
        == expected
    )


def test_sql_accepts_named_parameters(feed, messages):
    count_df = Logs.checked(feed, messages).sql(
        "SELECT count(*) FROM {messages} WHERE user_id = :user", {"user": 1}
    )
    assert collect_sorted_rows(count_df) == [(3,)]
