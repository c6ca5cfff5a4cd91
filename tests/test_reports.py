from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytally.functions.labels import gender_label
from daytally.operators import activity, reports
from daytally.schemas import ATTRIBUTES, LONG_REPORT, WIDE_REPORT
from daytally.sources.dataset import read_logs
from tests import worked_day
from tests.compare import sort_rows, collect_sorted_rows
from tests.rows import DAY, action, at, create_logs, message

NOON = at("12:00")


@pytest.fixture
def day(spark):
    return create_logs(spark, worked_day.FEED, worked_day.MESSAGES).on_day(DAY)


def test_sample_day_matches_expected_results(day):
    activity_df = activity.user_activity(day)
    assert (
        collect_sorted_rows(activity.message_activity(day.messages))
        == worked_day.EXPECTED_MESSAGE_ACTIVITY
    )
    assert collect_sorted_rows(activity_df) == worked_day.EXPECTED_USER_ACTIVITY
    assert (
        collect_sorted_rows(reports.wide_report(activity_df))
        == worked_day.EXPECTED_WIDE_REPORT
    )
    assert (
        collect_sorted_rows(reports.long_report(activity_df))
        == worked_day.EXPECTED_LONG_REPORT
    )


def test_reports_match_declared_schemas(day):
    activity_df = activity.user_activity(day)
    assert (
        reports.wide_report(activity_df).schema.simpleString()
        == WIDE_REPORT.simpleString()
    )
    assert (
        reports.long_report(activity_df).schema.simpleString()
        == LONG_REPORT.simpleString()
    )


@pytest.mark.parametrize(
    ("how", "users"),
    [
        ("inner", {1, 2, 5}),
        ("left", {1, 2, 3, 5}),
        ("right", {1, 2, 4, 5}),
        ("full", {1, 2, 3, 4, 5}),
    ],
)
def test_join_type_controls_inclusion_of_send_only_and_receive_only_users(
    day, how, users
):
    assert {
        row.user_id for row in activity.message_activity(day.messages, how).collect()
    } == users


def test_null_feed_attributes_fall_back_to_message_log_per_column(spark):
    logs = create_logs(
        spark,
        [action(NOON, 1, "view", 1, None, 30)],
        [message(NOON, 1, 1, 0, "iOS", 31)],
    )
    assert collect_sorted_rows(activity.user_activity(logs)) == [
        (DAY, "male", "iOS", "25-30", 0, 1, 1, 1, 1, 1)
    ]


def test_two_devices_per_service_fan_out_to_four_rows(spark):
    os_names = ("iOS", "Web")
    logs = create_logs(
        spark,
        [action(NOON, 1, os=os) for os in os_names],
        [message(NOON, 1, 1, os=os) for os in os_names],
    )
    assert activity.user_activity(logs).count() == 4


@pytest.mark.parametrize("how", ["inner", "full"])
def test_segment_activity_totals_match_user_activity(spark, awkward_data, how):
    logs = read_logs(spark, awkward_data)
    custom_labels = {
        "os": F.coalesce(F.lower("os"), F.lit("?")),
        "age": F.when(~F.col("age").eqNullSafe(30), "not 30"),
    }
    for labels in (None, custom_labels):
        expected = collect_sorted_rows(
            reports.segment_totals(activity.user_activity(logs, how, labels))
        )
        assert (
            collect_sorted_rows(
                reports.segment_totals(
                    activity.build_segment_activity(logs, how, labels)
                )
            )
            == expected
        )


def test_user_with_many_attribute_variants_is_aggregated_without_join_fan_out(spark):
    logs = create_logs(spark, [action(NOON, 1)], [message(NOON, 1, 1)]).map(
        lambda df: df.withColumn(
            "age", F.explode(F.sequence(F.lit(61), F.lit(100_060)))
        )
    )
    assert collect_sorted_rows(
        activity.build_segment_activity(logs).select("views", "messages_received")
    ) == [(10**10, 10**15)]


def test_messages_with_null_sender_or_receiver_are_joined_but_not_counted(spark):
    logs = create_logs(spark, messages=[message(NOON, 1, None), message(NOON, None, 1)])
    assert collect_sorted_rows(activity.message_activity(logs.messages)) == [
        (DAY, 1, 1, "iOS", 30, 0, 0, 0, 0)
    ]


def test_labels_and_counted_actions_are_configurable(day):
    relabelled_df = activity.user_activity(
        day, labels={"gender": gender_label(F.col("gender"), fallback="unknown")}
    )
    assert collect_sorted_rows(relabelled_df.groupBy("gender").count()) == [
        ("female", 2),
        ("male", 3),
        ("unknown", 2),
    ]
    assert collect_sorted_rows(
        activity.feed_activity(day.feed, {"shares": "share"}).agg(F.sum("shares"))
    ) == [(1,)]


def test_summarize_by_dimension_accepts_named_expressions(day):
    merged_df = activity.merged_activity(day)
    summary_df = reports.summarize_by_dimension(merged_df, F.col("age") >= 18, "adult")
    assert collect_sorted_rows(
        summary_df.select("metric", "metric_value", "views")
    ) == [("adult", "false", 2), ("adult", "true", 2)]
    with pytest.raises(ValueError, match="needs a name"):
        reports.summarize_by_dimension(merged_df, F.col("age") >= 18)


_times = st.sampled_from([None, at("00:00"), at("23:59:59.999999"), at("00:00", 1)])
_users = st.none() | st.integers(0, 3)
_attributes = (
    st.none() | st.integers(0, 2),
    st.sampled_from(["iOS", "Web", ""]),
    st.none() | st.integers(-1, 70),
)
_actions = st.sampled_from(["view", "like", "hide", None])
_feeds = st.lists(st.builds(action, _times, _users, _actions, *_attributes), min_size=5)
_messages = st.lists(
    st.builds(message, _times, _users, _users, *_attributes), min_size=5
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(_feeds, _messages)
def test_wide_and_long_reports_are_consistent(spark, feed, messages):
    activity_df = activity.user_activity(create_logs(spark, feed, messages))
    wide_rows = collect_sorted_rows(reports.wide_report(activity_df))
    long_rows = collect_sorted_rows(reports.long_report(activity_df))
    assert long_rows == collect_sorted_rows(
        reports.union_by_name(
            reports.summarize_by_dimension(activity_df, name) for name in ATTRIBUTES
        )
    )
    for name in ATTRIBUTES:
        for measure_index in range(-6, 0):
            assert sum(
                row[measure_index] for row in long_rows if row[1] == name
            ) == sum(row[measure_index] for row in wide_rows)
    assert all(row[-3] <= row[-4] and row[-1] <= row[-2] for row in wide_rows)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(_feeds, _messages)
def test_multi_day_report_equals_union_of_daily_reports(spark, feed, messages):
    def collect_wide_report(logs):
        return collect_sorted_rows(reports.wide_report(activity.user_activity(logs)))

    logs = create_logs(spark, feed, messages)
    daily_rows = collect_wide_report(logs.on_day(DAY)) + collect_wide_report(
        logs.on_day(DAY + timedelta(days=1))
    )
    assert collect_wide_report(logs.map(lambda df: df.repartition(3))) == sort_rows(
        daily_rows
    )
