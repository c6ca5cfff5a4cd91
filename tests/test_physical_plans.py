"""Check the physical plan properties that let the jobs scale to large and skewed data."""

import re

import pytest

from daytally.catalogue import discover_queries
from daytally.operators.activity import build_segment_activity
from daytally.plans.landing import land_logs
from daytally.sources.dataset import read_logs
from tests.rows import DAY, RUN_DATE, action, at, create_logs

QUERIES = discover_queries()
DECLARATIVE_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1]
    in ("sources", "functions", "operators", "analytics")
]


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield explain
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_unbounded_broadcasts(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert ("BroadcastExchange" in plan) == (
        name in ("reports_as_published", "late_arrival_audit")
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_date_filter_pushdown_and_column_pruning_apply_to_every_scan(
    spark, small_data, plan_of, zone
):
    plan = plan_of(
        build_segment_activity(read_logs(spark, small_data).on_day(DAY, zone))
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(time," in scan and "LessThan(time," in scan
        assert "post_id" not in scan and "inserted_at" not in scan


def test_local_date_range_prunes_landed_log_partitions(spark, tmp_path, plan_of):
    landed_logs = land_logs(create_logs(spark, [action(at("12:00"), 1)]), str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-01-14[^]]*<= 2024-01-16",
        plan_of(landed_logs.between(DAY, RUN_DATE, "Asia/Kolkata").feed),
    )


@pytest.mark.parametrize("name", ["top_users_by_measure", "top_posts_daily"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_data, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(QUERIES[name](spark, small_data))
    )


def test_segment_activity_has_same_shuffle_count_as_user_activity(
    spark, small_data, plan_of
):
    segment_plan = plan_of(build_segment_activity(read_logs(spark, small_data)))
    assert segment_plan.count("Exchange") == plan_of(
        QUERIES["user_activity"](spark, small_data)
    ).count("Exchange")


def test_per_user_measures_scan_each_log_once_without_joins(spark, small_data, plan_of):
    plan = plan_of(QUERIES["service_overlap"](spark, small_data))
    assert plan.count("FileScan") == 2 and "Join" not in plan
