"""Check that estimates match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.estimates import distribution, panel, queries, reach
from daytally.sources.dataset import read_logs
from daytally.sources.logs import Logs, feed_log
from daytally.statements import expand_references
from tests.compare import collect_sorted_rows, run_sql
from tests.rows import create_logs


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(sql, data_dir, **dataframes):
    return collect_sorted_rows(run_sql(expand_references(sql), data_dir, **dataframes))


@pytest.fixture
def crowd(spark):
    """Return logs that far exceed sketch capacity: 200,000 users on each of two days, with 50% overlap."""
    feed_df = spark.range(400_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id DIV 200000) AS time",
        "id - 100000 * (id DIV 200000) AS user_id",
        "'view' AS action",
        "1 AS gender",
        "'iOS' AS os",
        "30 AS age",
    )
    return Logs(feed_log(feed_df), create_logs(spark).messages)


def test_segment_reach(spark, data):
    expected = run_reference_sql(
        """
        SELECT grain, date_trunc(grain, event_date)::DATE, metric, metric_value, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM $sliced_events)
        GROUP BY ALL
        """,
        data,
    )
    estimated = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(queries.approx_segment_reach(spark, data))
    }
    assert estimated == pytest.approx(
        {row[:-1]: row[-1] for row in expected}, rel=0.03, abs=2
    )


def test_audience_overlap(spark, data):
    expected = run_reference_sql(
        """
        WITH days AS (SELECT event_date AS day, list(user_id) AS users FROM $active_days GROUP BY ALL)
        SELECT a.day, b.day, len(list_intersect(a.users, b.users)), list_unique(a.users || b.users)
        FROM days a JOIN days b ON b.day - a.day BETWEEN 1 AND 28
        """,
        data,
    )
    assert collect_sorted_rows(queries.approx_audience_overlap(spark, data)) == expected


@pytest.mark.parametrize(
    ("store", "estimate"),
    [
        (reach.store_segment_sketches, reach.segment_reach),
        (reach.store_audience_sketches, reach.audience_overlap),
    ],
)
def test_incremental_loads_merge_into_daily_sketches(crowd, tmp_path, store, estimate):
    sampled_logs = crowd.where("user_id % 1000 < 2")
    for remainder in (0, 1, 0):
        sketches_df = store(
            sampled_logs.where(f"user_id % 2 = {remainder}"), f"{tmp_path}/parts"
        )
    assert collect_sorted_rows(estimate(sketches_df)) == collect_sorted_rows(
        estimate(store(sampled_logs, f"{tmp_path}/whole"))
    )


def test_saturated_sketches_stay_within_size_and_error_bounds(crowd, tmp_path):
    segments_df = reach.store_segment_sketches(crowd, f"{tmp_path}/segments")
    audiences_df = reach.store_audience_sketches(crowd, f"{tmp_path}/audiences")
    for row in reach.segment_reach(segments_df).collect():
        assert row.users == pytest.approx(
            200_000 if row.grain == "day" else 300_000, rel=0.03
        )
    assert reach.audience_overlap(audiences_df).first()[2:] == pytest.approx(
        (100_000, 300_000), abs=9000
    )
    assert all(
        len(row.sketch) < 260_000
        for row in segments_df.collect() + audiences_df.collect()
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    sql = "SELECT date_trunc('week', event_date)::DATE, measure, list(amount) FROM $positive_amounts GROUP BY ALL"
    amounts = {
        (week, measure): np.array(values)
        for week, measure, values in run_reference_sql(sql, data)
    }
    estimated = collect_sorted_rows(queries.approx_measure_quantiles(spark, data))
    assert [row[:3] for row in estimated] == [
        (*key, p) for key in amounts for p in (25, 50, 75, 90, 99)
    ]
    for week, measure, percentile, amount in estimated:
        values = amounts[week, measure]
        assert amount in values
        assert (
            100 * np.mean(values < amount) - 0.5
            <= percentile
            <= 100 * np.mean(values <= amount) + 0.5
        )


def test_heavy_hitters(spark, data):
    exact_counts = run_reference_sql(
        """
        SELECT role, id, count(*), (sum(count(*)) OVER (PARTITION BY role))::BIGINT
        FROM (
            SELECT user_id AS feed_user, post_id AS post FROM feed_actions
            UNION ALL BY NAME SELECT user_id AS sender, reciever_id AS receiver FROM message_actions
        ) UNPIVOT (id FOR role IN (feed_user, post, sender, receiver))
        GROUP BY role, id
        """,
        data,
    )
    estimated = {
        (role, key): count
        for role, key, count in collect_sorted_rows(
            queries.approx_heavy_hitters(spark, data)
        )
    }
    assert estimated and estimated.keys() <= {row[:2] for row in exact_counts}
    for role, key, count, total in exact_counts:
        if (role, key) in estimated:
            assert (
                count >= 0.004 * total
                and abs(estimated[role, key] - count) <= 0.001 * total
            )
        else:
            assert count < 0.005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(crowd):
    skewed_user_id = F.expr(
        "CASE WHEN user_id % 200 = 0 THEN -1 WHEN user_id % 256 = 1 THEN -2 ELSE user_id END"
    )
    feed_df = crowd.feed.withColumns(
        {"user_id": skewed_user_id, "post_id": F.lit(None).cast("bigint")}
    )
    [(role, key, count)] = collect_sorted_rows(
        distribution.find_heavy_hitters(Logs(feed_df, crowd.messages))
    )
    assert (role, key) == ("feed_user", -1) and count == pytest.approx(2000, abs=200)


def test_confidence_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, data
):
    segments = defaultdict(list)
    sql = """
        SELECT gender, age, user_id, count(*) FILTER (action = 'like'), count(*) FILTER (action = 'view') AS views
        FROM $labelled_events WHERE user_id IS NOT NULL GROUP BY ALL HAVING views > 0
    """
    for gender, age, _, likes, views in run_reference_sql(sql, data):
        segments[gender, age].append((likes, views))

    intervals = collect_sorted_rows(queries.like_rate_intervals(spark, data))
    assert intervals == collect_sorted_rows(queries.like_rate_intervals(spark, data))
    assert [row[:2] for row in intervals] == list(segments)
    for gender, age, num_users, rate, low, high in intervals:
        likes, views = np.array(segments[gender, age]).T
        assert (num_users, rate) == (len(likes), likes.sum() / views.sum())
        if num_users < 30:
            assert low is None and high is None
            continue
        sample_indices = np.random.default_rng(0).integers(
            num_users, size=(10_000, num_users)
        )
        bounds = np.percentile(
            likes[sample_indices].sum(axis=1) / views[sample_indices].sum(axis=1),
            [2.5, 97.5],
        )
        assert [low, high] == pytest.approx(bounds, abs=0.15 * np.ptp(bounds))


def test_panel_is_ten_percent_stratified_sample_with_full_histories(
    spark, data, tmp_path
):
    logs = read_logs(spark, data)
    panel_rows = panel.write_panel(logs, str(tmp_path)).collect()
    sql = """
        SELECT user_id, band
        FROM (SELECT user_id, max(age) AS oldest FROM $stacked_events WHERE user_id IS NOT NULL GROUP BY ALL)
        JOIN $age_band ON oldest IS NOT DISTINCT FROM age
    """
    bands = dict(run_reference_sql(sql, data))
    band_sizes = Counter(bands.values())
    quotas = {band: math.ceil(size / 10) for band, size in band_sizes.items()}
    assert Counter(row.age for row in panel_rows) == quotas
    assert all(
        row.age == bands[row.user_id]
        and row.weight == band_sizes[row.age] / quotas[row.age]
        for row in panel_rows
    )
    for service, log_df in (("feed", logs.feed), ("message", logs.messages)):
        history = collect_sorted_rows(
            log_df.where(F.col("user_id").isin([row.user_id for row in panel_rows]))
        )
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{service}")) == history
        )
        assert sum(row[f"{service}_rows"] for row in panel_rows) == len(history)


def test_panel_is_uniform_and_ignores_row_order_and_duplicates(crowd):
    sampled_users = collect_sorted_rows(
        panel.sample_user_panel(crowd).select("user_id")
    )
    shuffled_logs = crowd.map(lambda df: df.union(df).repartition(5))
    assert (
        collect_sorted_rows(panel.sample_user_panel(shuffled_logs).select("user_id"))
        == sampled_users
    )
    assert np.mean(np.array(sampled_users) < 150_000) == pytest.approx(0.5, abs=0.02)
