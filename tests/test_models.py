"""Evaluate models against simple baselines on holdout data and check for target leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.models import automation, queries, reviews
from daytally.models.factors import fit_user_factors
from daytally.models.fitted import LogisticClassifier, ClusterModel
from daytally.models.forecast import forecast_segments
from daytally.operators.activity import user_activity
from daytally.operators.reports import wide_report
from daytally.sources.dataset import read_logs, read_raw
from daytally.sources.logs import Logs
from daytally.statements import expand_references
from daytally.storage import Workspace
from tests.compare import collect_sorted_rows, run_sql
from tests.rows import DAY, action, at, create_logs, message, create_raw_df


def run_reference_sql(sql, data_dir, **dataframes):
    return collect_sorted_rows(run_sql(expand_references(sql), data_dir, **dataframes))


def write_modified_copy(spark, data_dir, output_dir, transform):
    for table in ("feed_actions", "message_actions"):
        transform(read_raw(spark, data_dir, table)).repartition(3).write.parquet(
            f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


RECENT_USERS_SQL = """
    SELECT user_id, count(*) FILTER (event_date BETWEEN '2024-01-29' AND '2024-02-11') = 0,
           count(*) FILTER (event_date BETWEEN '2024-01-15' AND '2024-01-28') AS days
    FROM $active_days GROUP BY ALL HAVING days > 0
"""

POST_HISTORY_SQL = """
    WITH events AS (SELECT * FROM $user_events WHERE post_id IS NOT NULL),
    history AS (SELECT * FROM events WHERE time < '2024-02-05'),
    liked AS (SELECT DISTINCT user_id, post_id FROM history WHERE action = 'like'),
    liked_later AS (SELECT DISTINCT user_id, post_id FROM events WHERE action = 'like' AND time >= '2024-02-05'),
    popularity AS (SELECT post_id, count(*) AS likers FROM liked GROUP BY ALL),
    candidates AS (
        SELECT user_id, unnest((SELECT list(post_id) FROM popularity)) AS post_id FROM liked GROUP BY user_id
        EXCEPT SELECT user_id, post_id FROM history
    ),
    by_popularity AS (
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY likers DESC, post_id) AS place, post_id
        FROM candidates JOIN popularity USING (post_id) QUALIFY place <= 10
    )
"""


def test_churn_beats_active_days_baseline(spark, medium_data):
    users, churned, probabilities = zip(
        *collect_sorted_rows(queries.churn_prediction(spark, medium_data))
    )
    expected_users, expected_churned, active_days = zip(
        *run_reference_sql(RECENT_USERS_SQL, medium_data)
    )
    assert (users, churned) == (expected_users, expected_churned)
    assert (
        area_under_roc(churned, probabilities)
        > area_under_roc(churned, -np.array(active_days)) + 0.03
    )


def test_churn_scores_edge_case_users(spark, awkward_data):
    predictions = collect_sorted_rows(queries.churn_prediction(spark, awkward_data))
    assert [row[:2] for row in predictions] == [
        row[:2] for row in run_reference_sql(RECENT_USERS_SQL, awkward_data)
    ]
    assert all(0 < row[2] < 1 for row in predictions)


def test_churn_has_no_leakage_from_future_events(spark, medium_data, tmp_path):
    history_dir = write_modified_copy(
        spark, medium_data, tmp_path, lambda df: df.where("time < '2024-01-29'")
    )
    scores = [
        collect_sorted_rows(queries.churn_prediction(spark, data_dir).drop("churned"))
        for data_dir in (medium_data, history_dir)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_clusters_converge_and_beat_quantile_baseline(spark, request, data):
    clusters_df = queries.engagement_clusters(spark, request.getfixturevalue(data))
    rows = np.array(collect_sorted_rows(clusters_df.drop("user_id")))
    points = np.log1p(rows[:, :-1])
    labels = rows[:, -1]
    assert set(labels) == set(range(5))
    distances = (
        (
            points[:, None]
            - [points[labels == cluster].mean(axis=0) for cluster in range(5)]
        )
        ** 2
    ).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    quantile_groups = np.array_split(points[points.sum(axis=1).argsort()], 5)
    baseline_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in quantile_groups
    )
    assert distances[np.arange(len(labels)), labels].sum() < baseline_inertia


def test_distinct_points_become_centroids_when_fewer_than_k(spark):
    assert ClusterModel.fit(spark.range(9), [F.col("id") % 2], count=5).centres == [
        [0.0],
        [1.0],
    ]


def test_single_class_classifier_predicts_after_save_and_load(spark, tmp_path):
    features = {"size": F.col("id")}
    LogisticClassifier.fit(spark.range(50), features, F.lit(0)).save(
        spark, f"{tmp_path}/model"
    )
    probabilities = collect_sorted_rows(
        spark.range(50).select(
            LogisticClassifier.load(spark, f"{tmp_path}/model").probability(features)
        )
    )
    assert all(0 < probability < 0.1 for (probability,) in probabilities)


def test_propensity_beats_base_rate(spark, medium_data):
    predictions = collect_sorted_rows(queries.like_propensity(spark, medium_data))
    sql = """
        SELECT user_id, post_id, count(*) FILTER (action = 'like') > 0 FROM $user_events WHERE post_id IS NOT NULL
        GROUP BY ALL HAVING min(time) FILTER (action = 'view') >= '2024-02-05'
    """
    assert [row[:3] for row in predictions] == run_reference_sql(sql, medium_data)
    liked, probabilities = np.array([row[2:] for row in predictions]).T
    assert log_loss(liked, probabilities) < log_loss(liked, liked.mean()) - 0.01


def test_propensity_has_no_leakage_from_future_likes(spark, medium_data, tmp_path):
    def drop_future_likes(df):
        return (
            df.where("time < '2024-02-05' OR action <> 'like'")
            if "action" in df.columns
            else df
        )

    filtered_dir = write_modified_copy(spark, medium_data, tmp_path, drop_future_likes)
    scores = [
        collect_sorted_rows(queries.like_propensity(spark, data_dir).drop("liked"))
        for data_dir in (medium_data, filtered_dir)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_recommends_full_list_of_unseen_posts_to_each_user_with_likes(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    recommendations = collect_sorted_rows(queries.post_recommendations(spark, data_dir))
    pairs = {(user, post) for user, _, post in recommendations}
    assert [row[:2] for row in recommendations] == run_reference_sql(
        f"{POST_HISTORY_SQL} SELECT user_id, place FROM by_popularity", data_dir
    )
    assert len(pairs) == len(recommendations) and pairs <= set(
        run_reference_sql(f"{POST_HISTORY_SQL} SELECT * FROM candidates", data_dir)
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium_data, tmp_path
):
    recommendations_df = queries.post_recommendations(spark, medium_data)
    hits_sql = (
        POST_HISTORY_SQL
        + "SELECT count(*) FROM {} JOIN liked_later USING (user_id, post_id)"
    )
    [(model_hits,)] = run_reference_sql(
        hits_sql.format("recommended"), medium_data, recommended=recommendations_df
    )
    [(baseline_hits,)] = run_reference_sql(
        hits_sql.format("by_popularity"), medium_data
    )
    assert model_hits > 1.5 * baseline_hits
    history_dir = write_modified_copy(
        spark, medium_data, tmp_path, lambda df: df.where("time < '2024-02-05'")
    )
    assert collect_sorted_rows(
        queries.post_recommendations(spark, history_dir)
    ) == collect_sorted_rows(recommendations_df)


def test_user_factors_stay_distinct_on_32_bit_hash_collision(spark):
    ids_by_hash = spark.range(2**40, 2**40 + 300_000 * 2**20, 2**20).groupBy(
        F.hash("id")
    )
    user_a, user_b = (
        ids_by_hash.agg(F.collect_list("id").alias("ids"))
        .where("size(ids) = 2")
        .first()
        .ids
    )
    cohorts = [[user_a, *range(10)], [user_b, *range(10, 20)]]
    likes = [
        (user, 100 * cohort + post)
        for cohort, users in enumerate(cohorts)
        for user in users
        for post in range(5)
    ]
    factors = dict(
        collect_sorted_rows(
            fit_user_factors(
                spark.createDataFrame(likes, "user_id long, post_id long"),
                Workspace(spark, "test"),
                1,
            )
        )
    )
    assert factors[0] == factors[user_a] != factors[user_b] == factors[10]


def test_saved_model_scores_new_data_without_retraining(
    spark, small_data, awkward_data, tmp_path, monkeypatch
):
    expected = collect_sorted_rows(
        queries.engagement_clusters(spark, small_data, model=f"{tmp_path}/model")
    )
    monkeypatch.delattr(ClusterModel, "fit")
    assert (
        collect_sorted_rows(
            queries.engagement_clusters(spark, small_data, model=f"{tmp_path}/model")
        )
        == expected
    )
    assert (
        queries.engagement_clusters(
            spark, awkward_data, model=f"{tmp_path}/model"
        ).count()
        > 0
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    sql = """
        SELECT event_date, gender, age, if(service = 'feed', action || 's', 'messages_sent'), count(*)
        FROM $labelled_events WHERE action IN ('like', 'view') OR receiver_id IS NOT NULL GROUP BY ALL
    """
    counts = {row[:-1]: row[-1] for row in run_reference_sql(sql, medium_data)}
    error = naive_error = 0
    for day, *series, actual, forecast in collect_sorted_rows(
        queries.segment_forecast(spark, medium_data)
    ):
        assert actual == counts.get((day, *series), 0) and forecast >= 0
        error += abs(actual - forecast)
        naive_error += abs(actual - counts.get((day - timedelta(days=7), *series), 0))
    assert 0 < error < naive_error


def test_forecast_is_exact_for_stable_weekly_seasonality(spark):
    feed = [
        action(at("12:00", day), None, gender=None, age=None)
        for day in range(14)
        for _ in range(day % 7)
    ]
    forecast = collect_sorted_rows(
        forecast_segments(
            create_logs(spark, [*feed, action(None, 1)]), DAY, date(2024, 1, 28)
        )
    )
    assert {row[1:5] for row in forecast} == {("female", "60+", "views", 0)}
    assert [row[-1] for row in forecast] == pytest.approx(range(7))


def test_forecast_is_robust_to_one_day_spike_of_duplicates(spark):
    feed = [
        action(at("12:00", day), 1)
        for day in range(28)
        for _ in range(20_000 if day == 17 else 100)
    ]
    forecast = collect_sorted_rows(
        forecast_segments(create_logs(spark, feed), DAY, DAY + timedelta(days=27))
    )
    assert [row[-1] for row in forecast] == pytest.approx([100] * 7, rel=0.2)


def test_age_imputation_beats_majority_class_baseline_without_leakage(
    spark, large_data, tmp_path
):
    users = collect_sorted_rows(queries.age_band_imputation(spark, large_data))
    known, predicted = np.array(
        [row[1:] for row in users if row[0] % 5 == 0 and row[1]]
    ).T
    assert (
        np.mean(known == predicted)
        > max(np.mean(known == band) for band in set(known)) + 0.1
    )

    masked_age = F.expr("if(user_id % 5 = 0, 99, age)")
    masked_dir = write_modified_copy(
        spark, large_data, tmp_path, lambda df: df.withColumn("age", masked_age)
    )
    assert collect_sorted_rows(
        queries.age_band_imputation(spark, masked_dir).drop("known_band")
    ) == [row[::2] for row in users]


def test_age_imputation_covers_all_edge_case_users(spark, awkward_data):
    users = collect_sorted_rows(queries.age_band_imputation(spark, awkward_data))
    sql = """
        SELECT user_id, band
        FROM (SELECT user_id, max(age) FILTER (age BETWEEN 0 AND 120) AS age FROM $stacked_events GROUP BY ALL)
        LEFT JOIN $age_band USING (age) WHERE user_id IS NOT NULL
    """
    assert [row[:2] for row in users] == run_reference_sql(sql, awkward_data)
    assert all(row[2] for row in users)


def test_flags_injected_scripted_and_shared_accounts(spark, medium_data, tmp_path):
    spam_messages = [
        message(at("12:00") + timedelta(seconds=index), -1, 1000 + index)
        for index in range(60)
    ]
    kiosk_events = [
        action(at("00:00") + timedelta(seconds=second), -2)
        for second in random.Random(1).sample(range(270_000), 900)
    ]
    polling_events = [
        action(at("00:00") + timedelta(minutes=30 * index), -3) for index in range(480)
    ]
    scheduled_events = [
        action(at("07:00", day) + timedelta(minutes=20 * index), -4)
        for day in range(10)
        for index in range(6)
    ]
    family_events = [
        action(
            at("18:00", day) + timedelta(minutes=index**2),
            -5,
            os=("iOS", "Web", "Android")[index % 3],
            age=20 + index,
        )
        for day in range(10)
        for index in range(8)
    ]
    feed = [
        *kiosk_events,
        *polling_events,
        *scheduled_events,
        *family_events,
        action(None, None),
    ]
    injected_logs = create_logs(spark, feed, spam_messages)
    base_logs = read_logs(spark, medium_data)
    logs = Logs(
        base_logs.feed.union(injected_logs.feed),
        base_logs.messages.union(injected_logs.messages),
    )

    signals_df = automation.compute_account_signals(logs)
    automation.train_automation(signals_df, f"{tmp_path}/model")
    verdicts = dict(
        collect_sorted_rows(
            automation.flag_accounts(signals_df, f"{tmp_path}/model").select(
                "user_id", "verdict"
            )
        )
    )
    assert [verdicts[-number] for number in range(1, 6)] == [
        "script",
        "shared",
        "script",
        "script",
        "shared",
    ]
    assert np.mean([verdict == "ordinary" for verdict in verdicts.values()]) > 0.97


def test_review_verdict_requires_majority_of_valid_decisions(spark):
    decisions_by_user = {
        1: ["Script ", "script", "ordinary"],
        2: ["shared", "ordinary"],
        3: ["unsure", None, "", "shared"],
        None: ["script"],
    }
    rows = [
        (0, user, at("12:00"), decision)
        for user, decisions in decisions_by_user.items()
        for decision in decisions
    ]
    assert collect_sorted_rows(
        reviews.get_majority_verdicts(create_raw_df(spark, "account_reviews", rows))
    ) == [(1, "script"), (3, "shared")]


def test_model_trained_on_pilot_reviews_generalizes_to_main_logs(spark, large_data):
    reviewed = collect_sorted_rows(
        queries.account_review_queue(spark, large_data)
        .dropna()
        .select("reviewed_as", "misuse_probability")
    )
    assert (
        area_under_roc(
            [verdict != "ordinary" for verdict, _ in reviewed],
            [probability for _, probability in reviewed],
        )
        > 0.75
    )


def test_keeps_sent_messages_of_user_who_receives_only_from_flagged_account(spark):
    messages = [
        message(at("09:00"), 9, 1, os="Web"),
        message(at("10:00"), 1, 9),
        message(at("11:00"), 1, 2),
    ]
    logs = create_logs(
        spark, [action(at("08:00"), 1), action(at("08:00"), 9, os="Web")], messages
    )
    organic_logs = automation.exclude_flagged_accounts(
        logs,
        spark.sql(
            "FROM VALUES (9L, 'script'), (1L, 'ordinary') AS given(user_id, verdict)"
        ),
    )
    assert collect_sorted_rows(wide_report(user_activity(organic_logs))) == [
        (DAY, "male", "iOS", "25-30", 0, 1, 2, 2, 0, 0)
    ]
