"""Check that no single task processes all rows of a hot key, even when no table is small enough to broadcast."""

import pytest

from daytally.graph.components import connected_components
from daytally.graph.links import contacts
from daytally.graph.suggestions import suggest_contacts
from daytally.models import ages, propensity, recommendations
from daytally.sources.logs import Logs
from tests.compare import collect_sorted_rows
from tests.metering import tasks_of
from tests.rows import RUN_DATE

HOT_ROWS = 20_000

# Scale adaptive query execution (AQE) thresholds down from cluster sizes to fit the small test data.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def logs(spark):
    """Yield skewed logs with the `SETTINGS` Spark config applied.

    User -1 likes every post and everyone likes post -1. Users -1 and -2 exchange messages with everyone.
    """
    common_columns = [
        "timestamp_ntz'2024-01-15 12:00' AS time",
        "1 AS gender",
        "'iOS' AS os",
        "30 AS age",
        "'like' AS action",
    ]
    feed_df = spark.range(HOT_ROWS).selectExpr(
        "stack(2, -1L, id, id, -1L) AS (user_id, post_id)", *common_columns
    )
    pairs_expr = (
        "stack(4, -1L, id, id, -1L, -2L, id, id, -2L) AS (user_id, receiver_id)"
    )
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield Logs.checked(
        feed_df, spark.range(HOT_ROWS).selectExpr(pairs_expr, *common_columns)
    )
    for key in SETTINGS:
        spark.conf.unset(key)


def recommended(logs, model):
    recommendations.train_recommender(logs.feed, RUN_DATE, model, groups=2)
    return recommendations.recommend(logs.feed, RUN_DATE, model)


def propensities(logs, model):
    propensity.train_propensity(logs.feed, RUN_DATE, model)
    return propensity.score_propensity(propensity.get_viewed_pairs(logs.feed), model)


JOBS = {
    "recommendations": recommended,
    "propensity": propensities,
    "ages": lambda logs, _: ages.age_evidence(logs),
    "components": lambda logs, _: connected_components(contacts(logs.messages)),
    "suggestions": lambda logs, _: suggest_contacts(logs.messages, limit=1),
}


@pytest.mark.parametrize("name", JOBS)
def test_hot_key_rows_are_distributed_across_tasks(spark, logs, tmp_path, name):
    with tasks_of(spark) as tasks:
        JOBS[name](logs, f"{tmp_path}/model").write.format("noop").mode(
            "overwrite"
        ).save()
    assert 0 < max(task.rows_from_shuffle for task in tasks) < HOT_ROWS


@pytest.fixture
def no_skew_handling(spark):
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")


def test_components_handle_src_and_dst_skew_without_aqe_skew_join(
    spark, logs, no_skew_handling
):
    hub_edges_df = spark.range(HOT_ROWS).selectExpr(
        "stack(2, -1L, id, id, -2L) AS (src, dst)"
    )
    with tasks_of(spark) as tasks:
        sizes = collect_sorted_rows(
            connected_components(hub_edges_df)
            .groupBy("component_id", "component_size")
            .count()
        )
    assert sizes == [(-2, HOT_ROWS + 2, HOT_ROWS + 2)]
    assert max(task.rows_from_shuffle for task in tasks) < HOT_ROWS / 2
