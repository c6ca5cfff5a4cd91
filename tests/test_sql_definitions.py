"""Test queries that can be expressed in SQL against their reference definitions in DuckDB."""

import pytest

from daytally.catalogue import discover_queries
from daytally.operators import ordered
from daytally.operators.joins import HotKeys
from daytally.statements import get_statement
from tests.compare import assert_matches_sql

QUERIES = discover_queries()

SQL_DEFINITION_NAMES = {
    "append_to_table": "long_report",
    "cast_measures": "segment_totals",
    "coalesce_attributes": "merged_activity",
    "join_sent_received": "message_activity",
    "sum_by_keys": "wide_report",
    "union_all": "long_report",
}

# Estimates and models are tested against error bounds and held-out outcomes instead.
QUERIES_WITH_SQL = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] not in ("estimates", "models")
]


@pytest.mark.parametrize(
    "name",
    [
        "user_attribute_history",
        "like_attribution",
        "reply_times",
        "segment_message_matrix",
    ],
)
def test_ordered_queries_match_sql_with_many_hot_keys(
    spark, awkward_data, monkeypatch, name
):
    captured_hot_keys = []

    def make_hot_keys_with_many_partitions(df, key):
        captured_hot_keys.append(HotKeys(df, key, partitions=300))
        return captured_hot_keys[-1]

    monkeypatch.setattr(ordered, "HotKeys", make_hot_keys_with_many_partitions)
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_data), get_statement(name), awkward_data
        )
        > 0
    )
    assert captured_hot_keys[0].values


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


def test_unknown_statement_raises_key_error():
    with pytest.raises(KeyError, match="no_such_result"):
        get_statement("no_such_result")
