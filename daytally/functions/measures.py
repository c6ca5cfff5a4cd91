"""Predicates and aggregate expressions for the engagement measures."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each report measure to the feed action it counts.
COUNTED_ACTIONS = {"likes": "like", "views": "view"}


def is_like() -> Column:
    return F.col("action") == COUNTED_ACTIONS["likes"]


def is_view() -> Column:
    return F.col("action") == COUNTED_ACTIONS["views"]


def is_between_two_users() -> Column:
    """Check whether a message's sender and receiver are non-null and different."""
    return F.col("user_id") != F.col("receiver_id")


def action_counts(actions: Mapping[str, str] = COUNTED_ACTIONS) -> list[Column]:
    """Return a count aggregate per action (`likes` and `views` by default), which is 0 if no rows match."""
    return [
        F.count_if(F.col("action") == action).alias(name)
        for name, action in actions.items()
    ]


def event_counts() -> list[Column]:
    """Return the `likes`, `views` and `messages_sent` aggregates for the union of both services' events."""
    return [*action_counts(), F.count("receiver_id").alias("messages_sent")]


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` as a bigint, optionally filtered by `where`, returning 0 instead of null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast("bigint")


def totals(columns: Iterable[str]) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def explode_records(*records: dict[str, Column]) -> Column:
    """Explode each input row into one row per record, filling missing columns with null."""
    names = list(dict.fromkeys(name for record in records for name in record))
    structs = [
        F.struct([record.get(name, F.lit(None)).alias(name) for name in names])
        for record in records
    ]
    return F.inline(F.array(structs))
