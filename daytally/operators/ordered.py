"""Per-key ordered operations that stay parallel under data skew.

A window partitioned by a key sorts all rows of that key in one task. These operators split each key's rows
into ordered chunks and apply the window within each chunk. Only the last row of each chunk enters a per-key
window, which computes the value carried over from earlier chunks. The input is read once.

Chunking takes three shuffles and is only needed for hot keys. Without `chunk`, an operator uses one window by key,
and consecutive operators share its shuffle. `apply_with_hot_key_chunking` chooses the strategy for each key.

`keys` and `order` must not be null, and `chunk` must be non-decreasing in `order`.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daytally.functions.dates import slot_number
from daytally.functions.measures import totals
from daytally.operators.joins import HotKeys

_TIME_CHUNK = timedelta(hours=1)
_POSITIONS_PER_BLOCK = 10_000


def time_chunk(at: str = "time") -> Column:
    """Return the standard `chunk` expression for rows ordered by time."""
    return slot_number(F.col(at), _TIME_CHUNK)


def apply_with_hot_key_chunking(
    events: DataFrame,
    transform: Callable[[DataFrame, Column | None], DataFrame],
    *,
    keys: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Apply `transform(rows, chunk)` with chunking for hot keys and without it for all other keys.

    A key is hot if it has more than one partition's share of `events`. `transform` must process keys independently,
    so the result does not depend on which keys are hot. Each row is shuffled in only one of the two branches, but
    `events` is scanned once per branch and once to detect hot keys, so it should be a materialized table.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = HotKeys(events.select(key_hash.alias("key")), "key").values
    if not hot_keys:
        return transform(events, None)
    return transform(events.where(~key_hash.isin(hot_keys)), None).unionByName(
        transform(events.where(key_hash.isin(hot_keys)), chunk)
    )


def with_nearest_non_null(
    rows: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    chunk: Column | None,
    forward: bool = False,
    inclusive: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Add the nearest preceding non-null `value` within each key, or the nearest following one if `forward`.

    With `inclusive`, a value at the row's own `order` takes precedence, and ties in `order` are allowed as long
    as only one tied row has a value. Otherwise, ties are not allowed. `keep` filters the output rows and is applied
    early to reduce later shuffles. Applied to the union of two tables, this is an as-of join.
    """
    direction = F.desc if forward else F.asc
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(direction(order))
    preceding_frame = (Window.unboundedPreceding, -1)

    def last_non_null(column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(window)

    def nearest_value(window: WindowSpec) -> Column:
        return last_non_null(
            "_value", window if inclusive else window.rowsBetween(*preceding_frame)
        )

    flagged_df = rows.withColumns(
        {"_value": value, "_keep": F.lit(True) if keep is None else keep}
    )
    if chunk is None:
        nearest = nearest_value(Window.partitionBy(*keys).orderBy(direction(order)))
        return (
            flagged_df.withColumn(output_col, nearest)
            .where("_keep")
            .select(*rows.columns, output_col)
        )

    chunked_df = flagged_df.withColumn("_chunk", chunk).withColumns(
        {
            "_found": nearest_value(chunk_window),
            "_so_far": last_non_null("_value", chunk_window),
            "_closes": F.lead(order).over(chunk_window).isNull(),
        }
    )
    is_chunk_end = F.col("_closes")
    is_output_row = F.col("_keep")
    carryover = last_non_null(
        "_so_far",
        _closing_rows_window(keys)
        .orderBy(direction("_chunk"))
        .rowsBetween(*preceding_frame),
    )
    return (
        chunked_df.where(is_output_row | is_chunk_end)
        .withColumn("_carried", F.when(is_chunk_end, carryover))
        .where(is_output_row | F.col("_carried").isNotNull())
        .withColumn(
            output_col, F.coalesce("_found", _get_closing_row_value("_carried", keys))
        )
        .where(is_output_row)
        .select(*rows.columns, output_col)
    )


def filter_value_changes(
    rows: DataFrame,
    column: str,
    *,
    keys: Sequence[str],
    order: str,
    chunk: Column | None,
) -> DataFrame:
    """Keep each key's first row and the rows whose non-null `column` differs from the previous row."""
    has_changed = ~F.col(column).eqNullSafe(F.col("_previous"))
    candidates_df = rows
    if chunk is not None:
        previous = F.lag(column).over(
            Window.partitionBy(*keys, "_chunk").orderBy(order)
        )
        candidates_df = (
            rows.withColumn("_chunk", chunk)
            .withColumn("_previous", previous)
            .where(has_changed)
            .drop("_previous")
        )
        chunk = F.col("_chunk")
    lagged_df = with_nearest_non_null(
        candidates_df, "_previous", F.col(column), keys=keys, order=order, chunk=chunk
    )
    return lagged_df.where(has_changed).select(*rows.columns)


def with_running_total(
    rows: DataFrame,
    amount: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column | None,
) -> DataFrame:
    """Add `running_total`, the sum of `amount` up to and including each row, and `key_total`, its sum per key."""
    amount_sum = F.sum(F.coalesce(amount, F.lit(0)))
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    if chunk is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        key_total = amount_sum.over(key_window.rowsBetween(*full_frame))
        return rows.select(
            *rows.columns,
            amount_sum.over(key_window).alias("running_total"),
            key_total.alias("key_total"),
        )

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    partial_sums_df = rows.withColumn("_chunk", chunk).withColumns(
        {
            "_so_far": amount_sum.over(chunk_window),
            "_closes": F.lead(order[0]).over(chunk_window).isNull(),
        }
    )
    cross_chunk_window = _closing_rows_window(keys).orderBy("_chunk")
    carryover = F.struct(
        (F.sum("_so_far").over(cross_chunk_window) - F.col("_so_far")).alias("before"),
        F.sum("_so_far").over(cross_chunk_window.rowsBetween(*full_frame)).alias("all"),
    )
    running_total = F.col("_carried.before") + F.col("_so_far")
    return (
        partial_sums_df.withColumn("_carried", F.when(F.col("_closes"), carryover))
        .withColumn("_carried", _get_closing_row_value("_carried", keys))
        .select(
            *rows.columns,
            running_total.alias("running_total"),
            F.col("_carried.all").alias("key_total"),
        )
    )


def _closing_rows_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window that partitions each chunk's last row by key, and all other rows by key and chunk."""
    return Window.partitionBy(*keys, F.when(~F.col("_closes"), F.col("_chunk")))


def _get_closing_row_value(column: str, keys: Sequence[str]) -> Column:
    return F.first(column, ignorenulls=True).over(Window.partitionBy(*keys, "_chunk"))


def with_row_number(
    rows: DataFrame,
    output_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column | None,
) -> DataFrame:
    """Add a 1-based row number within each key, and the key's row count as `key_total`."""
    numbered_df = with_running_total(
        rows, F.lit(1), keys=keys, order=order, chunk=chunk
    )
    return numbered_df.withColumnRenamed("running_total", output_col)


def explode_positions(rows: DataFrame, depth: Column) -> DataFrame:
    """Explode each row into every `position` from 1 to its positive `depth`, in blocks to avoid one large array."""
    block_start = F.col("_first")
    blocks_df = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), depth, F.lit(_POSITIONS_PER_BLOCK)))
    )
    positions = F.sequence(
        block_start, F.least(block_start + _POSITIONS_PER_BLOCK - 1, depth)
    )
    return blocks_df.withColumn("position", F.explode(positions)).drop("_first")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first `limit` rows of each group and add their row number as `place`.

    Spark also applies the rank limit before the shuffle, so each task emits at most `limit` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= limit)


def build_partial_sessions(
    events: DataFrame, gap: timedelta, count_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate each user's events into time buckets of length `gap`, which cannot contain a session boundary.

    This leaves `merge_sessions` only a few rows per day to sort, even for the most active user.
    """
    return (
        events.groupBy("user_id", slot_number(F.col("time"), gap).alias("slot"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("events"),
            *count_exprs,
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` apart, summing all other columns."""
    count_cols = [
        name
        for name in partial_sessions_df.columns
        if name not in ("user_id", "session_start", "session_end")
    ]
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "breaks", F.col("session_start") > max_previous_end + F.lit(gap)
        )
        .withColumn("session", F.count_if("breaks").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *totals(count_cols),
        )
        .drop("session")
    )
