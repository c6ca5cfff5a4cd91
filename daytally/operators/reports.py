"""Aggregations of user activity: the wide report, the long report and related summaries.

All measures are additive, so the input can be either per-user rows or pre-aggregated `segment_totals`.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import totals
from daytally.schemas import ATTRIBUTES, LONG_KEY, MEASURES, WIDE_KEY


def segment_totals(activity_df: DataFrame) -> DataFrame:
    """Sum the measures by date, gender, os and age, including null os. Both reports can be built from the result."""
    return activity_df.groupBy(*WIDE_KEY).agg(*totals(MEASURES))


def sum_measures(
    activity_df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum `measures` by `keys`, dropping rows with a null key and treating null measures as 0."""
    has_all_keys = reduce(and_, [F.col(key).isNotNull() for key in keys])
    return activity_df.where(has_all_keys).groupBy(*keys).agg(*totals(measures))


def wide_report(
    activity_df: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Sum the measures by date and combination of `dimensions`."""
    return sum_measures(activity_df, ["event_date", *dimensions])


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Unpivot `dimensions` into `metric` and a string `metric_value`, dropping null values."""
    cast_df = df.withColumns({name: F.col(name).cast("string") for name in dimensions})
    id_cols = [name for name in df.columns if name not in dimensions]
    unpivoted_df = cast_df.unpivot(id_cols, list(dimensions), "metric", "metric_value")
    return unpivoted_df.where(F.col("metric_value").isNotNull())


def long_report(
    activity_df: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Summarize by each of `dimensions` in long format, in a single pass over `activity_df`."""
    return sum_measures(unpivot_dimensions(activity_df, dimensions), LONG_KEY)


def summarize_by_dimension(
    activity_df: DataFrame, dimension: Column | str, name: str | None = None
) -> DataFrame:
    """Return a long-format summary by one column or expression, with `metric` set to `name`."""
    if isinstance(dimension, str):
        dimension, name = F.col(dimension), name or dimension
    if name is None:
        raise ValueError("a computed dimension needs a name")
    long_df = activity_df.select(
        "event_date", F.lit(name), dimension.cast("string"), *MEASURES
    )
    return sum_measures(long_df.toDF(*LONG_KEY, *MEASURES), LONG_KEY)


def engagement_cube(
    activity_df: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute daily subtotals for every subset of `dimensions`. A null dimension in the output means "all values".

    An input row with a null dimension counts only toward subtotals that do not group by that dimension.
    """
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    null_key_conditions = [
        F.col(name).isNull() & (F.grouping(name) == 0) for name in dimensions
    ]
    return (
        activity_df.groupingSets(
            [["event_date", *subset] for subset in subsets], "event_date", *dimensions
        )
        .agg(*totals(MEASURES), reduce(or_, null_key_conditions).alias("lacks_value"))
        .where(~F.col("lacks_value"))
        .drop("lacks_value")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_reports(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = WIDE_KEY
) -> DataFrame:
    """Return the changes from `old_df` to `new_df` as 'insert', 'update' or 'delete' rows with the new measures."""
    before_df = old_df.select(*keys, F.struct(*MEASURES).alias("before"))
    after_df = new_df.select(*keys, F.struct(*MEASURES).alias("after"))
    change_type = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("after").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before_df.join(after_df, list(keys), "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(*keys, change_type.alias("change_type"), "after.*")
    )


def collect_distinct_dates(df: DataFrame) -> set[date | None]:
    """Collect the distinct `event_date` values. The result size is bounded by the date range, not the data volume."""
    return {row.event_date for row in df.select("event_date").distinct().collect()}
