"""Consistency checks between the stored wide and long reports. These do not read the logs.

A run loads the two tables without a shared transaction and appends by default, so a failure can leave rows missing
and a retry can duplicate them.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.labels import first_match
from daytally.functions.measures import total
from daytally.operators.reports import union_by_name, unpivot_dimensions
from daytally.schemas import ATTRIBUTES, MEASURES

OK = "ok"


def audit_report_tables(
    wide_df: DataFrame, long_df: DataFrame, group_cols: Sequence[str] = ("event_date",)
) -> DataFrame:
    """Count rows and duplicate keys in both reports, grouped by `group_cols`, and assign a `verdict`.

    The first matching verdict below is used. To fix any verdict other than 'ok', rerun the day with `replace`.

    * 'incomplete': the gender or age slice is missing, or only one of the wide rows and the os slice is present.
    * 'repeated': a key is duplicated.
    * 'inconsistent': there is an unknown metric or, for some measure, the wide sum for an os differs from its long
      row, the wide sum for a gender or age exceeds its long row, or the gender and age slices have different totals.
      Those two slices may exceed the wide sums because they also include activity with a null os.
    """
    metric = F.col("metric")
    wide_segments = wide_df.groupBy(*group_cols, *ATTRIBUTES).agg(
        F.count("*").alias("wide_rows"),
        *(total(name).alias(f"wide_{name}") for name in MEASURES),
    )
    comparison_df = (
        union_by_name(
            [
                unpivot_dimensions(wide_segments),
                long_df.withColumn("long_rows", F.lit(1)),
            ]
        )
        .groupBy(*group_cols, "metric", "metric_value")
        .agg(
            total(F.col("wide_rows") - 1).alias("wide_repeats"),
            *(
                total(name).alias(name)
                for name in ("wide_rows", "long_rows", *MEASURES)
            ),
            *(
                (total(name) - total(f"wide_{name}")).alias(f"excess_{name}")
                for name in MEASURES
            ),
        )
    )

    def all_measures_satisfy(predicate: Callable[[str], Column]) -> Column:
        return reduce(and_, map(predicate, MEASURES))

    def sum_for_dimension(dimension: str, name: str) -> Column:
        return total(name, where=metric == dimension)

    def has_slice(dimension: str) -> Column:
        return sum_for_dimension(dimension, "long_rows") > 0

    def is_consistent_with_wide(name: str) -> Column:
        excess = F.col(f"excess_{name}")
        return F.when(metric == "os", excess == 0).otherwise(excess >= 0)

    sums_consistent = all_measures_satisfy(is_consistent_with_wide)
    slice_totals_match = all_measures_satisfy(
        lambda name: sum_for_dimension("gender", name) == sum_for_dimension("age", name)
    )
    long_duplicates = total(F.col("long_rows") - 1, where=F.col("long_rows") > 1)
    failure_cases = [
        (
            ~has_slice("gender")
            | ~has_slice("age")
            | (has_slice("os") != (sum_for_dimension("os", "wide_rows") > 0)),
            "incomplete",
        ),
        (sum_for_dimension("os", "wide_repeats") + long_duplicates > 0, "repeated"),
        (
            ~(
                F.bool_and(metric.isin(*ATTRIBUTES) & sums_consistent)
                & slice_totals_match
            ),
            "inconsistent",
        ),
    ]
    return comparison_df.groupBy(*group_cols).agg(
        sum_for_dimension("os", "wide_rows").alias("wide_rows"),
        total("long_rows").alias("long_rows"),
        sum_for_dimension("os", "wide_repeats").alias("wide_repeats"),
        long_duplicates.alias("long_repeats"),
        first_match(failure_cases, OK).alias("verdict"),
    )
