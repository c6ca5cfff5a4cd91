"""Approximate distinct user counts over any date range, from compact daily sketches.

Each load is merged with the stored sketches for its dates, so loads are idempotent and may cover partial days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from daytally import schemas
from daytally.functions.dates import week_start
from daytally.functions.labels import report_labels
from daytally.functions.measures import explode_records
from daytally.operators.reports import collect_distinct_dates, unpivot_dimensions
from daytally.schemas import WIDE_KEY
from daytally.sinks import FolderTable
from daytally.sources.logs import Logs
from daytally.storage import held

SEGMENT_SKETCH_SCHEMA = schemas.columns(
    event_date=schemas.DATE,
    metric=schemas.STRING,
    metric_value=schemas.STRING,
    sketch=BinaryType(),
)
AUDIENCE_SKETCH_SCHEMA = schemas.columns(event_date=schemas.DATE, sketch=BinaryType())

# Each sketch has about 2**14 slots regardless of cardinality, which gives a standard error under 1%.
_SLOT_BITS = 14


def store_segment_sketches(logs: Logs, folder: str) -> DataFrame:
    """Upsert a HyperLogLog sketch of user ids per day and segment in `logs`, and return the full sketch table."""
    sketches = (
        logs.user_events()
        .withColumns(report_labels())
        .groupBy(*WIDE_KEY)
        .agg(F.hll_sketch_agg("user_id", _SLOT_BITS).alias("sketch"))
    )
    table = FolderTable(logs.spark, folder, SEGMENT_SKETCH_SCHEMA)
    return _merge_sketches_into(
        table, unpivot_dimensions(sketches), F.hll_union_agg("sketch")
    )


def segment_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct users per segment, using only the segment sketches."""
    day = F.col("event_date")
    starts = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}
    periods = explode_records(
        *(
            {"grain": F.lit(grain), "period_start": start}
            for grain, start in starts.items()
        )
    )
    return (
        sketches.select(periods, "metric", "metric_value", "sketch")
        .groupBy("grain", "period_start", "metric", "metric_value")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    )


def store_audience_sketches(logs: Logs, folder: str) -> DataFrame:
    """Upsert a theta sketch (which supports intersection) of user ids per day, and return the full sketch table."""
    sketch = F.theta_sketch_agg("user_id", _SLOT_BITS).alias("sketch")
    table = FolderTable(logs.spark, folder, AUDIENCE_SKETCH_SCHEMA)
    sketches = logs.user_events().groupBy("event_date").agg(sketch)
    return _merge_sketches_into(
        table, sketches, F.theta_union_agg("sketch", _SLOT_BITS)
    )


def _merge_sketches_into(
    table: FolderTable, sketches: DataFrame, union_agg: Column
) -> DataFrame:
    keys = [name for name in table.schema.names if name != "sketch"]
    with held(sketches, "sketches") as new_sketches:
        combined = new_sketches.unionByName(
            table.read(collect_distinct_dates(new_sketches))
        )
        table.replace_days_of(combined.groupBy(*keys).agg(union_agg.alias("sketch")))
    return table.read()


def audience_overlap(sketches: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of dates at most `horizon_days` apart."""
    later_dates = F.sequence(
        F.date_add("first_date", 1), F.date_add("first_date", horizon_days)
    )
    union_size = F.theta_sketch_estimate(F.theta_union("first", "later", _SLOT_BITS))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("first", "later")), union_size
    )
    return (
        sketches.toDF("first_date", "first")
        .withColumn("later_date", F.explode(later_dates))
        .join(sketches.toDF("later_date", "later"), "later_date")
        .select(
            "first_date",
            "later_date",
            intersection_size.alias("shared_users"),
            union_size.alias("combined_users"),
        )
    )
