"""Schema definitions and validation for the event logs and reports."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from daytally.functions.dates import as_utc

BIGINT = LongType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

ATTRIBUTES = ("gender", "os", "age")
FEED_MEASURES = ("likes", "views")
SENT_MEASURES = ("messages_sent", "users_sent")
RECEIVED_MEASURES = ("messages_received", "users_received")
MESSAGE_MEASURES = (*SENT_MEASURES, *RECEIVED_MEASURES)
MEASURES = (*FEED_MEASURES, *MESSAGE_MEASURES)

USER_DAY_KEY = ("event_date", "user_id")
WIDE_KEY = ("event_date", *ATTRIBUTES)
LONG_KEY = ("event_date", "metric", "metric_value")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def counts(*names: str) -> StructType:
    """Build a schema of BIGINT count columns."""
    return columns(**dict.fromkeys(names, BIGINT))


RAW_ATTRIBUTES = columns(gender=INT, os=STRING, age=INT)
FEED_EVENT = columns(
    columns(time=TIMESTAMP, user_id=BIGINT, action=STRING),
    RAW_ATTRIBUTES,
    post_id=BIGINT,
)
MESSAGE_EVENT = columns(
    columns(time=TIMESTAMP, user_id=BIGINT, receiver_id=BIGINT), RAW_ATTRIBUTES
)
FEED_LOG = columns(FEED_EVENT, inserted_at=TIMESTAMP, event_date=DATE)
MESSAGE_LOG = columns(MESSAGE_EVENT, inserted_at=TIMESTAMP, event_date=DATE)
RUN_HISTORY = columns(
    run_id=BIGINT, run_date=DATE, attempt=INT, started_at=TIMESTAMP, state=STRING
)

WIDE_REPORT = columns(
    columns(event_date=DATE, gender=STRING, os=STRING, age=STRING), counts(*MEASURES)
)
LONG_REPORT = columns(
    columns(event_date=DATE, metric=STRING, metric_value=STRING), counts(*MEASURES)
)

# Reports with a load timestamp on each row: the run read the events inserted before `extracted_at`.
STAMPED_WIDE_REPORT = columns(WIDE_REPORT, extracted_at=TIMESTAMP)
STAMPED_LONG_REPORT = columns(LONG_REPORT, extracted_at=TIMESTAMP)

# The messenger service misspells `receiver_id` in its log and exports.
SOURCE_RECEIVER_COLUMN = "reciever_id"

_SAFE_CAST_SOURCE_TYPES = {
    BIGINT: (ByteType(), ShortType(), INT),
    INT: (ByteType(), ShortType()),
    TIMESTAMP: (TimestampType(),),
}


def to_source_schema(schema: StructType) -> StructType:
    """Return `schema` with the column names used by the source services."""
    source_names = {"receiver_id": SOURCE_RECEIVER_COLUMN}
    return columns(
        **{source_names.get(field.name, field.name): field.dataType for field in schema}
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


class SchemaError(ValueError):
    """Raised when a DataFrame or stored table does not match the expected schema."""


def enforce_schema(
    df: DataFrame,
    schema: StructType,
    label: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Select the schema's columns in order, or raise `SchemaError` listing every missing or mistyped column.

    Narrower integers are widened and timezone-aware timestamps are converted to TIMESTAMP_NTZ in UTC. Nothing else
    is cast, because a cast that can fail or lose precision would silently change the reports.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_fields = [
        field
        for field in schema
        if field.name in actual_types or field.name not in optional_columns
    ]
    errors = []
    for field in expected_fields:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif (
            actual_type != field.dataType
            and actual_type not in _SAFE_CAST_SOURCE_TYPES.get(field.dataType, ())
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
    return df.select(
        [_upcast_column(field, actual_types[field.name]) for field in expected_fields]
    )


def _upcast_column(field: StructField, actual_type: DataType) -> Column | str:
    if actual_type == field.dataType:
        return field.name
    if actual_type == TimestampType():
        return as_utc(F.col(field.name)).alias(field.name)
    return F.col(field.name).cast(field.dataType)
