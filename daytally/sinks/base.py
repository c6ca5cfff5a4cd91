"""Abstract base class for target tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.functions.dates import Days, is_on_days
from daytally.schemas import LONG_REPORT, WIDE_REPORT, SchemaError, enforce_schema


class DayTable(ABC):
    """A schema-enforced table with an `event_date` column, loaded by appending rows or overwriting whole days."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.schema = schema

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. An existing table keeps its rows and must match the schema."""

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table in schema column order, optionally filtered to `days`."""
        df = self._scan().select(*self.schema.names)
        return df if days is None else df.where(is_on_days(F.col("event_date"), days))

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name. Existing rows are never modified."""
        df = enforce_schema(df, self.schema, self.name)
        self.create()
        self._append(df)

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite `days` with the matching rows of `df`, clearing any that have none. Other days are untouched.

        This is idempotent, so a failed attempt can be recovered by retrying.
        """
        df = enforce_schema(df, self.schema, self.name)
        self.create()
        if days:
            self._replace(df.where(is_on_days(F.col("event_date"), days)), days)

    @abstractmethod
    def _scan(self) -> DataFrame: ...

    @abstractmethod
    def _append(self, df: DataFrame) -> None: ...

    @abstractmethod
    def _replace(self, df: DataFrame, days: Days) -> None: ...

    def _check_stored(self, stored_schema: StructType) -> None:
        def get_column_types(schema: StructType) -> dict[str, str]:
            return {field.name: field.dataType.simpleString() for field in schema}

        if get_column_types(stored_schema) != get_column_types(self.schema):
            raise SchemaError(
                f"{self.name} holds {stored_schema.simpleString()}, not {self.schema.simpleString()}"
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to produce well-sized output files.

        Reports have few rows per day and file-open overhead dominates, so their days are spread across all cores.
        Other tables are rebalanced, which coalesces small partitions and splits large ones.
        """
        if self.schema in (WIDE_REPORT, LONG_REPORT):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, "event_date"
            )
        return df.hint("rebalance", "event_date")
