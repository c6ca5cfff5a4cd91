"""A path-based Parquet table partitioned by `event_date`."""

import json
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.functions.dates import EPOCH, ONE_DAY, Days
from daytally.schemas import SchemaError, enforce_schema, create_empty_df
from daytally.sinks.base import DayTable
from daytally.storage import Location

_SCHEMA_FILE = "_schema.json"

# Hive-style directory naming that Spark uses for a table partitioned by `event_date`.
_PARTITION_PREFIX = "event_date="
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class FolderTable(DayTable):
    """A `DayTable` whose name is a path. The schema is stored in a sidecar file, so no catalog is needed."""

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at `path` using its stored schema."""
        schema_json = (Location(spark, path) / _SCHEMA_FILE).read_text()
        if not schema_json:
            raise SchemaError(f"{path} holds no table")
        return cls(spark, path, StructType.fromJson(json.loads(schema_json)))

    def create(self) -> None:
        table_dir = Location(self.spark, self.name)
        schema_json = (table_dir / _SCHEMA_FILE).read_text()
        if schema_json:
            self._check_stored(StructType.fromJson(json.loads(schema_json)))
        elif table_dir.holds_data():
            raise SchemaError(
                f"{self.name} holds data that was not written as this table"
            )
        else:
            (table_dir / _SCHEMA_FILE).write_text(self.schema.json())

    def days(self) -> set[date | None]:
        """Return the dates that have a partition directory."""
        names = Location(self.spark, self.name).children()
        partition_values = [
            name.removeprefix(_PARTITION_PREFIX)
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]
        return {
            None if value == _NULL_PARTITION_VALUE else date.fromisoformat(value)
            for value in partition_values
        }

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table. If `days` is given, only files in those partitions are listed and read."""
        if days is None:
            return super().read()
        partition_paths = sorted(
            self._folder_of(day) for day in self.days().intersection(days)
        )
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.name)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def replace_days_of(self, df: DataFrame) -> set[date | None]:
        """Overwrite the partitions present in `df` and return their dates."""
        df = enforce_schema(df, self.schema, self.name)
        self.create()
        return self._overwrite(df)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.name)

    def _append(self, df: DataFrame) -> None:
        self._arranged(df).write.partitionBy("event_date").mode("append").parquet(
            self.name
        )

    def _replace(self, df: DataFrame, days: Days) -> None:
        written_days = self._overwrite(df)
        for day in self.days().intersection(days) - written_days:
            empty_df = create_empty_df(self.spark, self.schema).drop("event_date")
            empty_df.write.mode("overwrite").parquet(self._folder_of(day))

    def _overwrite(self, df: DataFrame) -> set[date | None]:
        """Run a dynamic partition overwrite, committed after all tasks finish, and return the dates written.

        Dates are observed during the write as epoch days, to avoid Java's hybrid Julian/Gregorian calendar.
        """
        observation = Observation()
        epoch_day = F.unix_date("event_date")
        observed_df = self._arranged(df).observe(
            observation,
            F.collect_set(epoch_day).alias("numbers"),
            F.count_if(epoch_day.isNull()).alias("undated"),
        )
        writer = observed_df.write.partitionBy("event_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.name
        )
        metrics = observation.get
        dates = {EPOCH.date() + days * ONE_DAY for days in metrics["numbers"]}
        return dates | {None} if metrics["undated"] else dates

    def _folder_of(self, day: date | None) -> str:
        return f"{self.name}/{_PARTITION_PREFIX}{_NULL_PARTITION_VALUE if day is None else day.isoformat()}"
