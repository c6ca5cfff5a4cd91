"""Utilities for paths and intermediate tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A path on any Hadoop-compatible file system. Use it for marker files and listings, never for table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def holds_data(self) -> bool:
        """Return whether this directory has any entry that Spark does not treat as hidden."""
        return any(not name.startswith(("_", ".")) for name in self.children())

    def read_text(self) -> str:
        """Read the file as text. The result is empty if the file is missing or its writer crashed before closing it."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under the shared folder that the cluster sets in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out: executors cannot see each other's local disks.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    return f"{shared_dir.rstrip('/')}/daytally-{label}-{uuid.uuid4().hex}"


class Workspace:
    """Manages a job's intermediate Parquet tables, each in its own scratch directory.

    A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size statistics,
    so Spark broadcasts it only when it really is small. Exiting a `with` block deletes all of the workspace's tables.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._saved: dict[DataFrame, Location] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._saved)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame backed by the written files."""
        location = Location(self._spark, new_scratch_path(self._spark, self._label))
        rows.write.parquet(location.path)
        saved_df = self._spark.read.schema(rows.schema).parquet(location.path)
        self._saved[saved_df] = location
        return saved_df

    def save_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Save `rows` bucketed by `key`, so they can be grouped or joined on it without a shuffle.

        Spark reads bucketing metadata only from the catalog, so the table is registered there until it is resolved.
        """
        location = Location(self._spark, new_scratch_path(self._spark, self._label))
        table_name = f"daytally_{uuid.uuid4().hex}"
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=location.path
        )
        saved_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        self._saved[saved_df] = location
        return saved_df

    def save_and_measure(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save `rows` and compute the named aggregate metrics in the same pass."""
        observation = Observation()
        saved_df = self.save(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        return saved_df, observation.get

    def discard(self, *saved_dfs: DataFrame) -> None:
        """Delete the files backing the given DataFrames, which this workspace must have saved."""
        for saved_df in saved_dfs:
            fs, path = self._saved.pop(saved_df)._resolve()
            fs.delete(path, True)


@contextmanager
def held(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` in shared storage for the duration of a `with` block."""
    with Workspace(rows.sparkSession, label) as workspace:
        yield workspace.save(rows)
