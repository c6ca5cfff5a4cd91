"""Report load queries over a data directory. Each writes a new scratch table and reads it back."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daytally.operators import reports
from daytally.operators.activity import build_segment_activity
from daytally.schemas import ATTRIBUTES, LONG_REPORT, WIDE_REPORT
from daytally.sinks import FolderTable
from daytally.sources.dataset import read_logs
from daytally.storage import Workspace, held, new_scratch_path


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report by date, gender, operating system and age band to Parquet and read it back."""
    table = FolderTable(spark, new_scratch_path(spark, "wide"), WIDE_REPORT)
    table.append(
        reports.wide_report(build_segment_activity(read_logs(spark, data_dir)))
    )
    return table.read()


def long_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of the gender, operating system and age band summaries to Parquet and read it back."""
    table = FolderTable(spark, new_scratch_path(spark, "long"), LONG_REPORT)
    table.append(
        reports.long_report(build_segment_activity(read_logs(spark, data_dir)))
    )
    return table.read()


def append_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the long report by appending one dimension at a time, preserving earlier appends."""
    table = FolderTable(spark, new_scratch_path(spark, "slices"), LONG_REPORT)
    with held(
        reports.segment_totals(build_segment_activity(read_logs(spark, data_dir))),
        "totals",
    ) as totals_df:
        for dimension in ATTRIBUTES:
            table.append(reports.summarize_by_dimension(totals_df, dimension))
    return table.read()
