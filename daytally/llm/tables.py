"""Readers for the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.sources.dataset import read_raw


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "benchmark")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout set."""
    return (
        read_raw(spark, data_dir, "labels")
        .where((F.col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids whose labels are reserved for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
