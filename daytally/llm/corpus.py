"""Utilities for processing corpus text in size-bounded batches and filtering documents by id."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.shipping import ship_code
from daytally.storage import Workspace

BLOCK_BYTES = 4 << 20
MOST_BROADCAST_IDS = 2_000_000

_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def select_clean_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def drop_null_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, since results cannot reference them."""
    return docs_df.where(F.col("doc_id").isNotNull())


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to Arrow batches of whole rows, each with at most `slice_bytes` of `text` plus one more row."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            starts = np.flatnonzero(
                np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield func(batch.slice(start, end - start))

    ship_code(rows.sparkSession)
    return rows.mapInArrow(map_batches, schema)


def assign_blocks(
    texts_df: DataFrame, block_bytes: int, at_least: int = 1
) -> tuple[DataFrame, int]:
    """Hash each row to a `block` of about `block_bytes` of text. Return the DataFrame and the number of blocks.

    The assignment is deterministic per row, so a retried task rebuilds the same blocks.
    """
    total_bytes = (
        texts_df.agg(
            F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = max(at_least, math.ceil(total_bytes / block_bytes))
    ship_code(texts_df.sparkSession)
    return (
        texts_df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        ),
        num_blocks,
    )


class DocIdFilter:
    """A materialized set of document ids for filtering documents with a semi join or anti join.

    Sets of up to `MOST_BROADCAST_IDS` ids are broadcast to avoid shuffling text. Larger sets use a shuffle join.
    """

    def __init__(self, rows: DataFrame, workspace: Workspace | None = None):
        workspace = workspace or Workspace(rows.sparkSession, "selection")
        ids_df, metrics = workspace.save_and_measure(
            rows.select("doc_id").distinct(), size=F.count("*")
        )
        self._ids = (
            F.broadcast(ids_df) if metrics["size"] <= MOST_BROADCAST_IDS else ids_df
        )

    def kept_from(self, docs_df: DataFrame) -> DataFrame:
        return self._filter(docs_df, "left_semi")

    def dropped_from(self, docs_df: DataFrame) -> DataFrame:
        """Return documents whose id is not in the set. Null ids are also dropped, as they cannot have been checked."""
        return self._filter(drop_null_ids(docs_df), "left_anti")

    def _filter(self, docs_df: DataFrame, how: str) -> DataFrame:
        return docs_df.alias("docs").join(
            self._ids.alias("ids"), F.col("docs.doc_id") == F.col("ids.doc_id"), how
        )
