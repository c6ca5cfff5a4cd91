"""Append-only change tables for streaming output."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.functions.measures import totals
from daytally.schemas import enforce_schema, create_empty_df
from daytally.storage import Location

_RUNS_PER_LEVEL = 8
_MAX_COMPACTION_LEVEL = 3
_LAST_BATCH_MARKER = "_last_batch"


class ChangeTable:
    """A merge-on-read table that stores micro-batch changes in Parquet directories called runs.

    `merge` resolves changes into current rows. It must preserve the schema and return the same rows whether changes
    are merged all at once or incrementally.

    Compaction is tiered: every 8th batch is merged with the previous 7, and likewise for every 64th and 512th batch.
    A row is therefore rewritten at most three times, and there are at most 21 runs plus one per 512 batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._schema = schema
        self._merge = merge

    @classmethod
    def of_sums(
        cls,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        counter_cols: Sequence[str],
    ) -> Self:
        """Create a table that sums the deltas in `counter_cols`, keyed by all other columns."""
        key_cols = [name for name in schema.names if name not in counter_cols]
        return cls(
            spark,
            folder,
            schema,
            lambda df: df.groupBy(*key_cols).agg(*totals(counter_cols)),
        )

    def read(self) -> DataFrame:
        """Merge the live runs and return the current rows."""
        return self._merge(self._changes(_get_live_runs(self._batches()))).select(
            *self._schema.names
        )

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes atomically. Replaying the last committed batch is a no-op."""
        batch_count = self._batches()
        if batch_id == batch_count - 1:
            return
        if batch_id != batch_count:
            relation = "ahead of" if batch_count > batch_id else "behind"
            raise RuntimeError(
                f"{self._folder.path} holds {batch_count} batches and is {relation} its stream's checkpoint"
            )
        runs_before = _get_live_runs(batch_count)
        runs_after = _get_live_runs(batch_count + 1)
        changes_df = enforce_schema(changes_df, self._schema, self._folder.path)
        if runs_before - runs_after:
            changes_df = self._merge(
                self._changes(runs_before - runs_after).unionByName(changes_df)
            )
        run_dir = self._folder / (runs_after - runs_before).pop()
        changes_df.hint("rebalance").sortWithinPartitions("event_date").write.mode(
            "overwrite"
        ).parquet(run_dir.path)
        (run_dir / _LAST_BATCH_MARKER).write_text(str(batch_id))

    def _batches(self) -> int:
        markers = (
            (self._folder / run / _LAST_BATCH_MARKER).read_text()
            for run in self._folder.children()
        )
        return max((int(marker) + 1 for marker in markers if marker), default=0)

    def _changes(self, runs: set[str]) -> DataFrame:
        paths = [(self._folder / run).path for run in sorted(runs)]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )


def _get_live_runs(batch_count: int) -> set[str]:
    """Return the runs that make up a table after `batch_count` batches. Other run directories are kept for reuse."""
    runs = set()
    for level in range(_MAX_COMPACTION_LEVEL + 1):
        batch_count, run_count = (
            divmod(batch_count, _RUNS_PER_LEVEL)
            if level < _MAX_COMPACTION_LEVEL
            else (0, batch_count)
        )
        runs |= {f"run-{level}-{index}" for index in range(run_count)}
    return runs
