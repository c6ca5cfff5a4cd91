"""Stateful streaming operators that preserve parallelism under key skew."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import explode_records, total
from daytally.operators.reports import union_by_name

_MAX_TALLY_SIZE = 1_000_000
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    Spark would shuffle all duplicates of a row to one task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()


@dataclass(frozen=True)
class RunningTotals:
    """Running sums of non-null `counters`, grouped by all other columns and emitted together per value of `keys`.

    The state for each key holds the frequency of every distinct row. Spark's only aggregate for this is
    `approx_top_k`, which is exact for up to a million distinct rows per key. Beyond that limit the query fails rather
    than returning incorrect counts.
    """

    keys: Sequence[str]
    counters: Sequence[str]

    def track(self, deltas_df: DataFrame) -> DataFrame:
        """Union each batch's input rows with the cumulative row frequencies of the keys they update."""
        values_df = deltas_df.drop(*self.keys)
        frequencies = F.call_function(
            "approx_top_k",
            F.to_json(F.struct(*values_df.columns)),
            *[F.lit(_MAX_TALLY_SIZE)] * 2,
        )
        state_df = deltas_df.groupBy(*self.keys).agg(
            frequencies.alias("tally"), F.count("*").alias("rows")
        )
        is_exact = F.aggregate(
            "tally.count", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ) == F.col("rows")
        exact_frequencies = F.when(is_exact, F.col("tally")).otherwise(
            F.raise_error("a key has too many distinct rows to tally")
        )
        parsed_row = F.from_json("item", values_df.schema, _UNLIMITED_STRING_OPTIONS)
        cumulative_df = (
            state_df.select(*self.keys, F.inline(exact_frequencies))
            .withColumn("row", parsed_row)
            .select(*self.keys, "row.*", "count")
        )
        return union_by_name([cumulative_df, deltas_df])

    def revisions(self, batch_df: DataFrame) -> DataFrame:
        """Return the current sums (`sign` 1) and previous sums (`sign` -1) for each key in a batch from `track`."""
        measures = {"rows": F.lit(1), **{name: F.col(name) for name in self.counters}}
        current_sums = {
            name: total(measure * F.col("count")) for name, measure in measures.items()
        }
        previous_sums = {
            name: total(measure * F.coalesce("count", F.lit(-1)))
            for name, measure in measures.items()
        }
        grouped = batch_df.groupBy(*batch_df.drop("count", *self.counters).columns)
        revisions_df = grouped.agg(
            explode_records(
                {**current_sums, "sign": F.lit(1)}, {**previous_sums, "sign": F.lit(-1)}
            )
        )
        return revisions_df.where(F.col("rows") > 0).drop("rows")
