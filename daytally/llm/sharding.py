"""Byte-balanced sharding by histogram sort (Kalé and Krishnan, ICPP 1993), using only DataFrame operations."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.joins import get_shuffle_partitions
from daytally.storage import Workspace

_ADDED_COLUMNS = ("size", "shard", "slot")
_PROBES_PER_SPLITTER = 32
_ID_BITS = 64
_MAX_KEY_SENTINEL = "Z"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Sort `docs` by the integer `key`, then by id, and split them into `num_shards` ranges of nearly equal byte size.

    Adds `size` (the text's UTF-8 length plus one), `shard` and `slot` (the row's zero-based index in its shard). Columns
    with these names are replaced and all others are kept. The default key is a text hash, giving a pseudorandom order.

    Each boundary is within `tolerance` times the shard size, or half the largest row if greater, of its ideal position.
    Rows with equal keys stay in one shard unless that would violate this bound. The boundary search reads only keys and
    sizes. Rows are then shuffled once, into several range partitions per shard, so no task sorts an entire shard.

    A null text has size 1, null keys and ids sort first, and rows with the same key and id get adjacent slots. Shards
    may be empty if a few long texts account for most of the bytes. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    keyed = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        F.concat(
            _to_sortable_hex(F.xxhash64(text) if key is None else key),
            _to_sortable_hex(F.col("doc_id")),
        ).alias("key"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
    )
    parts_per_shard = math.ceil(get_shuffle_partitions(docs) / num_shards)
    with Workspace(docs.sparkSession, "shard-keys") as workspace:
        splitters, row_offsets = _find_splitters(
            workspace.save(keyed.drop("row")), num_shards, parts_per_shard, tolerance
        )

    first_slots = [
        offset - row_offsets[part - part % parts_per_shard]
        for part, offset in enumerate(row_offsets)
    ]
    first_slot = F.get(_string_array_literal(first_slots), F.col("part")).cast("long")
    partitioned = keyed.withColumn(
        "part", _bisect_boundaries(splitters)
    ).repartitionById(num_shards * parts_per_shard, "part")
    return partitioned.select(
        "row.*",
        "size",
        F.floor(F.col("part") / parts_per_shard).cast("int").alias("shard"),
        (
            first_slot
            + F.row_number().over(Window.partitionBy("part").orderBy("key"))
            - 1
        ).alias("slot"),
    )


@dataclass(frozen=True)
class _HistogramBin:
    """Key range and size statistics for the rows between two adjacent probes."""

    lowest: int
    highest: int
    rows: int
    size: int
    largest_row: int

    @property
    def has_one_key(self) -> bool:
        return self.lowest >> _ID_BITS == self.highest >> _ID_BITS

    def probes(self, count: int) -> set[int]:
        """Return evenly spaced boundaries within this bin. Rows with equal keys are split only in a single-key bin."""
        shift = 0 if self.has_one_key else _ID_BITS
        low = self.lowest >> shift
        high = self.highest >> shift
        return {
            (low + 1 + (high - low) * step // count) << shift for step in range(count)
        }


def _find_splitters(
    keys: DataFrame, num_shards: int, parts_per_shard: int, tolerance: float
) -> tuple[list[str], list[int]]:
    """Return the start key of every range partition except the first, and the exact row offset of every partition."""
    num_parts = num_shards * parts_per_shard
    probes: set[int] = set()
    while True:
        bins = _compute_histogram(keys, probes)
        byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        max_row_size = max((bin_.largest_row for bin_ in bins), default=0)
        splits, bins_to_refine = [], Counter()
        for part in range(1, num_parts if bins else 1):
            target = byte_offsets[-1] * part / num_parts
            idx = bisect_right(byte_offsets, target) - 1
            error, split = min(
                (target - byte_offsets[idx], idx),
                (byte_offsets[idx + 1] - target, idx + 1),
            )
            splits.append(split)
            # Boundaries within a shard only balance task sizes, so they can use a looser tolerance.
            max_error = (
                byte_offsets[-1] / num_parts / 4
                if part % parts_per_shard
                else byte_offsets[-1] / num_shards * tolerance
            )
            if (
                error > max(max_error, max_row_size / 2 * bins[idx].has_one_key)
                and bins[idx].lowest < bins[idx].highest
            ):
                bins_to_refine[bins[idx]] += 1
        if not bins_to_refine:
            first_keys = [
                *(_format_key(bin_.lowest) for bin_ in bins),
                _MAX_KEY_SENTINEL,
            ]
            row_offsets = [0, *accumulate(bin_.rows for bin_ in bins)]
            return [first_keys[split] for split in splits], [
                row_offsets[split] for split in (0, *splits)
            ]
        for bin_, num_splitters in bins_to_refine.items():
            probes |= bin_.probes(num_splitters * _PROBES_PER_SPLITTER)


def _compute_histogram(keys: DataFrame, probes: set[int]) -> list[_HistogramBin]:
    bin_stats = keys.groupBy(
        _bisect_boundaries([_format_key(probe) for probe in sorted(probes)]).alias(
            "bin"
        )
    ).agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size"))
    return [
        _HistogramBin(int(low, 16), int(high, 16), *totals)
        for _, low, high, *totals in sorted(bin_stats.collect())
    ]


def _bisect_boundaries(boundaries: Sequence[str]) -> Column:
    """Count the sorted `boundaries` that are less than or equal to the row's key, using binary search."""
    if not boundaries:
        return F.lit(0)
    boundary_array = _string_array_literal(boundaries)
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= F.col("key"), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _string_array_literal(values: Sequence[object]) -> Column:
    """Build a constant string array that is a single node in the query plan, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",")


def _to_sortable_hex(number: Column) -> Column:
    """Encode the signed `number` as 16 hexadecimal digits, preserving sort order."""
    return F.lpad(
        F.hex(F.coalesce(number.cast("long").bitwiseXOR(-(1 << 63)), F.lit(0))), 16, "0"
    )


def _format_key(number: int) -> str:
    return f"{number:032X}"
