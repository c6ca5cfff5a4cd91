"""Detect benchmark contamination with greedy string tiling, which also catches reordered and fragmented copies.

Every tile starts with a seed: an n-gram of the minimum match length. Joining documents and benchmark items on their
seeds yields the few candidate pairs that could reach the coverage threshold, and only those are tiled.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.arrays import Column
from daytally.llm.corpus import (
    DocIdFilter,
    drop_null_ids,
    map_texts,
    select_clean_texts,
)
from daytally.llm.tiling import Tile, Tiler
from daytally.llm.words import WHITESPACE, Words
from daytally.operators.joins import HotKeys, salted_join
from daytally.storage import Workspace

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_SEEDS_SCHEMA = "item_id long, seed long, at long, tokens long"
_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, length: long>>"
_TILE_ARROW_TYPE = pa.struct([(name, pa.int64()) for name in Tile._fields])
_FILTER_WORD_BITS = 21
_COMMON_SEED_ITEM_THRESHOLD = 8
_ITEMS_PER_BATCH = 1000


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find (document, benchmark item) pairs whose tiles cover at least `min_coverage` of the item.

    `benchmark_df` must have `item_id` and `text`. Returns `doc_id`, `item_id`, `coverage` and `tiles` (longest first,
    in token offsets). Text is lowercased and split on ASCII whitespace and punctuation, and each tile spans at least
    `min_match` tokens.

    On either side, text that is null, empty or shorter than `min_match` tokens never matches. Long texts are searched
    in full. Rows with duplicate ids are tiled independently, and rows with null ids are dropped. An empty corpus or
    benchmark returns no rows. Other columns are ignored.
    """
    if not (min_match >= 1 and 0 < min_coverage <= 1):
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    workspace = Workspace(docs_df.sparkSession, "leaks")
    texts_df = drop_null_ids(select_clean_texts(docs_df))
    items_df = drop_null_ids(
        select_clean_texts(
            benchmark_df.select(F.col("item_id").alias("doc_id"), "text")
        )
    ).distinct()
    pairs_df = _find_candidate_pairs(
        texts_df, items_df, min_match, min_coverage, workspace
    )
    candidates_df = _with_candidate_items(
        DocIdFilter(pairs_df, workspace).kept_from(texts_df), pairs_df, items_df
    )
    schema = f"doc_id long, item_id long, coverage double, tiles {_TILES_SCHEMA}"
    return map_texts(
        candidates_df, lambda batch: _compute_tilings(batch, min_match), schema
    ).where(F.col("coverage") >= min_coverage)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Flag the documents that `find_leaks` matches to a benchmark item.

    Returns `doc_id`, `contaminated` and the number of matched items (`n_items`) for each row with a non-null id.
    `item_id`, `coverage` and `n_tiles` describe the item with the highest coverage, breaking ties by smallest id. For
    clean documents they are null, 0 and 0.
    """
    item_summary = F.struct("item_id", F.size("tiles").alias("n_tiles"))
    leaks_by_doc = find_leaks(docs_df, benchmark_df, min_match, min_coverage).groupBy(
        "doc_id"
    )
    leaks_df = leaks_by_doc.agg(
        F.size(F.collect_set("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
        F.min_by(item_summary, F.struct(-F.col("coverage"), "item_id", "tiles")).alias(
            "best"
        ),
    )
    flagged_df = (
        drop_null_ids(select_clean_texts(docs_df))
        .select("doc_id")
        .join(leaks_df, "doc_id", "left")
    )
    is_contaminated = F.col("best").isNotNull().alias("contaminated")
    return flagged_df.select(
        "doc_id", is_contaminated, "n_items", "best.item_id", "coverage", "best.n_tiles"
    ).fillna(0, ["n_items", "coverage", "n_tiles"])


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop rows whose id is null or reported by `find_leaks`, preserving all columns."""
    return DocIdFilter(
        find_leaks(docs_df, benchmark_df, min_match, min_coverage)
    ).dropped_from(docs_df)


def _find_candidate_pairs(
    texts_df: DataFrame,
    items_df: DataFrame,
    min_match: int,
    min_coverage: float,
    workspace: Workspace,
) -> DataFrame:
    """Find (document, item) pairs whose shared seeds would reach `min_coverage` if none of them overlapped.

    Joining on boilerplate seeds shared by many items would pair a document with all of those items. These seeds are
    assumed present instead, unless an item could reach the threshold on them alone. Neither case causes false negatives.
    """
    with Workspace(texts_df.sparkSession, "seeds") as temp_workspace:
        seeds_df = temp_workspace.save(
            map_texts(
                items_df,
                lambda batch: _extract_item_seeds(batch, min_match),
                _SEEDS_SCHEMA,
            )
        )
        bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(
            _SeedBloomFilter(seeds_df)
        )
        hits_df = map_texts(
            texts_df,
            lambda batch: _find_document_seeds(batch, min_match, bloom_broadcast.value),
            "doc_id long, seed long",
        )
        hits_df = temp_workspace.save(hits_df)
        bloom_broadcast.unpersist()

        is_common = (F.count_distinct("item_id") > _COMMON_SEED_ITEM_THRESHOLD).alias(
            "is_stock"
        )
        flagged_df = salted_join(
            seeds_df, seeds_df.groupBy("seed").agg(is_common), "seed"
        )
        gap = F.col("at") - F.lag("at").over(
            Window.partitionBy("item_id", "tokens", "is_stock").orderBy("at")
        )
        newly_covered = F.when(
            F.col("is_stock"), F.least(gap, F.lit(min_match))
        ).otherwise(0)
        flagged_df = flagged_df.withColumn("newly_covered", newly_covered).withColumn(
            "assumed",
            F.sum("newly_covered").over(Window.partitionBy("item_id", "tokens")),
        )
        join_seeds_df = flagged_df.where(
            ~F.col("is_stock") | (F.col("assumed") / F.col("tokens") >= min_coverage)
        )
        join_seeds_df = join_seeds_df.groupBy(
            "seed", "item_id", "tokens", "assumed"
        ).count()
        seeds_by_pair = salted_join(hits_df, join_seeds_df, "seed").groupBy(
            "doc_id", "item_id", "tokens", "assumed"
        )
        upper_bounds_df = seeds_by_pair.agg(
            (F.col("assumed") + min_match * F.sum("count")).alias("at_most")
        )
        candidates_df = upper_bounds_df.where(
            F.col("at_most") / F.col("tokens") >= min_coverage
        )
        return workspace.save(candidates_df.select("doc_id", "item_id").distinct())


def _with_candidate_items(
    texts_df: DataFrame, pairs_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Join each text to its candidate `items`, with one row per batch of items to spread skew across tasks."""
    batch_counts_df = pairs_df.groupBy("doc_id").agg(
        F.ceil(F.count("*") / _ITEMS_PER_BATCH).alias("lots")
    )
    pair_texts_df = salted_join(pairs_df, items_df.toDF("item_id", "text"), "item_id")
    joined_df = HotKeys(pairs_df, "doc_id").join(
        pair_texts_df, batch_counts_df, "doc_id"
    )
    items_by_batch = joined_df.groupBy(
        "doc_id", F.pmod(F.xxhash64("item_id"), F.col("lots")).alias("lot")
    )
    item_batches_df = items_by_batch.agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )
    batch_id = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)).alias(
        "lot"
    )
    return (
        texts_df.join(batch_counts_df, "doc_id")
        .select("doc_id", "text", batch_id)
        .join(item_batches_df, ["doc_id", "lot"])
    )


class _SeedBloomFilter:
    """A Bloom filter of benchmark seeds, fixed at 16 MB. A larger benchmark only raises the false positive rate.

    A seed's high bits select a word, and three groups of its low bits each select a bit in that word.
    """

    _SHIFTS = (0, 6, 12)

    def __init__(self, seeds_df: DataFrame):
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
                for shift in self._SHIFTS
            )
        )
        word_index = F.shiftrightunsigned("seed", 64 - _FILTER_WORD_BITS).alias("word")
        nonzero_words = (
            seeds_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        self._words = np.zeros(1 << _FILTER_WORD_BITS, np.uint64)
        self._words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that may be seeds."""
        words = self._words[(hashes >> (64 - _FILTER_WORD_BITS)).view(np.int64)]
        indices = np.flatnonzero(words)
        for shift in self._SHIFTS:
            indices = indices[words[indices] >> (hashes[indices] >> shift & 63) & 1 > 0]
        return indices


def _tokenize(texts: Column) -> Words:
    return Words(pc.utf8_lower(texts), _SEPARATORS)


def _extract_item_seeds(batch: pa.RecordBatch, min_match: int) -> pa.RecordBatch:
    words = _tokenize(batch["text"])
    starts = np.flatnonzero(words.room >= min_match)
    row_indices = words.text_of[starts]
    seeds = words.gram_hashes(min_match)[starts].view(np.int64)
    item_ids = batch["doc_id"].take(row_indices)
    offsets = starts - words.bounds[row_indices]
    return pa.record_batch(
        {
            "item_id": item_ids,
            "seed": seeds,
            "at": offsets,
            "tokens": words.counts[row_indices],
        }
    )


def _find_document_seeds(
    batch: pa.RecordBatch, min_match: int, bloom_filter: _SeedBloomFilter
) -> pa.RecordBatch:
    words = _tokenize(batch["text"])
    ngram_hashes = words.gram_hashes(min_match)
    starts = bloom_filter.passing(ngram_hashes)
    row_indices, seeds = np.unique(
        [
            np.searchsorted(words.bounds, starts, "right") - 1,
            ngram_hashes[starts].view(np.int64),
        ],
        axis=1,
    )
    return pa.record_batch({"doc_id": batch["doc_id"].take(row_indices), "seed": seeds})


def _compute_tilings(batch: pa.RecordBatch, min_match: int) -> pa.RecordBatch:
    def hash_tokens(texts: Column) -> list[np.ndarray]:
        words = _tokenize(texts)
        return np.split(words.hashes, words.bounds[1:-1])

    items = batch["items"].flatten()
    counts = pc.list_value_length(batch["items"]).to_numpy()
    tilers = [Tiler(doc, min_match) for doc in hash_tokens(batch["text"])]
    doc_indices = np.repeat(np.arange(len(batch)), counts)
    tilings, coverage = [], []
    for doc_index, item in zip(doc_indices, hash_tokens(items.field("text"))):
        tilings.append(tilers[doc_index].tiles(item))
        coverage.append(sum(tile.length for tile in tilings[-1]) / max(len(item), 1))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "item_id": items.field("item_id"),
            "coverage": coverage,
            "tiles": pa.array(tilings, pa.list_(_TILE_ARROW_TYPE)),
        }
    )
