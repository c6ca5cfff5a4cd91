"""Exact substring deduplication across documents, using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects an anchor n-gram in every window of the minimum match
length. The selection depends only on the words in the window, so two copies of a passage always share an anchor:

1. Each document block shuffles its distinct anchors to owner partitions. Anchors in multiple documents become seeds.
2. Occurrences of a seed are grouped, along with their context words, and extended in both directions while they match.
3. Matches that reach the minimum length are shuffled back to their block and merged into maximal duplicate spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daytally.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    unpack_column,
    min_per_group,
    factorize,
    factorize_pairs,
    pack_by_destination,
    concat_ranges,
)
from daytally.llm.corpus import BLOCK_BYTES, assign_blocks, select_clean_texts
from daytally.llm.words import Words, hash_bytes
from daytally.operators.joins import get_shuffle_partitions

_ANCHORS_SCHEMA = "owner long, block array<int>, anchor array<long>, times array<int>, in_several array<boolean>"
_SEEDS_SCHEMA = "block long, anchor array<long>, crowded array<boolean>"
_CONTEXTS_SCHEMA = (
    "owner long, block array<int>, doc_id array<long>, at array<long>, "
    "before array<int>, after array<int>, copy array<int>, context binary"
)
_MATCHES_SCHEMA = "block long, start array<long>, end array<long>"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    crowd: int = 500,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also appears in a document with a smaller id.

    Returns one row per input row with `doc_id`, `text` (the remaining words joined by single spaces), `n_words`,
    `n_removed` and `repeats` (the maximal removed spans as word positions, end exclusive). Words are split on ASCII
    whitespace and compared byte for byte, always against the original input.

    The other parameters only affect performance. A seed with more than `crowd` occurrences is treated as a hot key and
    partitioned by context hash instead, so a phrase that appears in every document does not overload one task.

    Nothing is removed from null, empty or short texts, or for repetition within a text. Long texts are not truncated.
    Rows with the same id are all returned and are not deduplicated against each other. A null id is treated as the
    largest id. Empty input returns an empty result, and other columns are ignored.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    blocked_docs, num_blocks = assign_blocks(
        select_clean_texts(docs), block_bytes, at_least=get_shuffle_partitions(docs)
    )
    blocks = blocked_docs.groupBy("block")
    search = _SubstringSearch(min_words, anchor_words, crowd, owners=num_blocks)
    anchors = blocks.applyInArrow(
        lambda block: search.list_anchors(block), _ANCHORS_SCHEMA
    )
    seeds = anchors.groupBy("owner").applyInArrow(
        lambda partition: search.find_seeds(partition), _SEEDS_SCHEMA
    )
    contexts = blocks.cogroup(seeds.groupBy("block")).applyInArrow(
        lambda block, block_seeds: search.cut_contexts(block, block_seeds),
        _CONTEXTS_SCHEMA,
    )
    matches = contexts.groupBy("owner").applyInArrow(
        lambda partition: search.extend(partition), _MATCHES_SCHEMA
    )
    return blocks.cogroup(matches.groupBy("block")).applyInArrow(
        _remove_matched_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SubstringSearch:
    min_words: int
    anchor_words: int
    crowd: int
    owners: int

    @property
    def slack(self) -> int:
        """The number of words a match needs in addition to its anchor."""
        return self.min_words - self.anchor_words

    def winnow(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start, anchor start and anchor hash. The anchor is the leftmost minimum-hash n-gram."""
        ngram_hashes = words.gram_hashes(self.anchor_words)
        rolling_min = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while width <= self.slack:
            step = min(width, self.slack + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        windows = np.flatnonzero(words.room >= self.min_words)
        positions = (rolling_min[windows] & _LOW_32_BITS_MASK).view(np.int64)
        return windows, positions, ngram_hashes[positions].view(np.int64)

    def list_anchors(self, block: pa.Table) -> pa.Table:
        words = Words(block["text"])
        _, positions, anchors = self.winnow(words)
        positions, anchors = (
            values[np.diff(positions, prepend=-1) != 0]
            for values in (positions, anchors)
        )
        anchors, groups, counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        return pack_by_destination(
            "owner",
            anchors % self.owners,
            block=np.full(len(anchors), block["block"][0].as_py(), np.int32),
            anchor=anchors,
            times=counts.astype(np.int32),
            in_several=np.bincount(
                groups,
                min_per_group(groups, words.text_of[positions])
                < words.text_of[positions],
            )
            > 0,
        )

    def find_seeds(self, partition: pa.Table) -> pa.Table:
        block_ids = unpack_column(partition, "block")
        anchors = unpack_column(partition, "anchor")
        groups = factorize(anchors)
        is_seed = (np.bincount(groups)[groups] > 1) | unpack_column(
            partition, "in_several"
        )
        is_hot = (
            np.bincount(groups, unpack_column(partition, "times"))[groups] > self.crowd
        )
        return pack_by_destination(
            "block",
            block_ids[is_seed],
            anchor=anchors[is_seed],
            crowded=is_hot[is_seed],
        )

    def cut_contexts(self, block: pa.Table, seeds: pa.Table) -> pa.Table:
        """Emit each seed with the words of the windows that selected it. Hot seeds get one context per window.

        Only the first `copy` of a context in this block includes the text; others in the same document reuse its
        result. A copy in a later document is already known to match. It gets `copy` -1 and is routed to the owner
        with this block's id, so duplicate contexts do not cause skew.
        """
        block = _sort_block(block)
        words = Words(block["text"])
        block_id = block["block"][0].as_py()
        windows, positions, anchors = self.winnow(words)
        seed_idx = (
            pc.index_in(anchors, pa.array(unpack_column(seeds, "anchor")))
            .fill_null(-1)
            .to_numpy()
        )
        windows, positions, anchors, seed_idx = (
            values[seed_idx >= 0] for values in (windows, positions, anchors, seed_idx)
        )
        is_hot = unpack_column(seeds, "crowded")[seed_idx]

        first_idx = np.flatnonzero((np.diff(positions, prepend=-1) != 0) | is_hot)
        lengths = np.diff(first_idx, append=len(positions)) + self.min_words - 1
        starts, positions, anchors, is_hot = (
            values[first_idx] for values in (windows, positions, anchors, is_hot)
        )
        contexts = words.phrases(concat_ranges(starts, lengths), lengths)
        doc_ids = (
            block["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[words.text_of[positions]]
        )
        context_ids = factorize(contexts)
        is_first = min_per_group(context_ids, starts) == starts
        is_match = min_per_group(context_ids, doc_ids) < doc_ids

        data, offsets = to_byte_buffer(contexts.filter(is_hot))
        anchors[is_hot] = hash_bytes(data, offsets[:-1], np.diff(offsets)).view(
            np.int64
        )
        packed = pack_by_destination(
            "owner",
            np.where(is_match, block_id, anchors % self.owners),
            block=np.full(len(positions), block_id, np.int32),
            doc_id=doc_ids,
            at=positions,
            before=(positions - starts).astype(np.int32),
            after=(starts + lengths - positions - self.anchor_words).astype(np.int32),
            copy=np.where(is_match, -1, context_ids).astype(np.int32),
            context=pc.if_else(is_first, contexts, ""),
        )
        return packed.drop_columns("context").append_column(
            "context", _compress_contexts(packed["context"])
        )

    def extend(self, partition: pa.Table) -> pa.Table:
        """Return, for each block, the spans around its seeds that match an earlier document."""
        block_ids, positions, context_ids = (
            unpack_column(partition, name).astype(np.int64)
            for name in ("block", "at", "copy")
        )
        doc_ids, before, after = (
            unpack_column(partition, name).copy()
            for name in ("doc_id", "before", "after")
        )
        contexts = _decompress_contexts(partition["context"])
        has_text = pc.binary_length(contexts).to_numpy() > 0
        is_pending = context_ids >= 0
        extents = self.reach(
            Words(contexts.filter(has_text)),
            doc_ids[has_text],
            before[has_text],
            after[has_text],
        )
        before[is_pending], after[is_pending] = extents[
            :, factorize_pairs(block_ids[is_pending], context_ids[is_pending])
        ]
        is_match = before >= 0
        return pack_by_destination(
            "block",
            block_ids[is_match],
            start=(positions - before)[is_match],
            end=(positions + self.anchor_words + after)[is_match],
        )

    def reach(
        self, words: Words, doc_ids: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        """Count the words left and right of each anchor in a `min_words` match with a smaller id, or -1 if none."""
        word_ids = factorize(words.spellings)
        anchor_starts = words.bounds[:-1] + before
        anchor_lengths = np.full(len(doc_ids), self.anchor_words)
        seed_groups = _extend_matches(
            np.zeros_like(doc_ids),
            word_ids,
            anchor_starts,
            +1,
            anchor_lengths,
            self.anchor_words,
        )[-1]
        left_history = _extend_matches(
            seed_groups, word_ids, anchor_starts - 1, -1, before, self.slack
        )
        right_history = _extend_matches(
            seed_groups,
            word_ids,
            anchor_starts + self.anchor_words,
            +1,
            after,
            self.slack,
        )

        left_extents, right_extents = extents = np.full((2, len(doc_ids)), -1)
        for left_length, (left_groups, right_groups) in enumerate(
            zip(left_history, reversed(right_history))
        ):
            active = np.flatnonzero((left_groups >= 0) & (right_groups >= 0))
            groups = factorize_pairs(left_groups[active], right_groups[active])
            duplicates = active[
                min_per_group(groups, doc_ids[active]) < doc_ids[active]
            ]
            left_extents[duplicates] = left_length
            right_extents[duplicates] = np.maximum(
                right_extents[duplicates], self.slack - left_length
            )
        return extents


def _extend_matches(
    groups: np.ndarray,
    word_ids: np.ndarray,
    starts: np.ndarray,
    direction: int,
    max_lengths: np.ndarray,
    steps: int,
) -> list[np.ndarray]:
    """Extend groups of matching occurrences one word at a time and return the group ids after 0 to `steps` words.

    Groups are split where their members differ, which avoids pairwise comparisons. An occurrence gets group id -1
    once it is the only member of its group or exceeds its limit in `max_lengths`.
    """
    history = [groups]
    for step in range(steps):
        active = np.flatnonzero((groups >= 0) & (max_lengths > step))
        subgroups = factorize_pairs(
            groups[active], word_ids[starts[active] + direction * step]
        )
        groups = np.full(len(groups), -1)
        groups[active] = np.where(np.bincount(subgroups)[subgroups] > 1, subgroups, -1)
        history.append(groups)
    return history


def _remove_matched_spans(block: pa.Table, matches: pa.Table) -> pa.Table:
    block = _sort_block(block)
    words = Words(block["text"])
    start_counts, end_counts = (
        np.bincount(unpack_column(matches, name), minlength=len(words) + 1)
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    span_continues = is_removed & words.ahead(is_removed, 1)
    first_idx = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
    last_idx = np.flatnonzero(is_removed & ~span_continues)
    text_idx = words.text_of[first_idx]
    spans = pa.StructArray.from_arrays(
        [first_idx - words.bounds[text_idx], last_idx + 1 - words.bounds[text_idx]],
        ["start", "end"],
    )
    n_removed = np.bincount(words.text_of[is_removed], minlength=len(block))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": words.phrases(
                np.flatnonzero(~is_removed), words.counts - n_removed
            ),
            "n_words": words.counts,
            "n_removed": n_removed,
            "repeats": to_list_array(
                spans, np.bincount(text_idx, minlength=len(block))
            ),
        }
    )


def _compress_contexts(contexts: pa.ChunkedArray) -> pa.Array:
    """Compress contexts, which dominate the shuffle. Zstandard halves text size compared with Spark's default codec."""
    joined = pc.binary_join(contexts, "\n").cast(pa.binary()).to_pylist()
    return pa.array(
        [
            len(text).to_bytes(8) + pa.compress(text, "zstd", asbytes=True)
            for text in joined
        ],
        pa.binary(),
    )


def _decompress_contexts(compressed: pa.ChunkedArray) -> pa.Array:
    joined = [
        pa.decompress(blob[8:], int.from_bytes(blob[:8]), "zstd", asbytes=True)
        for blob in compressed.to_pylist()
    ]
    return pc.split_pattern(pa.array(joined, pa.large_binary()), "\n").flatten()


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically so that word indices are the same in every pass."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
