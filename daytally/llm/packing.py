"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daytally.llm.arrays import from_byte_buffer, counts_to_offsets, concat_ranges
from daytally.llm.corpus import BLOCK_BYTES, assign_blocks, select_clean_texts
from daytally.llm.encoding import TOKEN_ID_DTYPE, encoder_for
from daytally.llm.vocabulary import broadcast_definition

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_UNAVAILABLE = 1 << 30


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the tokens into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` within the document, `length`, `ids` as little-endian uint32 values,
    `doc_tokens`, `sequence_id` and `offset` within the sequence. Sequence ids are unique but not consecutive.
    A document is split only if it exceeds `capacity` or falls in a block's underfilled leftover sequence.

    The corpus is partitioned into blocks of about `block_bytes`, and each block is packed independently by an online
    algorithm, longest piece first. The result does not depend on input partitioning or row order. The tokenizer is
    loaded from a `tokenizers` JSON file and adds no special tokens.

    A null or empty text produces only `end_id`. All rows are packed, including those with null or duplicate ids.
    Empty input gives empty output, and other columns are ignored.
    """
    tokenizer_definition = broadcast_definition(docs.sparkSession, tokenizer_path)
    texts, num_blocks = assign_blocks(select_clean_texts(docs), block_bytes)

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, token_counts = encoder_for(tokenizer_definition.value).encode(
            block["text"]
        )
        ids = np.insert(ids, np.cumsum(token_counts), end_id)
        doc_tokens = token_counts + 1

        doc_starts = counts_to_offsets(doc_tokens)
        piece_counts = -(-doc_tokens // capacity)
        starts = np.repeat(doc_starts[:-1], piece_counts) + capacity * concat_ranges(
            0, piece_counts
        )
        starts, sequence_ids, offsets = _pack_pieces(
            starts, np.diff(starts, append=len(ids)), capacity
        )
        doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
        return pa.table(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts - doc_starts[doc_indices],
                "length": np.diff(starts, append=len(ids)),
                "ids": from_byte_buffer(
                    ids, TOKEN_ID_DTYPE.itemsize * np.append(starts, len(ids))
                ).cast(pa.binary()),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids * num_blocks + block["block"][0].as_py(),
                "offset": offsets,
            }
        )

    return texts.groupBy("block").applyInArrow(pack_block, _PIECES_SCHEMA)


def _pack_pieces(
    piece_starts: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Pack the pieces starting at the given token positions and return their final starts, sequence ids and offsets.

    If the shortest sequence is at most half full, its tokens are moved to the largest gaps in the others, if they fit.
    """
    order = np.argsort(-lengths, kind="stable")
    placements = np.c_[
        piece_starts[order],
        list(place_by_sum_of_squares(lengths[order].tolist(), capacity)),
    ]
    levels = np.bincount(placements[:, 1], lengths[order]).astype(np.int64)
    (shortest,), targets = np.split(np.argsort(levels, kind="stable"), [1])
    gap_starts = counts_to_offsets(capacity - levels[targets])
    if levels[shortest] <= min(capacity // 2, gap_starts[-1]):
        old_starts, _, old_offsets = placements[placements[:, 1] == shortest].T
        splits = np.union1d(old_offsets, gap_starts[gap_starts < levels[shortest]])
        piece, gap = (
            np.searchsorted(starts, splits, "right") - 1
            for starts in (old_offsets, gap_starts)
        )
        moved = np.c_[
            old_starts[piece] + splits - old_offsets[piece],
            targets[gap],
            levels[targets[gap]] + splits - gap_starts[gap],
        ]
        placements = np.vstack([placements[placements[:, 1] != shortest], moved])
    return placements[np.argsort(placements[:, 0])].T


def place_by_sum_of_squares(
    lengths: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield a sequence id and an offset within that sequence for each item length, in input order.

    `open_counts[level]` is the number of partially filled sequences with `level` tokens. Each item goes to the fill level
    that minimises the sum of squares of these counts, with ties going to the highest level. Level 0 opens a new sequence.
    """
    open_counts = np.zeros(capacity + 1, np.int32)
    # Change in the sum of squares from removing or adding a sequence at each level. Empty and full ones are excluded.
    remove_cost = np.full(capacity + 1, _UNAVAILABLE, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[0] = add_cost[capacity] = 0
    open_sequences: defaultdict[int, list[int]] = defaultdict(list)
    num_sequences = 0

    def update_level(level: int, delta: int) -> None:
        open_counts[level] += delta
        remove_cost[level] = (
            1 - 2 * open_counts[level] if open_counts[level] else _UNAVAILABLE
        )
        add_cost[level] = 1 + 2 * open_counts[level]

    for length in lengths:
        costs = remove_cost[: capacity - length + 1] + add_cost[length:]
        level = capacity - length - int(costs[::-1].argmin())
        if level:
            sequence_id = open_sequences[level].pop()
            update_level(level, -1)
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        if level + length < capacity:
            open_sequences[level + length].append(sequence_id)
            update_level(level + length, +1)
        yield sequence_id, level
