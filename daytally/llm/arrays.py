"""NumPy and Arrow array helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Column = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values bijectively with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def factorize_pairs(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    """Encode each pair of `factorize` codes as a single integer code."""
    return factorize(left_codes << 32 | right_codes)


def min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each element's group. Group ids must be less than the number of elements."""
    group_mins = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def to_byte_buffer(texts: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_by_destination(
    key_column: str, destinations: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Pack entries into one row per destination, with a list of values in each column.

    Small entries are much cheaper to shuffle in batches than as individual rows.
    """
    sort_indices = np.argsort(destinations, kind="stable")
    unique_destinations, counts = np.unique(destinations, return_counts=True)
    list_columns = {
        name: to_list_array(pc.take(values, sort_indices), counts)
        for name, values in columns.items()
    }
    return pa.table({key_column: unique_destinations.astype(np.int64), **list_columns})


def unpack_column(packed: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column produced by `pack_by_destination` into a NumPy array."""
    return pc.list_flatten(packed[name]).to_numpy()
