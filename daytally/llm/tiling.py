"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993) between a document and its candidate items."""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from daytally.llm.arrays import concat_ranges
from daytally.llm.words import HASH_BASE

_INVERSE_BASE = pow(HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class Tiler:
    """An index of a document's seeds (n-grams of `min_match` tokens), sorted by hash.

    Every tile consists of seeds, so an item is only compared with the spans covered by its own seeds. A document that
    quotes an entire benchmark is therefore scanned once rather than once per item.
    """

    def __init__(self, doc: np.ndarray, min_match: int):
        starts, seeds = _Tokens(doc).free_runs(min_match)
        order = np.argsort(seeds)
        self._doc = doc
        self._min_match = min_match
        self._seeds = seeds[order]
        self._starts = starts[order]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Find tiles by repeatedly marking the longest common run of at least `min_match` unmarked tokens.

        Ties are broken by the earliest position in `item`, then by the earliest position in the document. Tiles never
        overlap.
        """
        pattern = _Tokens(item)
        positions = self._covered_by(pattern)
        text = _Tokens(
            self._doc[positions], breaks=np.flatnonzero(np.diff(positions) > 1) + 1
        )
        tiles = []
        max_length = min(len(item), len(positions))
        while length := _longest_match_length(
            pattern, text, self._min_match, max_length
        ):
            tiles += [
                Tile(start, int(positions[idx]), length)
                for start, idx in _mark_matches(pattern, text, length)
            ]
            max_length = length - 1
        return tiles

    def _covered_by(self, pattern: "_Tokens") -> np.ndarray:
        """Return the sorted positions of the document tokens covered by a seed of `pattern`."""
        seeds = np.unique(pattern.free_runs(self._min_match)[1])
        lower, upper = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        return np.unique(
            self._starts[concat_ranges(lower, upper - lower), None]
            + np.arange(self._min_match)
        )


class _Tokens:
    """A token sequence that tracks marked tokens and uses prefix hashes to hash any run in constant time.

    Runs never cross a position in `breaks`.
    """

    def __init__(self, tokens: np.ndarray, breaks: Sequence[int] = ()):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(tokens), base, np.uint64))
            for base in (HASH_BASE, _INVERSE_BASE)
        )
        ends = np.array([*breaks, len(tokens)])
        self.tokens = tokens
        self._running = np.append(np.uint64(0), np.cumsum(tokens * powers))
        self._free_ahead = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(
            len(tokens)
        )

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all runs of `length` unmarked tokens."""
        starts = np.flatnonzero(self._free_ahead >= length)
        return (
            starts,
            (self._running[starts + length] - self._running[starts])
            * self._inverse_powers[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return self._free_ahead[start] >= length

    def mark(self, start: int, length: int) -> None:
        self._free_ahead[start : start + length] = 0
        self._free_ahead[:start] = np.minimum(
            self._free_ahead[:start], np.arange(start, 0, -1)
        )


def _longest_match_length(
    pattern: _Tokens, text: _Tokens, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked runs of both sequences share a hash, or 0 if none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if np.isin(text.free_runs(length)[1], pattern.free_runs(length)[1]).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_matches(
    pattern: _Tokens, text: _Tokens, length: int
) -> Iterator[tuple[int, int]]:
    """Mark common unmarked runs of `length` tokens from left to right, yielding their start in each sequence."""
    (item_starts, item_hashes), (doc_starts, doc_hashes) = pattern.free_runs(
        length
    ), text.free_runs(length)
    is_candidate = np.isin(doc_hashes, item_hashes)
    starts_by_hash = defaultdict(deque)
    for start, run_hash in zip(
        doc_starts[is_candidate].tolist(), doc_hashes[is_candidate].tolist()
    ):
        starts_by_hash[run_hash].append(start)
    for start, run_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        while starts_by_hash[run_hash] and pattern.is_free(start, length):
            doc_start = starts_by_hash[run_hash].popleft()
            run = pattern.tokens[start : start + length]
            if text.is_free(doc_start, length) and np.array_equal(
                run, text.tokens[doc_start : doc_start + length]
            ):
                pattern.mark(start, length)
                text.mark(doc_start, length)
                yield start, doc_start
