"""Word shingling, tensored MinHash keys and exact candidate verification within a single task."""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.arrays import (
    to_list_array,
    min_per_group,
    mix64,
    factorize,
    factorize_pairs,
    counts_to_offsets,
    concat_ranges,
)
from daytally.llm.words import Words

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest string, halves array<long>"

_HASHES_PER_HALF_KEY = 3


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH in which each hash table is keyed by a pair of half keys.

    Each document gets `halves` half keys of a few minhashes each. Every pair is used, so L tables need the minhashes
    of only about sqrt(2L) half keys (Andoni and Indyk, FOCS 2006).
    """

    shingle_words: int
    similarity: Fraction
    halves: int

    @classmethod
    def tuned(
        cls, shingle_words: int, similarity: float, miss_rate: float
    ) -> "TensoredMinHash":
        """Create an instance with the fewest half keys whose false negative rate at `similarity` is at most `miss_rate`."""
        if not (shingle_words >= 1 and 0 < similarity <= 1 and miss_rate > 0):
            raise ValueError(
                "shingle_words and miss_rate must be positive, and similarity above 0 and at most 1"
            )
        match_prob = similarity**_HASHES_PER_HALF_KEY
        num_half_keys = next(
            n
            for n in count(2)
            if (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1)
            <= miss_rate
        )
        return cls(
            shingle_words,
            Fraction(similarity).limit_denominator(1_000_000),
            num_half_keys,
        )

    def sign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's signature: its distinct shingle count, shingle set digest and half keys."""
        shingles, sizes = self._hashed_sets(_words(batch))
        digests = [
            hashlib.sha256(shingles[start:end]).hexdigest()[:32]
            for start, end in pairwise(counts_to_offsets(sizes))
        ]
        half_keys = to_list_array(
            self._half_keys(shingles, sizes).ravel(),
            np.where(sizes > 0, self.halves, 0),
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_digest": digests,
                "halves": half_keys,
            }
        )

    def list_shingles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the `text` column with a `shingles` column of distinct shingle hashes."""
        shingles, sizes = self._hashed_sets(_words(batch))
        return batch.drop_columns("text").append_column(
            "shingles", to_list_array(shingles.view(np.int64), sizes)
        )

    def link(self, docs: pa.Table) -> pa.Table:
        """Connect the `group`s of documents that share an LSH bucket and meet the exact Jaccard similarity threshold.

        Documents already in the same connected component are not compared. Returns one edge from each component's
        smallest group (`src`) to each of its other groups (`dst`), so the output is never larger than the input.
        """
        docs = docs.filter(Words(docs["text"]).counts > 0)
        words = _words(docs)
        groups = docs["group"].to_numpy()
        half_keys = self._half_keys(*self._hashed_sets(words))
        doc_indices, shingles = self._exact_sets(words)
        sizes = np.bincount(doc_indices, minlength=len(docs))
        is_shared = np.bincount(shingles)[shingles] > 1
        shared_counts = np.bincount(doc_indices[is_shared], minlength=len(docs))
        shingles = shingles[is_shared]
        starts = counts_to_offsets(shared_counts)
        labels = factorize(groups)
        last_doc_by_shingle = np.full(len(words), -1)

        def filter_by_jaccard(
            doc: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            union = sizes[doc] + sizes[candidates] - overlap
            return candidates[
                self.similarity.denominator * overlap
                >= self.similarity.numerator * union
            ]

        for doc in range(len(docs)):
            candidates = doc + np.flatnonzero(labels[doc:] != labels[doc])
            candidates = filter_by_jaccard(
                doc,
                candidates,
                np.minimum(shared_counts[doc], shared_counts[candidates]),
            )
            candidates = candidates[
                (half_keys[candidates] == half_keys[doc]).sum(axis=1) >= 2
            ]
            if len(candidates):
                last_doc_by_shingle[shingles[starts[doc] : starts[doc + 1]]] = doc
                is_in_doc = (
                    last_doc_by_shingle[
                        shingles[
                            concat_ranges(starts[candidates], shared_counts[candidates])
                        ]
                    ]
                    == doc
                )
                overlap = np.add.reduceat(
                    is_in_doc,
                    counts_to_offsets(shared_counts[candidates])[:-1],
                    dtype=np.int64,
                )
                labels[
                    np.isin(labels, labels[filter_by_jaccard(doc, candidates, overlap)])
                ] = labels[doc]
        roots = min_per_group(labels, groups)
        return pa.table({"src": roots, "dst": groups}).filter(roots != groups)

    def _shingle_starts(self, words: Words) -> np.ndarray:
        """Return each shingle's start index. A non-empty text with too few words gets one shingle, at its first word."""
        is_start = words.room >= self.shingle_words
        is_start[words.bounds[:-1][words.counts > 0]] = True
        return np.flatnonzero(is_start)

    def _hashed_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
        starts = self._shingle_starts(words)
        shingles = words.gram_hashes(self.shingle_words)[starts]
        bounds = np.searchsorted(starts, words.bounds)
        for start, end in pairwise(bounds):
            shingles[start:end].sort()
        is_first = np.append(shingles != np.roll(shingles, 1), True)
        is_first[bounds] = True
        return shingles[is_first[:-1]], np.diff(counts_to_offsets(is_first)[bounds])

    def _exact_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, shingle id) pairs, sorted by text. Ids are factorized from words, not hashed."""
        shingles = word_ids = factorize(words.spellings) + 1
        for offset in range(1, self.shingle_words):
            shingles = factorize_pairs(shingles, words.ahead(word_ids, offset))
        starts = self._shingle_starts(words)
        packed_pairs = np.sort(
            words.text_of[starts] << 32 | factorize(shingles[starts])
        )
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def _half_keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one row of half keys per non-empty shingle set. Each key is seeded with its column number."""
        values = shingles.astype(np.uint32)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.halves * _HASHES_PER_HALF_KEY + 1)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        keys = mix64(np.arange(1, self.halves + 1))
        for part in np.split(minhashes, _HASHES_PER_HALF_KEY, axis=1):
            keys = mix64(keys + part)
        return keys.view(np.int64)


def _words(docs: pa.RecordBatch | pa.Table) -> Words:
    return Words(pc.ascii_lower(docs["text"]))
