"""Batch-encode texts to token ids that exactly match the output of the `tokenizers` library."""

import json
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daytally.llm.arrays import Column, to_byte_buffer, counts_to_offsets, concat_ranges
from daytally.llm.vocabulary import get_bpe_merges, token_to_bytes
from daytally.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Latin letters, plus punctuation that cannot start a contraction or special token.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:;=-@\[-`{-~]{1,40}$"
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_PROBE_TEXT = ' It\'s  Übermäßig,\t(TWO-fold)...\n\nDéjà_vu! 42 "quoted?" '
_ENCODE_BATCH_SIZE = 256


class Encoder:
    """A generic encoder that supports any tokenizer by delegating to the `tokenizers` library."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Column) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        ids, counts = [np.empty(0, TOKEN_ID_DTYPE)], []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    TOKEN_ID_DTYPE,
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder(Encoder):
    """A much faster encoder for BPE tokenizers that lowercase, use an end-of-word suffix and drop whitespace.

    Each distinct word is encoded once. Plain words use vectorized BPE merges; the rest fall back to the library.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        model = json.loads(definition)["model"]
        vocabulary = model["vocab"]
        merges = get_bpe_merges(model)
        bytes_to_id = {
            token_to_bytes(token): token_id for token, token_id in vocabulary.items()
        }
        word_suffix = model["end_of_word_suffix"].encode()
        self._inner_byte = np.array([bytes_to_id[bytes([byte])] for byte in range(256)])
        self._last_byte = np.array(
            [bytes_to_id[bytes([byte]) + word_suffix] for byte in range(256)]
        )
        self._pairs = pd.Index(
            [
                vocabulary[left] * len(vocabulary) + vocabulary[right]
                for left, right in merges
            ]
        )
        self._merged = np.array([vocabulary[left + right] for left, right in merges])
        self._size = len(vocabulary)

    def encode(self, texts: Column) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        dict_array = pc.dictionary_encode(words.spellings)
        unique_words = dict_array.dictionary.view(pa.large_string())
        is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = self._encode_plain(
            pc.utf8_lower(unique_words.filter(is_plain))
        ), super().encode(unique_words.filter(~is_plain))
        ids, counts = map(np.concatenate, zip(*encoded))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )[dict_array.indices.to_numpy()]
        return ids[
            concat_ranges(counts_to_offsets(counts)[indices], counts[indices])
        ], np.diff(counts_to_offsets(counts[indices])[words.bounds])

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split words into runs of letters or punctuation and apply BPE merges within each run."""
        data, offsets = to_byte_buffer(words)
        is_boundary = np.diff(_IS_PUNCTUATION[data], prepend=False, append=False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = np.where(is_boundary[1:], self._last_byte[data], self._inner_byte[data])
        counts = self._merge(ids, boundaries[:-1], np.diff(boundaries))
        tokens_per_word = np.diff(
            counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        )
        return (
            ids[concat_ranges(boundaries[:-1], counts)].astype(TOKEN_ID_DTYPE),
            tokens_per_word,
        )

    def _merge(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to each run of `ids` in place and return the new run lengths.

        Runs of equal length are processed as a matrix. After one merge each, they are stacked with the runs that are
        one token shorter.
        """
        counts = lengths.copy()
        max_length = lengths.max(initial=1)
        active_runs = np.empty(0, np.int64)
        matrix = np.empty((0, max_length), np.int64)
        for length in range(max_length, 1, -1):
            new_runs = np.flatnonzero(lengths == length)
            columns = np.arange(length)
            active_runs = np.append(active_runs, new_runs)
            matrix = np.vstack([matrix, ids[starts[new_runs, None] + columns]])
            pairs = matrix[:, :-1] * self._size + matrix[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            is_done = best_ranks < 0
            (
                ids[starts[active_runs[is_done], None] + columns],
                counts[active_runs[is_done]],
            ) = (matrix[is_done], length)
            matrix = matrix[
                ~is_done[:, None] & (columns != merge_pos[:, None])
            ].reshape(-1, length - 1)
            active_runs, matrix[np.arange(len(matrix)), merge_pos[~is_done]] = (
                active_runs[~is_done],
                self._merged[best_ranks[~is_done]],
            )
        ids[starts[active_runs]], counts[active_runs] = matrix[:, 0], 1
        return counts


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the fastest encoder for this tokenizer that matches the library's output on a probe text."""
    generic_encoder = Encoder(definition)
    config = json.loads(definition)
    if not config["model"].get("end_of_word_suffix") or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        return generic_encoder
    word_encoder = WordEncoder(definition)
    probe = pa.array([_PROBE_TEXT])
    return (
        word_encoder
        if np.array_equal(
            word_encoder.encode(probe)[0], generic_encoder.encode(probe)[0]
        )
        else generic_encoder
    )
