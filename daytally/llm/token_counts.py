"""Exact token counts from a tokenizer compiled to finite-state transducers, without materializing the tokens."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daytally.llm.arrays import counts_to_offsets
from daytally.llm.corpus import BLOCK_BYTES, map_texts, select_clean_texts
from daytally.llm.transducers import BpeTransducer, PreTokenizer
from daytally.llm.vocabulary import broadcast_definition, get_bpe_merges, token_to_bytes


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using the byte-level BPE in a `tokenizers` JSON file.

    Special tokens are not added, but one that appears literally in a text counts as one token. Requires no shuffle.

    Null and empty texts have zero tokens, and long texts are not truncated. All rows are returned, including those
    with null or duplicate ids. Empty input returns an empty result, and other columns are ignored. Unsupported
    tokenizer types raise a ValueError.
    """
    definition = broadcast_definition(docs.sparkSession, tokenizer_path)
    _require_byte_level_bpe(json.loads(definition.value))

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        n_tokens = _compile_counter(definition.value).count(batch["text"])
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )

    return map_texts(
        select_clean_texts(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        BLOCK_BYTES,
    )


class TokenCounter:
    """Counts tokens using transducers compiled from a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._merger = BpeTransducer(
            [
                (token_to_bytes(left), token_to_bytes(right))
                for left, right in get_bpe_merges(config["model"])
            ]
        )
        self._splitter = PreTokenizer()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = (
            "|".join(rf"\Q{content}\E" for content in special_tokens) or r"[^\s\S]"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        segments = pc.split_pattern_regex(texts, self._special)
        segment_counts = pc.list_value_length(segments).to_numpy()
        pre_tokens, offsets = self._splitter.split(segments.flatten())
        encoded = pc.dictionary_encode(pre_tokens)
        token_counts = np.fromiter(
            map(self._merger.count, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        cumulative_counts = counts_to_offsets(token_counts[encoded.indices.to_numpy()])
        return (
            np.diff(cumulative_counts[offsets[counts_to_offsets(segment_counts)]])
            + segment_counts
            - 1
        )


@lru_cache(maxsize=1)
def _compile_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _require_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
