import random
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.llm import transducers
from daytally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from daytally.llm.token_counts import TokenCounter, count_tokens
from daytally.llm.transducers import PreTokenizer, compose_prefixes
from daytally.llm.vocabulary import token_to_bytes, resolve_tokenizer_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_sentences,
)

FRAGMENTS = [
    *"aelrstvS '\n\t\u00a0\x85\x1c1½.=-é漢🙂\u0301",
    "the",
    "ing",
    " inter",
    "<|endoftext|>",
    "<|endof",
    "=" * 70,
    " " * 9,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )


def test_prefix_scan_composes_maps_in_order():
    maps = np.array([np.random.default_rng(seed).permutation(9) for seed in range(37)])
    assert np.array_equal(
        compose_prefixes(maps),
        list(accumulate(maps, lambda acc, mapping: mapping[acc])),
    )


def test_pre_tokenizer_matches_reference_on_all_short_strings(library):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("xsrel1!' \n", repeat=length)
    ]
    pieces, offsets = PreTokenizer().split(pa.array(texts))
    pieces = pieces.to_pylist()
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert pieces[start:end] == [
            token_to_bytes(piece)
            for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_counts_match_reference_tokenizer(library, counter, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_full_transition_table_resets_without_affecting_counts(
    library, counter, monkeypatch
):
    monkeypatch.setattr(transducers, "_MOST_TRANSITIONS", 7)
    text = generate_sentences(random.Random(1), 40)
    assert counter.count(pa.array([text])).tolist() == [len(library.encode(text))]


def test_handles_edge_case_rows(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(random.Random(2), 8000),
        "a" * 50_000,
        "a<|endoftext|><|endoftext|> b",
    ]
    rows = [*enumerate(texts), (None, "no id"), (20, "twice"), (20, "twice")]
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    expected = (
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    )
    assert collect_sorted_rows(counts_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER))
