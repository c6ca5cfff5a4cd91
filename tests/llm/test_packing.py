import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.llm.encoding import WordEncoder, encoder_for
from daytally.llm.packing import pack_documents, place_by_sum_of_squares
from daytally.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from daytally.llm.vocabulary import resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_sentences

FRAGMENTS = [
    *"aeinrstAEZÀÉßÿ×İΣ 09\n\u00a0\u0301.,!'<>|/_-\\[]~漢🙂",
    "'s",
    "'LL",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "a" * 39,
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert isinstance(encoder, WordEncoder)
    token_ids, counts = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimises_sum_of_squares(lengths):
    fill_levels = []

    def placement_cost(level, length):
        counts = Counter(fill_levels) + Counter([level + length]) - Counter([level])
        return sum(count**2 for fill_level, count in counts.items() if fill_level < 12)

    for length, (sequence, offset) in zip(
        lengths, place_by_sum_of_squares(lengths, 12), strict=True
    ):
        candidate_levels = [
            level for level in (0, *fill_levels) if level + length <= 12
        ]
        assert offset == min(
            candidate_levels, key=lambda level: (placement_cost(level, length), -level)
        )
        fill_levels += [0] * (sequence == len(fill_levels))
        assert fill_levels[sequence] == offset
        fill_levels[sequence] += length


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_packing_preserves_all_tokens_and_fills_sequences(spark, name):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(rng, 4000),
        "a " * 255,
        *["tie"] * 9,
        *(generate_sentences(rng, rng.randrange(12)) for _ in range(400)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    docs = documents(spark, rows)
    pieces = collect_sorted_rows(
        pack_documents(
            docs,
            resolve_tokenizer_path(name),
            end_id=2,
            capacity=256,
            block_bytes=200_000,
        )
    )

    token_ids = defaultdict(list)
    fill_levels = Counter()
    for doc_id, start, length, token_bytes, *_ in pieces:
        assert (start, length) == (len(token_ids[doc_id]), len(token_bytes) // 4)
        token_ids[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert token_ids == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    for doc_id, _, length, _, doc_tokens, sequence, offset in sorted(
        pieces, key=lambda piece: piece[-2:]
    ):
        assert (offset, doc_tokens) == (fill_levels[sequence], len(token_ids[doc_id]))
        fill_levels[sequence] += length
    assert max(fill_levels.values()) == 256 and fill_levels.total() > 0.97 * 256 * len(
        fill_levels
    )
    assert (
        collect_sorted_rows(
            pack_documents(
                docs.repartition(5), resolve_tokenizer_path(name), 2, 256, 200_000
            )
        )
        == pieces
    )


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    assert collect_sorted_rows(
        pack_documents(documents(spark, [(1, "a")] * 2), path, 2).select(
            "length", "offset"
        )
    ) == [(2, 0), (2, 2)]
    assert pack_documents(documents(spark, []), path, 2).collect() == []
