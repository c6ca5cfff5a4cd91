import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.arrays import mix64
from daytally.llm.decontamination import find_leaks, flag_contaminated
from daytally.llm.tiling import Tiler
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


def compute_reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_start, doc_start):
        pairs = [*zip(item[item_start:], doc[doc_start:]), (None, None)]
        return next(
            length
            for length, (left, right) in enumerate(pairs)
            if left is None or left != right
        )

    while item and doc:
        item_start, doc_start = max(
            ((i, j) for i in range(len(item)) for j in range(len(doc))),
            key=lambda pair: match_length(*pair),
        )
        if (length := match_length(item_start, doc_start)) < min_match:
            break
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append((item_start, doc_start, length))
    return tiles


def tokenize(text):
    return re.findall(
        f"[^{re.escape(string.whitespace + string.punctuation)}]+", text.lower()
    )


def benchmark(spark, rows):
    return (
        documents(spark, rows)
        .withColumnRenamed("doc_id", "item_id")
        .selectExpr("*", "'extra' AS doc_id")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=16),
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 4),
)
def test_tiles_match_greedy_reference(item, doc, min_match):
    assert Tiler(mix64(np.array(doc)), min_match).tiles(
        mix64(np.array(item))
    ) == compute_reference_tiles(item, doc, min_match)


def test_seed_join_finds_all_pairs_when_items_share_boilerplate(spark):
    rng = random.Random(1)
    boilerplate = "which of the following is true".split()
    items = [
        (
            item_id,
            " ".join(
                boilerplate * (item_id % 2)
                + generate_words(rng, rng.randrange(2, 14), 4)
            ),
        )
        for item_id in range(30)
    ]
    rows = [
        (doc_id, " ".join(generate_words(rng, 22, 4) + boilerplate * (doc_id % 3 == 0)))
        for doc_id in range(30)
    ]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            coverage = sum(
                tile[2]
                for tile in compute_reference_tiles(tokenize(item), tokenize(text), 4)
            ) / len(tokenize(item))
            expected += [(doc_id, item_id, coverage)] * (coverage >= 0.5)
    assert collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark(spark, items)).drop("tiles")
    ) == sort_rows(expected)
    assert 30 < len(expected) < 450


def test_flags_reordered_and_reformatted_copies_among_edge_case_rows(spark):
    rng = random.Random(2)
    item = generate_words(rng, 30)
    filler = " ".join(generate_words(rng, 100_000))
    parts = [" ".join(item[start : start + 6]) for start in range(0, 30, 6)]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, " ".join(item)),
        (9, None),
        (10, "Two words"),
        (None, filler[:99]),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " and then ".join(reversed(parts))),
        (21, f"{filler} {', '.join(item).upper()}!"),
    ]
    rows += [
        (22, " ".join(item[:15])),
        (22, " ".join(item[:15])),
        (23, " ".join(item[:14] * 3)),
        (None, " ".join(item)),
    ]
    clean = [
        (doc_id, False, 0, None, 0.0, 0)
        for doc_id in (*range(len(EDGE_CASE_TEXTS)), 23)
    ]
    contaminated = [
        (20, True, 2, 7, 1.0, 5),
        (21, True, 2, 7, 1.0, 1),
        *[(22, True, 2, 7, 0.5, 1)] * 2,
    ]
    assert collect_sorted_rows(
        flag_contaminated(documents(spark, rows), benchmark(spark, items))
    ) == sort_rows(clean + contaminated)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [
        (item_id, " ".join(f"{item_id}x{i}" for i in range(12)))
        for item_id in range(2500)
    ]
    doc_text = " next ".join(text for _, text in items)
    leaks_df = find_leaks(
        documents(spark, [(1, doc_text), (2, items[7][1])]), benchmark(spark, items)
    )
    tiles_df = leaks_df.selectExpr("doc_id", "item_id", "coverage", "inline(tiles)")
    assert collect_sorted_rows(tiles_df) == [
        *((1, item_id, 1.0, 0, 13 * item_id, 12) for item_id, _ in items),
        (2, 7, 1.0, 0, 0, 12),
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, rows, items):
    assert find_leaks(documents(spark, rows), benchmark(spark, items)).collect() == []
