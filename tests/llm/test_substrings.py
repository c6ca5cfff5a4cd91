import random
from itertools import groupby

import pyarrow as pa
import pytest

from daytally.llm.arrays import unpack_column
from daytally.llm.substrings import _SubstringSearch, remove_duplicate_substrings
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, split_words


def brute_force_substring_dedup(rows, width):
    def enumerate_ngrams(text):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    def rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_ranks = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for _, ngram in enumerate_ngrams(text):
            min_ranks.setdefault(ngram, rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        removed_indices = {
            start + offset
            for start, ngram in enumerate_ngrams(text)
            if min_ranks[ngram] < rank(doc_id)
            for offset in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(words), len(removed_indices), [
            run[0] for run in runs
        ], [run[-1] + 1 for run in runs]


def assert_matches_brute_force(spark, rows, min_words=13, **kwargs):
    actual = remove_duplicate_substrings(documents(spark, rows), min_words, **kwargs)
    actual = collect_sorted_rows(
        actual.select(
            "doc_id", "text", "n_words", "n_removed", "repeats.start", "repeats.end"
        )
    )
    assert actual == sort_rows(brute_force_substring_dedup(rows, min_words))
    return actual


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "crowd", "vocabulary"),
    [(13, 6, 500, 2), (13, 6, 3, 2), (5, 1, 40, 7), (4, 4, 2, 12)],
)
def test_random_duplicates_of_varying_length_match_brute_force(
    spark, min_words, anchor_words, crowd, vocabulary
):
    rng = random.Random(min_words + crowd)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(120), vocabulary)))
        for doc_id in rng.sample(range(-99, 99), 90)
    ]
    actual = assert_matches_brute_force(
        spark, rows, min_words, anchor_words=anchor_words, crowd=crowd, block_bytes=1500
    )
    assert 0 < sum(row[3] for row in actual) < sum(row[2] for row in actual)


def test_finds_duplicate_passage_when_anchors_first_occur_in_other_documents(spark):
    passage = generate_words(random.Random(1), 13)
    rows = [
        (1, " ".join(passage[:-1])),
        (2, " ".join(passage[1:])),
        (3, " ".join(passage)),
        (4, "\n\t".join(passage)),
    ]
    assert [row[3] for row in assert_matches_brute_force(spark, rows)] == [0, 0, 0, 13]


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = " ".join(generate_words(rng, 150_000))
    passage = " ".join(generate_words(rng, 60))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"new {long_text} end"),
        (22, f"{passage} {passage}"),
        (22, passage),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (23, passage),
            (23, passage),
            (None, passage),
            (24, "la " * 3000),
            (25, "la " * 20),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert assert_matches_brute_force(spark, []) == []


def test_skewed_seed_is_spread_across_partitions():
    rng = random.Random(3)
    search = _SubstringSearch(min_words=13, anchor_words=6, crowd=50, owners=64)
    texts = [
        " ".join(
            [
                *generate_words(rng, 8),
                "all rights reserved by the owners of this page",
                *generate_words(rng, 8),
            ]
        )
        for _ in range(2000)
    ]
    block = pa.table({"doc_id": range(2000), "text": texts, "block": [0] * 2000})
    contexts = search.cut_contexts(block, search.find_seeds(search.list_anchors(block)))
    assert (
        max(map(len, contexts["doc_id"]))
        < 2 * len(unpack_column(contexts, "doc_id")) / 64
    )
