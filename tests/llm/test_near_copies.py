import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from daytally.llm.minhash import TensoredMinHash
from daytally.llm.near_copies import find_near_duplicates
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, width, similarity):
    shingle_sets = [
        (doc_id, get_shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and Fraction(
            overlap, len(left_shingles) + len(right_shingles) - overlap
        ) >= Fraction(str(similarity)):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def generate_near_duplicate_corpus(seed):
    """Generate copies above and below the threshold, a chain of successive edits, and texts sharing only a passage."""
    rng = random.Random(seed)
    bases = [generate_words(rng, 120) for _ in range(3)]
    passage = generate_words(rng, 70)
    chain = [generate_words(rng, 150)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(7))
        for base in bases
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 40)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts += chain + [
        passage + generate_words(rng, rng.randrange(5, 30)) for _ in range(60)
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "similarity", "task_shingles"),
    [(3, 0.85, 1_000_000), (3, 0.85, 1500), (5, 0.8, 2500)],
)
def test_groups_match_brute_force_regardless_of_task_size(
    spark, width, similarity, task_shingles
):
    rows = generate_near_duplicate_corpus(task_shingles)
    result_df = find_near_duplicates(
        documents(spark, rows), width, similarity, task_shingles=task_shingles
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(
        rows, width, similarity
    )


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rng = random.Random(1)
    long_doc = generate_words(rng, 120_000)
    letters = list("abcdefghijklmnopqrstuv")
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, " ".join(long_doc)),
        (21, " ".join(apply_random_edits(rng, long_doc, 50))),
        (22, "TWO\nWORDS"),
    ]
    rows += [
        (23, "É x y"),
        (24, "é x y"),
        (25, "said twice"),
        (25, "said twice"),
        (None, "one"),
    ]
    rows += [
        (30, " ".join(letters)),
        (31, " ".join(letters[:-3])),
        (32, " ".join(letters[4:])),
    ]
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, rows), 3, 0.85))
    assert actual == brute_force_near_duplicates(rows, 3, 0.85)
    assert actual[-3:] == [(30, 20, 30, True), (31, 17, 30, False), (32, 16, 32, True)]


def test_doc_id_with_two_texts_merges_their_components(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (" ".join(generate_words(rng, 40)) for _ in range(3))
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (9, text_b),
        (2, text_c),
        (7, text_c),
        (7, text_b),
        (8, "apart"),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows))
    ) == brute_force_near_duplicates(rows, 5, 0.8)


def test_large_cluster_forms_one_component_across_chunks(spark):
    rng = random.Random(2)
    base = generate_words(rng, 200)
    docs = documents(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base, 1)))
            for doc_id in range(3000)
        ],
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs, task_shingles=30_000).groupBy("component_id").count()
    ) == [(0, 3000)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_false_negative_rate_at_threshold_is_within_tolerance():
    minhash = TensoredMinHash.tuned(1, 0.8, miss_rate=0.02)
    num_pairs = 4000
    texts = [
        " ".join(f"{pair}x{i}" for i in range(offset, 45 + offset))
        for pair in range(num_pairs)
        for offset in (0, 5)
    ]
    halves = minhash.sign(
        pa.record_batch({"doc_id": range(2 * num_pairs), "text": texts})
    )["halves"].to_pylist()
    false_negatives = sum(
        len(set(left) & set(right)) < 2
        for left, right in zip(halves[::2], halves[1::2])
    )
    assert 0 < false_negatives / num_pairs < 0.025
