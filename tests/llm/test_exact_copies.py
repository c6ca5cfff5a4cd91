import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import golomb
from daytally.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    for content, members in groups.items():
        (_, keep_id), digest = (
            min(members),
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for _, doc_id in members:
            yield doc_id, keep_id, len(members), doc_id == keep_id, digest


@settings(deadline=None)
@given(
    st.integers(1, 2**50).flatmap(
        lambda span: st.tuples(
            st.just(span), st.sets(st.integers(0, span - 1), min_size=1)
        )
    )
)
def test_golomb_codes_round_trip(case):
    span, values = case[0], sorted(case[1])
    assert (
        golomb.decode(golomb.encode(np.array(values), span), len(values), span).tolist()
        == values
    )


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(values, 10_000 * 1024)) / len(values) < 11.7


@pytest.mark.parametrize("false_alarms", [0.001, 50])
def test_groups_match_brute_force_even_if_all_fingerprints_collide(spark, false_alarms):
    rng = random.Random(4)
    rows = [
        (doc_id, "".join(rng.choices("abcé🙂 \n", k=rng.randrange(7))))
        for doc_id in rng.sample(range(-500, 500), 600)
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), false_alarms)
    ) == sort_rows(brute_force_exact_duplicates(rows))


def test_deduplicates_edge_case_rows_and_large_group(spark):
    long_text = "word " * 400_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text + "\n"),
        (22, long_text + "x"),
        (23, "twice"),
        (23, "twice"),
    ]
    rows += [
        (None, "one"),
        (24, "one"),
        (24, "other"),
        *((doc_id, "the same") for doc_id in range(100, 900)),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(find_exact_duplicates(docs)) == sort_rows(
        brute_force_exact_duplicates(rows)
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [2, 3, 4, 5, 6, 21, 22, 23, 24, 24, 100]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
