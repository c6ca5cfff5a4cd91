import random

import numpy as np
import pytest

from daytally.llm.quality import (
    FeatureCells,
    QualityModel,
    minimise_risk,
    score_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_sentences

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "#* "),
    lambda text: (text[:25] + " ") * 30,
]


def generate_mixed_quality_corpus(seed, size, good_share):
    rng = random.Random(seed)
    texts = [generate_sentences(rng, rng.randint(5, 30)) for _ in range(size)]
    return [
        (i, text if i < size * good_share else rng.choice(TEXT_CORRUPTIONS)(text))
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_estimates_prior_and_classifies_unseen_texts_from_positive_labels_only(
    spark, good_share
):
    docs = documents(spark, generate_mixed_quality_corpus(1, 1500, good_share))
    _, model = score_quality(docs, docs.where("doc_id < 200"))
    assert model.prior == pytest.approx(good_share, abs=0.04)
    scores = collect_sorted_rows(
        model.score(documents(spark, generate_mixed_quality_corpus(2, 400, 0.5)))
    )
    assert sum((score >= 0.7) == (doc_id < 200) for doc_id, score in scores) >= 392


def test_overestimated_prior_does_not_make_risk_negative():
    rng = np.random.default_rng(0)
    positives = rng.normal(2, 1, (300, 1))
    unlabelled = np.vstack([rng.normal(mean, 1, (500, 1)) for mean in (2, -2)])
    is_trusted = np.arange(1300) < 300
    cells = FeatureCells(
        np.vstack([positives, unlabelled]), trusted=is_trusted, unlabelled=~is_trusted
    )
    model = minimise_risk(
        cells, prior=0.7, start=QualityModel((0.0,), bias=0.0, prior=0.5)
    )
    positive_mean, unlabelled_mean = (
        np.mean(1 / (1 + np.exp(-features @ model.weights - model.bias)))
        for features in (positives, unlabelled)
    )
    assert unlabelled_mean - 0.7 * positive_mean > -0.05


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    clean_text = generate_sentences(random.Random(3), 3000)
    edge_case_rows = [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (900, clean_text),
        (901, clean_text + " #*" * 200_000),
    ]
    docs = documents(
        spark,
        [
            *generate_mixed_quality_corpus(4, 300, 0.7),
            *edge_case_rows,
            (None, clean_text[:900]),
            (902, clean_text[:900]),
            (902, clean_text[:900]),
        ],
    )
    trusted_df = documents(
        spark, [(doc_id, None) for doc_id in [*range(100), 0, 0, None, 12345]]
    )
    scores = collect_sorted_rows(score_quality(docs, trusted_df)[0])
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[-1] == scores_by_id[-2] == scores_by_id[-3] == 0
    assert scores_by_id[901] < 0.3 and scores_by_id[None] == scores_by_id[902] > 0.7


def test_accepts_all_non_blank_texts_when_trusted_set_is_empty(spark):
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "#* #*"), (2, None)]), empty_df)[0]
    ) == [(1, 1.0), (2, 0.0)]
    assert score_quality(empty_df, empty_df)[0].collect() == []
