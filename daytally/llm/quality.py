"""Text quality classifier trained with positive-unlabelled (PU) learning, so only high-quality examples need labels.

The unlabelled corpus is a mixture of positives and negatives. Given the class prior (the fraction of positives), the
negative risk is the loss on the mixture minus the prior times the loss on the positives. This unbiased risk estimate is
minimised subject to a non-negativity constraint (Kiryo et al., NeurIPS 2017). The prior comes from best-bin estimation
(Garg et al., NeurIPS 2021).

Training uses no sampling. Each pass aggregates all documents into a bounded number of cells with similar scores, then
runs gradient descent on the cells, which closely approximate the risk and gradient of the full corpus.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import to_list_array, to_byte_buffer
from daytally.llm.corpus import DocIdFilter, map_texts, select_clean_texts
from daytally.llm.words import Words
from daytally.storage import Workspace

DEFAULT_MIN_SCORE = 0.7

_SENTENCE_PUNCTUATION = ".,;:'\"-()"
_BYTE_FEATURES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
_WORD_FEATURES: dict[str, Callable[[Words], np.ndarray]] = {
    "lone_characters": lambda words: words.lengths == 1,
    "short_words": lambda words: (words.lengths == 2) | (words.lengths == 3),
    "overlong_words": lambda words: words.lengths > 30,
    "doubled_words": lambda words: words.hashes == words.ahead(words.hashes, 1),
    "repeated_pairs": lambda words: _mark_repeated_ngrams(words, 2),
    "repeated_phrases": lambda words: _mark_repeated_ngrams(words, 5),
}
FEATURES = (*_BYTE_FEATURES, *_WORD_FEATURES)

# Added to each text's length so that one capital or full stop in a very short text does not give an extreme ratio.
_SMOOTHING_BYTES, _SMOOTHING_WORDS = 30, 5

# Features are stored as integer parts per million so that their sums do not depend on row order.
_FEATURE_SCALE = 1_000_000
_BINS_PER_LOGIT, _OUTERMOST_BIN = 2, 24
_MIN_SPREAD = 0.02
_PASSES_WITHOUT_PRIOR, _PASSES = 2, 5
_STEPS = 400
_STEP_SIZE = 0.5
_MOMENTUM = 0.9
_WEIGHT_DECAY = 0.001


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `FEATURES`, with the class prior (fraction of high-quality documents) used to fit it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for each row. The documents need not come from the training set."""
        return extract_text_features(docs).select(
            "doc_id", self.score_column().alias("score")
        )

    def logit(self) -> Column:
        return sum(
            (
                _feature_at(i) * (weight / _FEATURE_SCALE)
                for i, weight in enumerate(self.weights)
            ),
            F.lit(self.bias),
        )

    def score_column(self) -> Column:
        return F.when(F.col("has_words"), 1 / (1 + F.exp(-self.logit()))).otherwise(0.0)


class FeatureCells(NamedTuple):
    """Aggregates per group of similar documents: mean `features`, `trusted` count and total count (`unlabelled`)."""

    features: np.ndarray
    trusted: np.ndarray
    unlabelled: np.ndarray


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame
) -> tuple[DataFrame, QualityModel]:
    """Fit a model using the documents in `trusted_ids` as positives. Return each row's `doc_id` and `score`, and the model.

    Scores range from 0 to 1 and depend only on the document's full text. The texts are scanned once.

    Null, empty and blank texts score 0. If there is no trusted text to train on, all other texts score 1. All rows are
    scored, including those with null or duplicate ids; duplicate trusted ids count once. Empty input gives empty
    output, and other columns are ignored.
    """
    labels = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    features_df, metrics = Workspace(docs.sparkSession, "quality").save_and_measure(
        extract_text_features(docs).join(labels, "doc_id", "left"),
        trusted=F.count_if(F.col("has_words") & F.col("trusted")),
    )
    model = (
        _fit_quality_model(features_df.where("has_words"))
        if metrics["trusted"]
        else QualityModel((), bias=math.inf, prior=1.0)
    )
    return features_df.select("doc_id", model.score_column().alias("score")), model


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Drop the rows of `docs` whose id is null or has any text scoring below `min_score`, preserving all columns."""
    scores, _ = score_quality(docs, trusted_ids)
    return DocIdFilter(scores.where(F.col("score") < min_score)).dropped_from(docs)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `has_words` and `features`, the rate of each of `FEATURES` per million bytes or words."""
    return map_texts(
        select_clean_texts(docs),
        _extract_batch_features,
        "doc_id long, has_words boolean, features array<int>",
    )


def minimise_risk(
    cells: FeatureCells, prior: float, start: QualityModel
) -> QualityModel:
    """Minimise the non-negative PU risk with sigmoid loss by gradient descent, initialised from `start`."""
    mean = np.average(cells.features, axis=0, weights=cells.unlabelled)
    scale = (
        np.sqrt(
            np.average((cells.features - mean) ** 2, axis=0, weights=cells.unlabelled)
        )
        + _MIN_SPREAD
    )
    inputs = np.c_[(cells.features - mean) / scale, np.ones(len(cells.features))]
    fractions = np.array(
        [counts / counts.sum() for counts in (cells.trusted, cells.unlabelled)]
    )
    weights = np.append(start.weights * scale, start.bias + start.weights @ mean)
    velocity = 0.0
    for _ in range(_STEPS):
        # The mean score of a set of documents equals the loss of labelling them all negative.
        scores = (1 + np.tanh(inputs @ weights / 2)) / 2
        (pos_loss, mixture_loss), (pos_grad, mixture_grad) = (
            fractions @ scores,
            fractions * scores * (1 - scores) @ inputs,
        )
        neg_risk = mixture_loss - prior * pos_loss
        neg_grad = mixture_grad - prior * pos_grad
        grad = neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
        velocity = (
            _MOMENTUM * velocity + grad + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        )
        weights -= _STEP_SIZE * velocity
    coefficients = weights[:-1] / scale
    return QualityModel(
        tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean), prior
    )


def _fit_quality_model(features_df: DataFrame) -> QualityModel:
    """Fit the model over several passes, estimating the class prior after a warm-up.

    Warm-up passes use a prior of 0.5, which amounts to separating positives from the unlabelled mixture. This ranks the
    texts well enough to estimate the true prior. Starting with a high prior would accept rare kinds of low-quality text.
    """
    features = [_feature_at(i) for i in range(len(FEATURES))]
    moments = features_df.agg(
        *(
            F.array(F.round(F.avg(value)), F.round(F.stddev_pop(value)))
            for value in features
        )
    )
    outlier_flags = [
        F.abs(value - mean) > stddev
        for value, (mean, stddev) in zip(features, moments.first())
    ]
    model = QualityModel((0.0,) * len(FEATURES), bias=0.0, prior=0.5)
    for pass_index in range(_PASSES):
        score_bin = F.greatest(
            F.least(F.floor(model.logit() * _BINS_PER_LOGIT), F.lit(_OUTERMOST_BIN)),
            F.lit(-_OUTERMOST_BIN),
        )
        # Safe to collect: at most 49 bins times 2**11 flag combinations, regardless of corpus size.
        cell_stats = features_df.groupBy(score_bin, *outlier_flags).agg(
            F.count("trusted"), F.count("*"), *map(F.sum, features)
        )
        table = np.array(sorted(cell_stats.collect(), reverse=True), float)
        trusted_counts, total_counts, *feature_sums = table.T[1 + len(outlier_flags) :]
        cells = FeatureCells(
            (feature_sums / total_counts).T / _FEATURE_SCALE,
            trusted_counts,
            total_counts,
        )
        prior = (
            model.prior
            if pass_index < _PASSES_WITHOUT_PRIOR
            else _estimate_prior(cells, bins=table[:, 0])
        )
        model = minimise_risk(cells, prior, start=model)
    return model


def _estimate_prior(cells: FeatureCells, bins: np.ndarray) -> float:
    """Estimate the class prior by best-bin estimation. `bins` must be in descending order.

    Above a score threshold that only positives reach, the prior is the fraction of the corpus divided by the fraction
    of the positives. The threshold used is the bin edge where this ratio has the lowest upper confidence bound.
    """
    tail_counts = np.cumsum([cells.unlabelled, cells.trusted], axis=1).T[
        np.diff(bins, append=-np.inf) < 0
    ]
    corpus_fractions, trusted_fractions = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    best_bin = np.argmin(
        (corpus_fractions + np.sqrt(2 / tail_counts[-1]).sum()) / trusted_fractions
    )
    return min(1.0, float(corpus_fractions[best_bin] / trusted_fractions[best_bin]))


def _feature_at(index: int) -> Column:
    return F.col("features")[index]


def _extract_batch_features(rows: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(rows["text"])
    content = data.tobytes()
    words = Words(rows["text"])

    def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))

    lookup_tables = (
        bytes(chr(byte) in chars for byte in range(256))
        for chars in _BYTE_FEATURES.values()
    )
    byte_counts = [
        count_per_text(np.frombuffer(content.translate(table), bool), offsets)
        for table in lookup_tables
    ]
    word_counts = [
        count_per_text(predicate(words), words.bounds)
        for predicate in _WORD_FEATURES.values()
    ]
    ratios = np.vstack(
        [
            byte_counts / (np.diff(offsets) + _SMOOTHING_BYTES),
            word_counts / (words.counts + _SMOOTHING_WORDS),
        ]
    )
    features = to_list_array(
        (ratios.T * _FEATURE_SCALE).astype(np.int32).ravel(),
        np.full(len(rows), len(FEATURES)),
    )
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "has_words": words.counts > 0, "features": features}
    )


def _mark_repeated_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    """Return a mask with one true value for each word n-gram that repeats an earlier one in the same text.

    Values are reordered within each text, so the mask gives per-text counts but not positions.
    """
    sorted_keys = np.sort(
        words.text_of << 40 | (words.gram_hashes(ngram_size) >> 24).view(np.int64)
    )
    return np.diff(sorted_keys, prepend=-1) == 0
