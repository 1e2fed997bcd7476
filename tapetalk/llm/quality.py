"""A text quality classifier trained with positive-unlabelled (PU) learning.

Features measure how far each language-neutral text statistic deviates from that of trusted text.
The class prior, the fraction of good text in the corpus, is estimated first (Garg et al., 2021).
Given the prior, the risk on the negative class can be derived from the risks on the trusted and
unlabelled texts, and training keeps that estimate non-negative (Kiryo et al., 2017).

No sampling is used. Spark bins all documents into a fixed grid over their deviations, and the
model is fitted on the centroids of the non-empty cells, weighted by their counts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapetalk.llm.arrays import sigmoid
from tapetalk.llm.documents import KEY, WHITESPACE, document_key, sanitized_text
from tapetalk.llm.words import HashedWords, chunks
from tapetalk.sources.scratch import materialize

STATISTICS = (
    "upper_case",
    "digits",
    "sentence_marks",
    "exclamations",
    "symbols",
    "words_per_byte",
    "lines_per_word",
    "doubled_words",
    "repeated_trigrams",
)

_BYTE_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(characters.encode()))
        for characters in (
            string.ascii_uppercase,
            string.digits,
            ".,;:?",
            "!",
            "#$%&*<>\\^_`{|}~",
        )
    ],
    float,
).T
# Additive smoothing, so that very short texts do not produce extreme ratios.
_EXTRA_WORDS, _EXTRA_BYTES = 5, 30
_MIN_SPREAD = 0.005
# Absolute z-scores, relative to trusted text, at which a statistic's penalty starts and saturates.
_USUAL, _EXTREME = 2.0, 8.0
# Grid cells per unit of deviation. This gives five bins per statistic and under two million cells.
_CELLS_PER_UNIT = 2
_STEPS = 500
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over deviations from the `STATISTICS` of trusted text.

    `weights` holds the intercept, then the penalties for positive and for negative deviations.
    `prior` is the estimated fraction of good text in the corpus.
    """

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float = 1.0

    def deviations(self, statistics: np.ndarray) -> np.ndarray:
        """Return how far each statistic lies outside its normal range, scaled to [-1, 1]."""
        z_scores = (statistics - self.means) / self.spreads
        return np.sign(z_scores) * np.clip(
            (abs(z_scores) - _USUAL) / (_EXTREME - _USUAL), 0, 1
        )

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return sigmoid(_build_design_matrix(self.deviations(statistics)) @ self.weights)


class _GridCells(NamedTuple):
    """The non-empty grid cells of either the trusted texts or the whole corpus."""

    counts: np.ndarray
    strangeness: np.ndarray
    centres: np.ndarray


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality`, the probability that a text belongs to the trusted class.

    Scoring reads only the full text and needs no shuffle. Null texts and texts without words
    score 0. See `documents` for how duplicate rows and other columns are handled.
    """
    return docs.withColumn("quality", _quality_score(model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, unchanged."""
    return docs.filter(_quality_score(model) >= threshold)


def fit_quality(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit a model with the `doc_id` values in `trusted` as positives and all `docs` as unlabelled.

    Rows are deduplicated, and texts without words are ignored. If there is no trusted text, the
    model scores every text that has words as 0.5.
    """

    @F.arrow_udf("array<float>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return _to_list_array(_compute_statistics(texts))

    trusted_ids = trusted.select(
        F.col("doc_id").cast("long").alias("id"), F.lit(True).alias("trusted")
    )
    doc_stats = materialize(
        docs.filter(_has_words())
        .select(*document_key(), statistics_udf(sanitized_text()).alias("statistics"))
        .dropDuplicates(KEY)
        .join(trusted_ids.distinct(), "id", "left")
    )
    n_stats = len(STATISTICS)
    model = QualityModel(np.zeros(n_stats), np.ones(n_stats), np.zeros(1 + 2 * n_stats))
    agg_exprs = (
        _aggregate_per_statistic(aggregate, "statistics")
        for aggregate in (F.avg, F.stddev_pop)
    )
    means, stddevs = doc_stats.filter("trusted").agg(*agg_exprs).first()
    if None in means:
        return model
    model = replace(
        model, means=np.array(means), spreads=np.array(stddevs) + _MIN_SPREAD
    )
    positive, unlabelled = _build_grid(doc_stats, model)
    prior = _estimate_prior(positive, unlabelled)
    return replace(
        model, weights=_minimise_risk(positive, unlabelled, prior), prior=prior
    )


def _has_words() -> Column:
    return sanitized_text().rlike(f"[^{WHITESPACE}]")


def _quality_score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_compute_statistics(texts)))

    return F.when(_has_words(), score_udf(sanitized_text())).otherwise(0.0)


def _compute_statistics(batch: pa.Array) -> np.ndarray:
    """Return a matrix with one row of `STATISTICS` per text."""
    statistics = np.zeros((len(batch), len(STATISTICS)), np.float32)
    for row_offset, texts in chunks(batch):
        words = HashedWords([text.split() for text in texts])
        byte_arrays = (np.frombuffer(text, np.uint8) for text in texts)
        byte_counts = np.array(
            [np.bincount(text, minlength=256) for text in byte_arrays]
        )
        doc_indices, starts = words.places(2)
        bigram_starts = words.firsts[doc_indices] + starts
        doubled_words = np.bincount(
            doc_indices,
            words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
            len(texts),
        )
        doc_indices, _, trigrams = words.windows(3)
        trigrams_by_doc = np.split(
            trigrams, np.searchsorted(doc_indices, np.arange(1, len(texts)))
        )
        repeated_trigrams = [
            np.count_nonzero(np.diff(np.sort(hashes)) == 0)
            for hashes in trigrams_by_doc
        ]
        byte_features = np.column_stack(
            [byte_counts @ _BYTE_CLASS_MASKS, words.counts + _EXTRA_WORDS]
        )
        word_features = np.column_stack(
            [byte_counts[:, ord("\n")], doubled_words, repeated_trigrams]
        )
        statistics[row_offset : row_offset + len(texts)] = np.hstack(
            [
                byte_features / (byte_counts.sum(axis=1) + _EXTRA_BYTES)[:, None],
                word_features / (words.counts + _EXTRA_WORDS)[:, None],
            ]
        )
    return statistics


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def _build_design_matrix(deviations: np.ndarray) -> np.ndarray:
    """Build the design matrix, with columns in the order of the model's `weights`."""
    positive_part = np.maximum(deviations, 0)
    negative_part = np.maximum(-deviations, 0)
    return np.column_stack([np.ones(len(deviations)), -positive_part, -negative_part])


def _aggregate_per_statistic(
    aggregate: Callable[[Column], Column], column: str
) -> Column:
    """Aggregate each statistic, rounding so that summation order cannot change the model."""
    return F.array(
        *(F.round(aggregate(F.col(column)[i]), 6) for i in range(len(STATISTICS)))
    )


def _build_grid(
    doc_stats: DataFrame, model: QualityModel
) -> tuple[_GridCells, _GridCells]:
    """Return the grid cells of the trusted texts and those of the whole corpus."""

    @F.arrow_udf("array<float>")
    def deviations_udf(statistics: pa.Array) -> pa.Array:
        matrix = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
        return _to_list_array(model.deviations(matrix))

    cell = F.expr(
        f"transform(deviations, x -> tinyint(round(x * {_CELLS_PER_UNIT}))) AS cell"
    )
    cells = (
        doc_stats.withColumn("deviations", deviations_udf("statistics"))
        .groupBy(cell, F.isnotnull("trusted").alias("trusted"))
        .agg(
            F.count("*").alias("count"),
            _aggregate_per_statistic(F.avg, "deviations").alias("centre"),
        )
        .orderBy("cell", "trusted")
        .toArrow()
    )
    coordinates, centroids = (
        pc.list_flatten(cells[name]).to_numpy().reshape(len(cells), -1)
        for name in ("cell", "centre")
    )
    corpus = _GridCells(
        cells["count"].to_numpy(), abs(coordinates).sum(axis=1), centroids
    )
    return (
        _GridCells(*(column[cells["trusted"].to_numpy()] for column in corpus)),
        corpus,
    )


def _estimate_prior(positive: _GridCells, unlabelled: _GridCells) -> float:
    """Estimate the fraction of good texts from the cells most similar to the trusted texts.

    At any threshold on `strangeness` (a cell's L1 distance from the origin), the ratio of the
    corpus CDF to the trusted CDF is an upper bound on the prior. The bound is tight if no bad text
    falls within the threshold. The threshold with the lowest upper confidence bound is used.
    """
    thresholds = np.unique(positive.strangeness)[:, None]
    trusted_cdf, corpus_cdf = (
        (cells.strangeness <= thresholds) @ cells.counts / cells.counts.sum()
        for cells in (positive, unlabelled)
    )
    margin = sum(
        math.sqrt(math.log(40) / 2 / grid.counts.sum())
        for grid in (positive, unlabelled)
    )
    best_index = np.argmin((corpus_cdf + margin) / trusted_cdf)
    return float(min(1.0, corpus_cdf[best_index] / trusted_cdf[best_index]))


def _minimise_risk(
    positive: _GridCells, unlabelled: _GridCells, prior: float
) -> np.ndarray:
    """Fit weights by minimising the non-negative PU risk with Adam, clipping penalties at zero.

    Under logistic loss, the risk is `prior` times the loss of the trusted texts as positives, plus
    the negative-class risk. The latter is the loss of the unlabelled texts as negatives, minus
    `prior` times that of the trusted texts. It can only fall below zero through overfitting, in
    which case the step performs gradient ascent on that term instead.
    """
    x_trusted = _build_design_matrix(positive.centres)
    x_corpus = _build_design_matrix(unlabelled.centres)
    trusted_mass = prior * positive.counts / positive.counts.sum()
    corpus_mass = unlabelled.counts / unlabelled.counts.sum()
    weights, first_moment, second_moment = np.zeros((3, x_corpus.shape[1]))
    for step in range(_STEPS):
        trusted_logits = x_trusted @ weights
        corpus_logits = x_corpus @ weights
        neg_risk = corpus_mass @ np.logaddexp(
            0, corpus_logits
        ) - trusted_mass @ np.logaddexp(0, trusted_logits)
        pos_gradient = -trusted_mass * sigmoid(-trusted_logits) @ x_trusted
        neg_gradient = (
            corpus_mass * sigmoid(corpus_logits) @ x_corpus
            - trusted_mass * sigmoid(trusted_logits) @ x_trusted
        )
        gradient = (
            pos_gradient + neg_gradient if neg_risk >= 0 else -neg_gradient
        ) + _WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        weights[1:] = np.maximum(weights[1:], 0)
    return weights
