"""Scores the quality of texts with a model learnt from good examples and unlabelled text.

Only trusted positives and unlabelled documents are learnt from. With the share
of positives among all documents estimated, the loss on negatives is what the
unlabelled text shows beyond that share of the positives' loss. That estimate
can't truly be below zero; when it is, the step goes the other way, which keeps
the model from fitting the examples by heart (non-negative unbiased risk).

The inputs are the text's own form: how often each kind of character follows
another, how many words and word pairs are distinct, and the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.memo import forget_words

#: Inputs of the model: pairs of 16 kinds of characters, and three more.
N_FEATURES = 259

_KINDS = (b"\n", b"\t\r\v\f", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
          b".!?", b",;:", b"'\"()-", b"#*$%&", b"|<>")
_KIND_OF = np.full(256, len(_KINDS) + 1, dtype=np.uint8)
_KIND_OF[128:] = len(_KINDS) + 2
_KIND_OF[ord(" ")] = 0
for _number, _bytes in enumerate(_KINDS, 1):
    _KIND_OF[list(_bytes)] = _number


def text_features(text: str) -> np.ndarray:
    """The model's inputs for one text; all zero for an empty one."""
    kinds = _KIND_OF[np.frombuffer(text.encode(), dtype=np.uint8)].astype(np.uint16)
    words = text.split()
    pairs = np.bincount(kinds[:-1] * 16 + kinds[1:], minlength=256) / max(1, len(kinds))
    form = (
        len(set(words)) / max(1, len(words)),
        len(set(zip(words, words[1:]))) / max(1, len(words) - 1),
        np.log1p(len(words)) / 10,
    )
    return np.sqrt(np.append(pairs, form)).astype(np.float32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on centred and scaled features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.centre) / self.scale @ self.weights + self.bias)


def unbiased_risk(weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float, np.ndarray]:
    """The logistic risk on positives, that on negatives, and the gradient of what is to be minimised.

    The negatives' risk is the unlabelled texts' as negatives, less the share of it
    that positives explain. Where it falls below zero, only that part is stepped
    back from. ``weights`` ends with the bias.
    """
    score_p, score_u = positives @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
    positive_risk = prior * np.logaddexp(0, -score_p).mean()
    negative_risk = np.logaddexp(0, score_u).mean() - prior * np.logaddexp(0, score_p).mean()
    pull_p, pull_u = -prior * _sigmoid(score_p) / len(positives), _sigmoid(score_u) / len(unlabelled)
    if negative_risk >= 0:
        pull_p = pull_p - prior * _sigmoid(-score_p) / len(positives)
    else:
        pull_p, pull_u = -pull_p, -pull_u
    return positive_risk, negative_risk, np.append(pull_p @ positives + pull_u @ unlabelled, pull_p.sum() + pull_u.sum())


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.02, decay: float = 1e-3
) -> np.ndarray:
    """Weights and bias of least non-negative unbiased risk, by Adam; ``prior`` is the share of positives."""
    weights = np.zeros(positives.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        *_, gradient = unbiased_risk(weights, positives, unlabelled, prior)
        gradient[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def feature_moments(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every feature over all documents; zeros for an empty table."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        total = np.zeros((3, N_FEATURES))
        for batch in batches:
            for text in batch["text"]:
                features = text_features(text or "").astype(np.float64)
                total += (np.ones(N_FEATURES), features, features**2)
        yield pd.DataFrame({"at": np.arange(N_FEATURES), "n": total[0], "sum": total[1], "squares": total[2]})

    parts = documents.select("text").mapInPandas(summed, "at int, n double, sum double, squares double")
    rows = sorted(parts.groupBy("at").agg(F.sum("n"), F.sum("sum"), F.sum("squares")).collect())  # a row per feature
    if not rows or not rows[0][1]:
        return np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    _, n, total, squares = np.array(rows).T
    return total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))


def train(documents: DataFrame, labels: DataFrame, most_labelled: int = 12_000) -> QualityModel:
    """Fits a model to ``documents`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    The weights are fitted on at most ``most_labelled`` documents that have a label
    row, those whose ids have the least hashes, so it is the same ones each time.
    Those labelled 1 are the trusted positives. All of them, their labels ignored,
    are the unlabelled text; a 0 serves for nothing but the class prior, which is
    the share of 1 among all labels. Features are centred and scaled by their mean
    and deviation over all documents. An id that repeats counts once, with its
    first text in order. Without positives, every text's score is the prior, or 0.5
    without labels.
    """
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    good = F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good")
    by_id = labels.where("doc_id is not null").groupBy("doc_id").agg(good)
    chosen = by_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        for batch in batches:
            yield batch.map(lambda t: text_features(t).tobytes())

    once = texts.groupBy("doc_id", "good").agg(F.min("text").alias("text"))
    rows = once.select("good", packed("text").alias("features")).collect()  # most_labelled at most
    is_good = np.array([row.good for row in rows], dtype=bool)
    if not is_good.any():
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(np.log(share / (1 - share))))
    features = np.frombuffer(b"".join(row.features for row in rows), dtype=np.float32).reshape(-1, N_FEATURES)
    centre, deviation = feature_moments(documents)
    scale = deviation + 1e-2
    unlabelled = (features.astype(np.float64) - centre) / scale
    *weights, bias = fit_positive_unlabelled(unlabelled[is_good], unlabelled, share)
    return QualityModel(centre, scale, np.array(weights), float(bias))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of each whole text, 0 to 1, higher for better; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_words()
        for texts in batches:
            yield texts.map(lambda t: float(model.score(text_features(t or "")))).astype("float64")

    return score(text)
