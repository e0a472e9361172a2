"""Quality scores by a linear classifier over n-grams with naive Bayes features.

A text is described by which n-grams it contains: single words and pairs of words, and
one to three neighbouring word shapes (``Xx`` for a capitalized word, ``x!!`` for one with
exclamation marks, ``=`` for a repeated one). Each indicator is scaled by the logarithm of how
much likelier it is in good texts than in poor ones. On these features a linear hinge-loss
model is fitted by dual coordinate descent, and a logistic curve turns its margins into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.llm.labels import fold, with_labels
from sparklab.sources.tables import read_table

#: N-grams are hashed to this many features.
FEATURES = 1 << 18
#: The model is fitted on at most about so many labelled documents.
SAMPLE = 20_000

_SHAPES = bytes(ord("x") if 97 <= c <= 122 or c > 127 else ord("X") if 65 <= c <= 90 else ord("9") if 48 <= c <= 57 else c
                for c in range(256))


def word_shapes(text: bytes) -> list[bytes]:
    """The shape of each word: its letters as ``x`` or ``X`` and its digits as ``9``, each run of them as one."""
    shapes = text.translate(_SHAPES)
    # Each pass halves the runs; this takes a quarter of the time of a regular expression.
    for double, single in ((b"xx", b"x"), (b"XX", b"X"), (b"99", b"9")):
        while double in shapes:
            shapes = shapes.replace(double, single)
    return shapes.split()


def ngram_indices(text: bytes | None) -> np.ndarray:
    """The distinct features of a whole UTF-8 text; none if it has no words."""
    text = text or b""
    words = text.lower().split()
    shapes = [b"=" if a == b else s for a, b, s in zip(words, [b"", *words], word_shapes(text))]
    grams = {*words, *map(b" ".join, zip(words, words[1:]))}
    grams.update(b"\n" + s for s in set(shapes))
    grams.update(b"\n" + b" ".join(s) for s in {*zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:])})
    found = np.sort(np.fromiter(map(xxhash.xxh32_intdigest, grams), np.int64, len(grams)) % FEATURES)
    # For so few numbers, np.unique takes several times as long.
    return found[np.diff(found, prepend=-1) > 0]


@dataclass(frozen=True)
class QualityModel:
    """A weight per feature, with the log-count ratios in it and the scale of each, and the logistic curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        scaled = self.ratios[found]
        return float(scaled @ self.weights[found] / max(1e-9, np.sqrt(scaled @ scaled)))

    def probability(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per feature the logarithm of its share among good texts' n-grams over that among poor ones'."""
    good, poor = np.ones(FEATURES), np.ones(FEATURES)
    for found, label in zip(rows, labels):
        (good if label else poor)[found] += 1
    return np.log(good / good.sum()) - np.log(poor / poor.sum())


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0,
                            rounds: int = 10) -> np.ndarray:
    """Weights of the linear model with least hinge loss on the scaled indicators; both classes weigh the same.

    Each row's values are its features' ``ratios``, brought to length 1; they are made anew
    at each visit, so memory holds the feature numbers alone.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    costs = cost * np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
    weights, duals, rng = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(3)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            values = ratios[rows[i]]
            values /= max(1e-9, np.sqrt(values @ values))
            gradient = signs[i] * (weights[rows[i]] @ values) - 1
            dual = min(max(duals[i] - gradient, 0.0), costs[i])
            if dual != duals[i]:
                weights[rows[i]] += (dual - duals[i]) * signs[i] * values
                duals[i] = dual
    return weights


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of label 1, by Newton steps with slightly softened labels."""
    good, poor = labels.sum(), len(labels) - labels.sum()
    soft = np.where(labels == 1, (good + 1) / (good + 2), 1 / (poor + 2))
    design, curve = np.column_stack([margins, np.ones(len(margins))]), np.array([0.0, np.log((good + 1) / (poor + 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (soft - p) - 1e-3 * curve)
        curve = curve + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from a bounded sample of labelled documents outside the held-out fold; fold 4 sets the curve.

    With fewer than two classes to learn from, every text gets their share of 1 (0.5 without labels).
    """

    @F.pandas_udf("binary")
    def indices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ngram_indices(t).astype(np.int32).tobytes() for t in texts], dtype=object)

    sample = with_labels(docs.select("doc_id", "text"), labels, label, SAMPLE).select(
        "doc_id", indices(F.col("text").cast("binary")).alias("found"), "label", "fold").toPandas().sort_values("doc_id")
    y, kept = sample["label"].to_numpy(), (sample["fold"] == 4).to_numpy()
    rows = [np.frombuffer(r, np.int32) for r in sample["found"]]
    if len(set(y[~kept])) < 2:
        share = np.clip(y.mean(), 0.001, 0.999) if len(y) else 0.5
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    fitted = [r for r, k in zip(rows, kept) if not k]
    ratios = log_count_ratios(fitted, y[~kept])
    model = QualityModel(ratios, dual_coordinate_descent(fitted, ratios, y[~kept]), 1.0, 0.0)
    curve_rows = kept if kept.any() else ~kept
    margins = np.array([model.margin(r) for r, k in zip(rows, curve_rows) if k])
    return QualityModel(ratios, model.weights, *logistic_curve(margins, y[curve_rows]))


def score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality."""
    shared = model.ratios.astype(np.float32), model.weights.astype(np.float32)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = QualityModel(*shared, model.slope, model.offset)
        for texts in batches:
            yield pd.Series([fitted.probability(ngram_indices(t)) for t in texts], dtype="float64")

    return probability(text.cast("binary"))


def scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``."""
    return docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                       score(F.col("text"), fit(docs, labels)).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fold."""
    return scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
