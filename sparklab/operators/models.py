"""Model fitting and scoring: least squares, gradient descent, logistic regression
and Gaussian naive Bayes.

The rows never leave the executors. Each fit reduces the training rows to a
few sums (means, covariances, gradients, Hessians, per-class moments) in one
aggregate per pass; the driver solves the small k x k systems with NumPy and
returns a model whose predictions are plain column expressions.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklab.functions.columns import col, numeric
from sparklab.functions.matrices import means_and_covariances, moments_by_part, sum_over_rows
from sparklab.functions.splits import random_split, stratified_split  # re-exported for callers
from sparklab.operators.features import StandardScaler
from sparklab.operators.profile import target_correlations

__all__ = [
    "random_split", "stratified_split", "best_predictor", "simple_regression", "LinearModel", "linear_regression",
    "gradient_descent_regression", "coefficient_table", "LogisticModel", "logistic_regression", "GaussianNB",
    "gaussian_nb", "complete_rows", "predict_regression", "predict_logistic", "predict_gaussian_nb", "auto_regression",
    "train_test_split",
]

train_test_split = random_split


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & numeric(c).isNotNull()
    return df.where(cond)


def best_predictor(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """The predictor with the largest |r| with the target (ties by name), and its r."""
    r = target_correlations(df, target, cols)
    return r.orderBy(F.abs("r").desc_nulls_last(), F.col("variable")).limit(1).select("variable", "r")


def simple_regression(train: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over rows where both are present."""
    return train.agg(F.regr_slope(numeric(y), numeric(x)).alias("slope"),
                     F.regr_intercept(numeric(y), numeric(x)).alias("intercept"),
                     F.regr_count(numeric(y), numeric(x)).alias("n"))


@dataclass
class LinearModel:
    """Linear predictor ``intercept + sum(coefficient * feature)``."""
    features: list[str]
    coefficients: list[float]
    intercept: float
    n: int = 0

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coefficients):
            expr = expr + numeric(c) * F.lit(float(w))
        return expr

    def predict(self, df: DataFrame, actual: str | None = None, out: str = "prediction") -> DataFrame:
        """Prediction beside each row; with ``actual``, also residual = actual - prediction."""
        res = df.withColumn(out, self.prediction())
        if actual:
            res = res.withColumn("residual", numeric(actual) - F.col(out))
        return res


def linear_regression(train: DataFrame, features: Sequence[str], y: str) -> LinearModel:
    """Ordinary least squares with an intercept and no penalty, over complete rows.

    The normal equations are solved on centred moments (population
    covariances), which one aggregate provides; a least-squares solve handles
    collinear features.
    """
    features = list(features)
    rows = complete_rows(train, features + [y])
    n, means, cov = means_and_covariances(rows, [numeric(c) for c in [*features, y]])
    k = len(features)
    sxx, sxy = cov[:k, :k], cov[:k, k]
    beta = np.linalg.lstsq(sxx, sxy, rcond=None)[0] if k else np.zeros(0)
    intercept = float(means[k] - beta @ means[:k]) if k else float(means[0])
    return LinearModel(features, [float(b) for b in beta], intercept, n)


def variance_inflation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, vif)``: 1 / (1 - R^2) of each feature's least-squares fit on the others, over complete rows.

    NULL for a constant feature and for one that the others determine. All fits share one pass over the rows.
    """
    features = list(features)
    _, _, cov = means_and_covariances(complete_rows(df, features), [numeric(c) for c in features])
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    varies = sd > 0
    r = cov / np.where(np.outer(varies, varies), np.outer(sd, sd), np.inf)
    found = []
    for i, name in enumerate(features):
        others = [j for j in range(len(features)) if j != i and varies[j]]
        beta = np.linalg.lstsq(r[np.ix_(others, others)], r[others, i], rcond=1e-12)[0] if others else np.zeros(0)
        left = 1 - float(beta @ r[others, i])
        found.append((name, 1 / min(1.0, left) if varies[i] and left >= 1e-9 else None))
    return df.sparkSession.createDataFrame(found, "feature string, vif double")


def cross_validated_regression(df: DataFrame, features: Sequence[str], y: str, fold: str, folds: int = 5,
                               out: str = "prediction") -> DataFrame:
    """The complete rows of ``df`` with the prediction of a least-squares model fitted on the other folds.

    ``fold`` holds 0 to ``folds - 1``. All models come from one pass: the sums of a fold are taken from the total.
    """
    features, k = list(features), len(features)
    rows = complete_rows(df, [*features, y])
    centre, sums = moments_by_part(rows, [numeric(c) for c in [*features, y]], col(fold), folds)
    prediction = F.lit(None).cast("double")
    for i in range(folds):
        rest = sums.sum(0) - sums[i]
        if not rest[0, 0]:
            continue
        means = rest[0, 1:] / rest[0, 0]
        cov = rest[1:, 1:] / rest[0, 0] - np.outer(means, means)
        beta = np.linalg.lstsq(cov[:k, :k], cov[:k, k], rcond=None)[0]
        means = means + centre
        model = LinearModel(features, beta.tolist(), float(means[k] - beta @ means[:k]), int(rest[0, 0]))
        prediction = F.when(col(fold) == i, model.prediction()).otherwise(prediction)
    return rows.withColumn(out, prediction)


def gradient_descent_regression(train: DataFrame, features: Sequence[str], y: str, eta: float = 0.01,
                                max_iter: int = 1000, alpha: float = 1e-4) -> tuple[LinearModel, StandardScaler, np.ndarray]:
    """Full-batch gradient descent on standardized features with an L2 penalty.

    Features are standardized by the training mean and population std (zero
    std counts as 1). From w = 0, b = 0, each step is
    ``w -= eta * (Z'e/n + alpha*w)``, ``b -= eta * mean(e)`` with
    ``e = Zw + b - y``. The squared-loss gradient depends on the rows only
    through ``Z'Z/n``, ``Z'y/n`` and the means, which one aggregate gives, so
    all steps run on the driver without rescanning the data.
    Returns the model on standardized inputs, the scaler, and the weights.
    """
    features = list(features)
    rows = complete_rows(train, features + [y])
    n, means, cov = means_and_covariances(rows, [numeric(c) for c in [*features, y]])
    k = len(features)
    sd = np.sqrt(np.clip(np.diag(cov)[:k], 0, None))
    sd = np.where(sd > 0, sd, 1.0)
    # Moments of the standardized features z = (x - mean) / sd.
    zz = cov[:k, :k] / np.outer(sd, sd)
    zy = cov[:k, k] / sd
    my = means[k]
    w, b = np.zeros(k), 0.0
    for _ in range(max_iter):
        # Z'e/n = Z'Z/n w + mean(z) b - Z'y/n, with mean(z) = 0 and Z'y/n = cov(z, y) + mean(z) * mean(y).
        grad_w = zz @ w - zy + alpha * w
        grad_b = b - my
        w = w - eta * grad_w
        b = b - eta * grad_b
    scaler = StandardScaler(features, [float(m) for m in means[:k]], [float(s) for s in sd])
    return LinearModel(features, [float(v) for v in w], float(b), n), scaler, w


def coefficient_table(model, spark, top: int | None = None, signed: bool = False) -> DataFrame:
    """Coefficient per feature ranked by absolute value, or from the most positive to the most negative if ``signed``
    (ties by name), plus the intercept (rank NULL); ``top`` keeps the k first. Works for linear and
    logistic models."""
    if isinstance(model, LogisticModel):
        names, coefs, intercept = model.scaler.columns, model.weights, model.intercept
    else:
        names, coefs, intercept = model.features, model.coefficients, model.intercept
    order = sorted(range(len(names)), key=lambda i: (-coefs[i] if signed else -abs(coefs[i]), names[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(f, float(c), rank[i]) for i, (f, c) in enumerate(zip(names, coefs)) if top is None or rank[i] <= top]
    rows.append(("intercept", float(intercept), None))
    return spark.createDataFrame(rows, "feature string, coefficient double, rank int")


def predict_regression(model: LinearModel, df: DataFrame, actual: str | None = None) -> DataFrame:
    """Prediction beside each row, and residual = actual - predicted when ``actual`` is given."""
    return model.predict(df, actual)


def predict_logistic(model: "LogisticModel", df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``probability`` of class 1 and ``prediction`` (1 when probability > threshold)."""
    return model.predict(df, threshold)


def predict_gaussian_nb(model: "GaussianNB", df: DataFrame) -> DataFrame:
    """Most probable class and one posterior per class."""
    return model.predict(df)


def auto_regression(df: DataFrame, target: str, key: str, drop_cols: Sequence[str] = (), test_size: float = 0.2,
                    seed: int = 42, encode: bool = True):
    """Least squares on every usable column: drop the given columns and incomplete rows,
    one-hot the text columns (first sorted level dropped) or keep numeric columns only,
    split by hash of the key, fit on train and report held-out MSE, RMSE, MAE and R^2.

    Returns ``(metrics DataFrame, model)``.
    """
    from sparklab.functions.columns import numeric_columns, string_columns
    from sparklab.operators.features import collect_levels, one_hot
    from sparklab.operators.metrics import regression_metrics

    data = df.drop(*drop_cols).na.drop()
    texts = [c for c in string_columns(data) if c not in (key, target)]
    if encode and texts:
        data = one_hot(data, texts, drop_first=True, levels=collect_levels(data, texts))
    else:
        data = data.drop(*texts)
    predictors = [c for c in numeric_columns(data) if c not in (key, target)]
    data = random_split(data, key, test_size, seed)
    model = linear_regression(data.where(F.col("part") == "train"), predictors, target)
    scored = model.predict(data.where(F.col("part") == "test"))
    return regression_metrics(scored, target, "prediction"), model


@dataclass
class LogisticModel:
    """Binary logistic model on standardized features."""
    scaler: StandardScaler
    weights: list[float]
    intercept: float
    iterations: int = 0

    def margin(self) -> Column:
        z = self.scaler.expressions()
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.scaler.columns, self.weights):
            expr = expr + z[c] * F.lit(float(w))
        return expr

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def predict(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``probability`` of class 1 and ``prediction`` = 1 when probability > threshold."""
        out = df.withColumn("probability", self.probability())
        return out.withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("long"))

    def coefficients(self, spark) -> DataFrame:
        rows = [(c, float(w)) for c, w in zip(self.scaler.columns, self.weights)] + [("intercept", float(self.intercept))]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def logistic_regression(train: DataFrame, features: Sequence[str], label: str, C: float = 1.0,
                        max_iter: int = 100, tol: float = 1e-10) -> LogisticModel:
    """Penalized logistic regression: minimizes the summed log-loss plus ||w||^2 / (2C),
    intercept unpenalized, on features standardized by the training mean and
    population std (zero std counts as 1).

    Newton's method: every iteration sums up the gradient and the Hessian over the
    training rows in one pass, and converges to full precision in a handful of
    passes. The standardized training rows are persisted across the passes.
    """
    features = list(features)
    rows = complete_rows(train, features + [label])
    scaler = StandardScaler.fit(rows, features)
    z = scaler.expressions()
    names = [f"_z{i}" for i in range(len(features))]
    data = rows.select(*[z[c].alias(name) for c, name in zip(features, names)],
                       numeric(label).alias("_y")).persist(StorageLevel.MEMORY_AND_DISK)
    k = len(features) + 1
    theta = np.zeros(k)
    penalty = np.eye(k) / C
    penalty[0, 0] = 0.0
    try:
        for it in range(1, max_iter + 1):
            sums = sum_over_rows(data, [F.col(c) for c in [*names, "_y"]], partial(_newton_sums, theta), k + k * k)
            gradient = sums[:k] + penalty @ theta
            hessian = sums[k:].reshape(k, k) + penalty
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            theta = theta - step
            if np.max(np.abs(step)) < tol * max(1.0, float(np.max(np.abs(theta)))):
                break
        else:
            warnings.warn(f"the logistic fit hasn't converged in {max_iter} iterations", stacklevel=2)
    finally:
        data.unpersist()
    return LogisticModel(scaler, [float(v) for v in theta[1:]], float(theta[0]), it)


def _newton_sums(theta: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gradient and Hessian of the log-loss over ``rows``, whose last column is the label."""
    x = np.column_stack([np.ones(len(rows)), rows[:, :-1]])
    p = 0.5 * (1 + np.tanh(0.5 * (x @ theta)))
    return np.concatenate([x.T @ (p - rows[:, -1]), (x.T @ (x * (p * (1 - p))[:, None])).ravel()])


@dataclass
class GaussianNB:
    """Class priors, per-class means and variances (plus a small smoothing term)."""
    features: list[str]
    classes: list
    priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]
    epsilon: float = 0.0

    def log_likelihoods(self) -> list[Column]:
        out = []
        for ci in range(len(self.classes)):
            e = F.lit(math.log(self.priors[ci]))
            for fi, f in enumerate(self.features):
                var = self.variances[ci][fi]
                d = numeric(f) - F.lit(self.means[ci][fi])
                e = e + F.lit(-0.5 * math.log(2.0 * math.pi * var)) - d * d / F.lit(2.0 * var)
            out.append(e)
        return out

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Most probable class (the smallest class on a tie) and one posterior per class."""
        ll = self.log_likelihoods()
        scored = F.array(*[F.struct(l.alias("ll"), F.lit(-i).alias("o"), F.lit(c).alias("c"))
                           for i, (l, c) in enumerate(zip(ll, self.classes))])
        best = F.array_max(scored)
        res = df.withColumn("_ll", F.array(*ll)).withColumn(out, best["c"])
        mx = F.array_max(F.col("_ll"))
        lse = mx + F.log(F.aggregate(F.col("_ll"), F.lit(0.0), lambda acc, v: acc + F.exp(v - mx)))
        res = res.withColumns({f"posterior_{c}": F.exp(F.col("_ll")[i] - lse) for i, c in enumerate(self.classes)})
        return res.drop("_ll")


def gaussian_nb(train: DataFrame, features: Sequence[str], label: str) -> GaussianNB:
    """Fit from one grouped aggregate (count, mean, population variance per class and
    feature) and one global aggregate (each feature's variance, for the smoothing
    term 1e-9 times the largest)."""
    features = list(features)
    rows = complete_rows(train, features).where(col(label).isNotNull())
    g = rows.groupBy(col(label).alias("_cls")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(numeric(f)).alias(f"_m{i}") for i, f in enumerate(features)],
        *[F.var_pop(numeric(f)).alias(f"_v{i}") for i, f in enumerate(features)]).collect()
    glob = rows.agg(*[F.var_pop(numeric(f)).alias(f"_v{i}") for i, f in enumerate(features)]).first()
    eps = 1e-9 * max([glob[f"_v{i}"] or 0.0 for i in range(len(features))] + [0.0])
    g = sorted(g, key=lambda r: r["_cls"])
    total = sum(r["_n"] for r in g)
    return GaussianNB(
        features, [r["_cls"] for r in g], [r["_n"] / total for r in g],
        [[r[f"_m{i}"] for i in range(len(features))] for r in g],
        [[(r[f"_v{i}"] or 0.0) + eps for i in range(len(features))] for r in g], eps)
