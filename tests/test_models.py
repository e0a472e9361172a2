"""Model fits against NumPy solutions, and metrics on hand-made rows."""

import math

import numpy as np
import pytest

from sparklab.operators import metrics, models


@pytest.fixture(scope="module")
def regression_rows():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3)) * [1.0, 10.0, 0.1] + [5.0, -2.0, 100.0]
    y = 3.0 + x @ np.array([1.5, -0.2, 4.0]) + rng.normal(scale=0.5, size=400)
    return x, y


def _df(spark, x, y):
    return spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                                 "a double, b double, c double, y double")


def test_linear_regression_matches_lstsq(spark, regression_rows):
    x, y = regression_rows
    m = models.linear_regression(_df(spark, x, y), ["a", "b", "c"], "y")
    coef = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert np.allclose([m.intercept] + m.coefficients, coef, rtol=1e-8, atol=1e-8)


def test_gradient_descent_matches_numpy_loop(spark, regression_rows):
    x, y = regression_rows
    m, scaler, w_sp = models.gradient_descent_regression(_df(spark, x, y), ["a", "b", "c"], "y", 0.01, 1000, 1e-4)
    z = (x - x.mean(0)) / x.std(0)
    w, b = np.zeros(3), 0.0
    for _ in range(1000):
        e = z @ w + b - y
        w, b = w - 0.01 * (z.T @ e / len(y) + 1e-4 * w), b - 0.01 * e.sum() / len(y)
    assert np.allclose(w_sp, w, rtol=1e-8, atol=1e-10)
    assert math.isclose(m.intercept, b, rel_tol=1e-10)


def test_logistic_regression_is_the_penalized_optimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2)) * [10, 1000] + [40, 60000]
    p = 1 / (1 + np.exp(-(0.1 * (x[:, 0] - 40) + 0.002 * (x[:, 1] - 60000))))
    y = (rng.uniform(size=300) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    m = models.logistic_regression(df, ["a", "b"], "y", C=1.0)
    z = (x - x.mean(0)) / x.std(0)
    w = np.array(m.weights)
    q = 1 / (1 + np.exp(-(z @ w + m.intercept)))
    grad_w = z.T @ (q - y) + w
    grad_b = (q - y).sum()
    assert np.max(np.abs(grad_w)) < 1e-6 and abs(grad_b) < 1e-6


def test_gaussian_nb_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = []
    for label, mu in [("b", 0.0), ("a", 2.0), ("c", 4.0)]:
        for v in rng.normal(mu, 1.0, size=(50, 2)):
            rows.append((float(v[0]), float(v[1]), label))
    df = spark.createDataFrame(rows, "f1 double, f2 double, label string")
    m = models.gaussian_nb(df, ["f1", "f2"], "label")
    pred = [r["prediction"] for r in m.predict(df).collect()]
    xs = np.array([[r[0], r[1]] for r in rows])
    eps = 1e-9 * xs.var(0).max()
    classes = sorted({r[2] for r in rows})
    ll = []
    for c in classes:
        xc = xs[[r[2] == c for r in rows]]
        mu, var = xc.mean(0), xc.var(0) + eps
        ll.append(np.log(len(xc) / len(xs)) - 0.5 * np.log(2 * np.pi * var).sum() - ((xs - mu) ** 2 / (2 * var)).sum(1))
    want = [classes[i] for i in np.argmax(np.array(ll), axis=0)]
    assert pred == want


def test_binary_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "a long, p long")
    r = metrics.binary_metrics(df, "a", "p", 1).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 0, 1, 0)
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and math.isclose(r["accuracy"], 2 / 3)


def test_confusion_matrix_keeps_zero_cells_and_worked_example(spark):
    # The published worked example: TN 62, FP 6, FN 10, TP 22.
    rows = [(0, 0)] * 62 + [(0, 1)] * 6 + [(1, 0)] * 10 + [(1, 1)] * 22
    df = spark.createDataFrame(rows, "a long, p long")
    r = metrics.binary_metrics(df, "a", "p", 1).first()
    assert math.isclose(r["accuracy"], 0.84) and math.isclose(r["precision"], 22 / 28) and math.isclose(r["recall"], 22 / 32)
    cm = {(x["actual"], x["predicted"]): x["count"] for x in metrics.confusion_matrix(
        spark.createDataFrame([("x", "y"), ("x", "x")], "a string, p string"), "a", "p").collect()}
    assert cm == {("x", "x"): 1, ("x", "y"): 1, ("y", "x"): 0, ("y", "y"): 0}


def test_regression_metrics_r2_can_be_negative(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 1.0), (3.0, 2.0)], "a double, p double")
    r = metrics.regression_metrics(df, "a", "p").first()
    assert math.isclose(r["mse"], 2.0) and r["r2"] < 0


def test_auto_regression_recovers_category_offsets(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(600):
        cat = ["a", "b", "c"][i % 3]
        x = float(rng.uniform(0, 10))
        y = 2.0 + 3.0 * x + {"a": 0.0, "b": 5.0, "c": -4.0}[cat] + float(rng.normal(scale=0.1))
        rows.append((i, cat, x, "note", y))
    df = spark.createDataFrame(rows, "id long, cat string, x double, memo string, y double")
    m, model = models.auto_regression(df, "y", "id", drop_cols=["memo"])
    coef = dict(zip(model.features, model.coefficients))
    assert set(coef) == {"x", "cat_b", "cat_c"}
    assert abs(coef["x"] - 3.0) < 0.05 and abs(coef["cat_b"] - 5.0) < 0.1 and abs(coef["cat_c"] + 4.0) < 0.1
    assert m.first()["r2"] > 0.99


def test_classification_report_display_names(spark):
    df = spark.createDataFrame([(0, 0), (1, 1), (1, 0)], "a long, p long")
    rows = {r["label"]: r for r in metrics.classification_report(df, "a", "p", names={0: "stayed", 1: "left"}).collect()}
    assert set(rows) == {"stayed", "left", "accuracy", "macro avg", "weighted avg"}
    assert math.isclose(rows["left"]["recall"], 0.5) and rows["accuracy"]["support"] == 3
