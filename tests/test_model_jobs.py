"""The model jobs on the real tables, recomputed by brute force with NumPy."""

import hashlib
import math
import os

import duckdb
import numpy as np
import pytest

from sparklab.plans import classifiers, delivery_models


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def _table(folder, sql):
    con = duckdb.connect()
    for t in ["deliveries", "ad_users", "wines", "flowers"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    return {c: [r[i] for r in rows] for i, c in enumerate(cols)}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _metrics(y, p):
    e = y - p
    mse = float(np.mean(e ** 2))
    return mse, math.sqrt(mse), float(np.mean(np.abs(e))), 1 - float(np.sum(e ** 2) / np.sum((y - y.mean()) ** 2))


def test_delivery_regression_job(spark, folder):
    t = _table(folder, "SELECT * FROM deliveries WHERE weather IS NOT NULL AND traffic_level IS NOT NULL "
                       "AND time_of_day IS NOT NULL AND courier_experience_yrs IS NOT NULL ORDER BY order_id")
    cats = ["weather", "traffic_level", "time_of_day", "vehicle_type"]
    cols = [np.array(t[c], dtype=float) for c in ["distance_km", "preparation_time_min", "courier_experience_yrs"]]
    for c in cats:
        for lvl in sorted(set(t[c]))[1:]:
            cols.append(np.array([1.0 if v == lvl else 0.0 for v in t[c]]))
    x = np.column_stack([np.ones(len(t["order_id"]))] + cols)
    y = np.array(t["delivery_time_min"], dtype=float)
    test = np.array([_u(42, k) < 0.2 * 2 ** 32 for k in t["order_id"]])
    beta = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    want = _metrics(y[test], x[test] @ beta)
    got = delivery_models.delivery_regression_job(spark, folder).first()
    assert (got["n_train"], got["n_test"]) == (int((~test).sum()), int(test.sum()))
    assert np.allclose([got["mse"], got["rmse"], got["mae"], got["r2"]], want, rtol=1e-7)


def test_gradient_descent_and_model_comparison(spark, folder):
    t = _table(folder, "SELECT * FROM deliveries WHERE distance_km IS NOT NULL AND preparation_time_min IS NOT NULL "
                       "AND courier_experience_yrs IS NOT NULL")
    x = np.column_stack([np.array(t[c], dtype=float) for c in delivery_models.PREDICTORS])
    y = np.array(t["delivery_time_min"], dtype=float)
    test = np.array([_u(42, k) < 0.2 * 2 ** 32 for k in t["order_id"]])
    xtr, ytr = x[~test], y[~test]
    mu, sd = xtr.mean(0), xtr.std(0)
    sd[sd == 0] = 1
    z = (xtr - mu) / sd
    w, b = np.zeros(3), 0.0
    for _ in range(1000):
        e = z @ w + b - ytr
        w, b = w - 0.01 * (z.T @ e / len(ytr) + 1e-4 * w), b - 0.01 * e.sum() / len(ytr)
    want = _metrics(y[test], ((x[test] - mu) / sd) @ w + b)
    got = delivery_models.delivery_gradient_descent_job(spark, folder).first()
    assert np.allclose([got["mse"], got["rmse"], got["mae"], got["r2"], got["intercept"]], list(want) + [b], rtol=1e-7)
    base = np.full(test.sum(), ytr.mean())
    simple = np.polyfit(xtr[:, 0], ytr, 1)
    multi = np.linalg.lstsq(np.column_stack([np.ones(len(ytr)), xtr]), ytr, rcond=None)[0]
    preds = {"baseline": base, "simple": np.polyval(simple, x[test][:, 0]),
             "multiple": np.column_stack([np.ones(test.sum()), x[test]]) @ multi}
    rows = {r["model"]: r for r in delivery_models.delivery_model_comparison(spark, folder).collect()}
    bmse = _metrics(y[test], base)[0]
    for name, p in preds.items():
        mse, rmse, mae, r2 = _metrics(y[test], p)
        r = rows[name]
        assert np.allclose([r["mse"], r["rmse"], r["mae"], r["r2"], r["mse_reduction"]],
                           [mse, rmse, mae, r2, 100 * (bmse - mse) / bmse], rtol=1e-7, atol=1e-9)


def _newton(z, y, c=1.0):
    x = np.column_stack([np.ones(len(y)), z])
    th = np.zeros(x.shape[1])
    reg = np.eye(x.shape[1]) / c
    reg[0, 0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ th))
        g = x.T @ (p - y) + reg @ th
        h = (x * (p * (1 - p))[:, None]).T @ x + reg
        th = th - np.linalg.solve(h, g)
    return th


def test_purchase_logistic_job(spark, folder):
    t = _table(folder, "SELECT * FROM ad_users")
    x = np.column_stack([np.array(t[c], dtype=float) for c in ["age", "estimated_salary"]])
    y = np.array(t["purchased"], dtype=float)
    test = np.array([_u(0, k) < 0.25 * 2 ** 32 for k in t["user_id"]])
    mu, sd = x[~test].mean(0), x[~test].std(0)
    th = _newton((x[~test] - mu) / sd, y[~test])
    p = 1 / (1 + np.exp(-(th[0] + ((x[test] - mu) / sd) @ th[1:])))
    pred, act = (p > 0.5).astype(int), y[test].astype(int)
    tn, fp = int(((act == 0) & (pred == 0)).sum()), int(((act == 0) & (pred == 1)).sum())
    fn, tp = int(((act == 1) & (pred == 0)).sum()), int(((act == 1) & (pred == 1)).sum())
    got = classifiers.purchase_logistic_job(spark, folder).first()
    assert (got["tn"], got["fp"], got["fn"], got["tp"]) == (tn, fp, fn, tp)


def test_flower_naive_bayes_job(spark, folder):
    t = _table(folder, "SELECT * FROM flowers")
    keys, species = t["flower_id"], t["species"]
    test = np.zeros(len(keys), dtype=bool)
    for s in set(species):
        idx = [i for i in range(len(keys)) if species[i] == s]
        idx.sort(key=lambda i: (_u(42, keys[i]), keys[i]))
        test[idx[: math.floor(0.2 * len(idx) + 0.5)]] = True
    x = np.column_stack([np.array(t[c], dtype=float) for c in classifiers.FLOWER_FEATURES])
    sp = np.array(species)
    classes = sorted(set(species))
    eps = 1e-9 * x[~test].var(0).max()
    ll = []
    for c in classes:
        xc = x[~test & (sp == c)]
        mu, var = xc.mean(0), xc.var(0) + eps
        ll.append(np.log(len(xc) / (~test).sum()) - 0.5 * np.log(2 * np.pi * var).sum()
                  - ((x[test] - mu) ** 2 / (2 * var)).sum(1))
    pred = [classes[i] for i in np.argmax(np.array(ll), axis=0)]
    want = {}
    for a, p in zip(sp[test], pred):
        want[(a, p)] = want.get((a, p), 0) + 1
    got = {(r["actual"], r["predicted"]): r["count"] for r in classifiers.flower_naive_bayes_job(spark, folder).collect()}
    assert {k: v for k, v in got.items() if v} == want


def _stratified_test(keys, labels, seed=42, share=0.2):
    test = np.zeros(len(keys), dtype=bool)
    for c in set(labels):
        idx = [i for i in range(len(keys)) if labels[i] == c]
        idx.sort(key=lambda i: (_u(seed, keys[i]), keys[i]))
        test[idx[: math.floor(share * len(idx) + 0.5)]] = True
    return test


@pytest.mark.parametrize("job,table,key,label,features", [
    (classifiers.click_logistic_job, "ad_users", "user_id", "clicked_on_ad",
     ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage", "male"]),
    (classifiers.wine_quality_logistic_job, "wines", "wine_id", "good", classifiers.WINE_FEATURES),
])
def test_stratified_logistic_jobs(spark, folder, job, table, key, label, features):
    t = _table(folder, f"SELECT *, (gender = 'Male')::INTEGER AS male FROM {table}" if table == "ad_users"
               else f"SELECT *, (quality >= 6)::INTEGER AS good FROM {table}")
    y = np.array(t[label], dtype=float)
    test = _stratified_test(t[key], list(y))
    x = np.column_stack([np.array(t[c], dtype=float) for c in features])
    mu, sd = x[~test].mean(0), x[~test].std(0)
    sd[sd == 0] = 1
    th = _newton((x[~test] - mu) / sd, y[~test])
    p = 1 / (1 + np.exp(-(th[0] + ((x[test] - mu) / sd) @ th[1:])))
    pred, act = (p > 0.5).astype(int), y[test].astype(int)
    want = (int(((act == 0) & (pred == 0)).sum()), int(((act == 0) & (pred == 1)).sum()),
            int(((act == 1) & (pred == 0)).sum()), int(((act == 1) & (pred == 1)).sum()))
    got = job(spark, folder).first()
    assert (got["tn"], got["fp"], got["fn"], got["tp"]) == want


def test_a_species_without_test_rows_keeps_its_zero_cells(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="flowers-")
    rows = [(i, 1.0 + i % 3, 2.0, 3.0 + i % 2, 4.0, "a" if i % 2 else "b") for i in range(20)] + [(99, 9.0, 9.0, 9.0, 9.0, "rare")]
    spark.createDataFrame(rows, "flower_id long, sepal_length double, sepal_width double, petal_length double, "
                                "petal_width double, species string").write.parquet(folder + "/flowers.parquet")
    got = {(r["actual"], r["predicted"]): r["count"] for r in classifiers.flower_naive_bayes_job(spark, folder).collect()}
    assert len(got) == 9 and sum(got.values()) == 4 and got["rare", "rare"] == 0
