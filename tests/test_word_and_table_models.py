"""Models on whole tables against plain NumPy and Python versions of the same fits."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pandas as pd

from sparklab.operators import charts, models, profile
from sparklab.plans import delivery_models, passages, wines
from sparklab.sources.files import read_lines


def _draw(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def test_regression_on_any_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["dataset"]: r for r in delivery_models.any_table_regression_job(spark, folder).collect()}
    assert set(got) == set(delivery_models.REGRESSIONS)
    for name, (target, key) in delivery_models.REGRESSIONS.items():
        table = pd.read_parquet(os.path.join(folder, f"{name}.parquet")).dropna()
        test = np.array([_draw(k) < 0.2 * 2 ** 32 for k in table[key]])
        y = table.pop(target).to_numpy(float)
        x = pd.get_dummies(table.drop(columns=key), drop_first=True).to_numpy(float)
        mean, sd = x[~test].mean(0), x[~test].std(0)
        beta = np.linalg.lstsq((x[~test] - mean) / sd, y[~test] - y[~test].mean(), rcond=None)[0]
        error = y[test] - y[~test].mean() - (x[test] - mean) / sd @ beta
        r = got[name]
        assert (r["predictors"], r["n_train"], r["n_test"]) == (x.shape[1], (~test).sum(), test.sum())
        assert math.isclose(r["mse"], (error ** 2).mean(), rel_tol=1e-6)
        assert math.isclose(r["r2"], 1 - (error ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum(), rel_tol=1e-6, abs_tol=1e-9)


def test_passage_sources_from_words(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    words = pd.read_parquet(os.path.join(folder, "lexicon.parquet"))
    stops = set(words.word[words.is_stop.fillna(False).astype(bool)])
    by_source = collections.defaultdict(list)
    for r in pd.read_parquet(os.path.join(folder, "passages.parquet")).itertuples():
        terms = [t for t in re.findall(r"\w\w+", (r.text or "").lower()) if t not in stops]
        if terms:
            by_source[r.source].append((_draw(r.doc_id), r.doc_id, terms))
    test, counts, sizes = [], {}, {}
    for source, docs in by_source.items():
        docs.sort()
        cut = math.floor(0.2 * len(docs) + 0.5)
        test += [(source, terms) for _, _, terms in docs[:cut]]
        counts[source] = collections.Counter(t for _, _, terms in docs[cut:] for t in terms)
        sizes[source] = len(docs) - cut
    known = set().union(*counts.values())
    want = collections.Counter()
    for source, terms in test:
        score = {s: math.log(sizes[s] / sum(sizes.values())) + sum(
            math.log((c[t] + 1) / (c.total() + len(known))) for t in terms if t in known) for s, c in counts.items()}
        want[source, max(score, key=score.get)] += 1
    got = {(r["actual"], r["predicted"]): r["count"] for r in passages.passage_classifier_job(spark, folder).collect()}
    assert len(got) == len(by_source) ** 2
    assert {k: n for k, n in got.items() if n} == dict(want)


def test_variance_inflation(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table = pd.read_parquet(os.path.join(folder, "wines.parquet"))[wines.WINE_FEATURES]
    want = np.diag(np.linalg.inv(np.corrcoef(table.to_numpy().T)))
    got = {r["feature"]: r["vif"] for r in wines.wine_collinearity(spark, folder).collect()}
    assert all(math.isclose(got[f], v, rel_tol=1e-6) for f, v in zip(wines.WINE_FEATURES, want))
    rows = [(float(i), 3.0 - 2 * i, 5.0, float(i * i % 7)) for i in range(30)]
    odd = {r["feature"]: r["vif"] for r in models.variance_inflation(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd")).collect()}
    assert odd["a"] is None and odd["b"] is None and odd["c"] is None and odd["d"] >= 1


def test_correlations_of_many_columns_with_gaps(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(3e5, 2, (400, 60)) + rng.normal(0, 1, (400, 1))
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 7] = 0.1
    table = pd.DataFrame(x, columns=[f"c{i}" for i in range(60)])
    want = table.corr()
    for r in profile.correlation_matrix(spark.createDataFrame(table), list(table.columns)).collect():
        w = want.loc[r["row_var"], r["col_var"]]
        assert r["r"] is None if "c7" in (r["row_var"], r["col_var"]) else math.isclose(r["r"], w, abs_tol=1e-9)


def test_density_equals_the_sum_of_all_kernels(spark):
    rng = np.random.default_rng(4)
    v = np.concatenate([rng.normal(0, 1, 2000), rng.normal(40, 3, 500), [300.0]])
    h = v.std(ddof=1) * len(v) ** -0.2
    for r in charts.kde(spark.createDataFrame([(float(a),) for a in v], "x double"), "x", grid=50).collect():
        want = np.exp(-0.5 * ((r["x"] - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], want, rel_tol=1e-7, abs_tol=1e-18)


def test_violin_of_a_constant_group_has_all_points(spark):
    rows = charts.violin_stats(spark.createDataFrame([("a", 2.0)] * 3, "g string, x double"), "x", ["g"]).collect()
    assert len(rows) == 100 and {(r["x"], r["density"], r["median"]) for r in rows} == {(2.0, None, 2.0)}


def test_text_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\n\n  two  \n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("drei ä", encoding="utf-8")
    rows = read_lines(spark, str(tmp_path)).collect()
    assert sorted(r[0] for r in rows) == ["", "  two  ", "drei ä", "one"]
