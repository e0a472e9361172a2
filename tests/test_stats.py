"""Exact quantiles, global ranking, splits and moments against brute force on small rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparklab.functions import stats
from sparklab.functions.ranking import global_rank
from sparklab.functions.splits import hash_draw, random_split, stratified_split
from sparklab.operators import profile


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c"])
        v = rnd.choice([1.0, 2.0, 2.0, 3.5]) if g == "a" else rnd.gauss(0, 10) ** 3
        rows.append((i, g, v))
    rows += [(n, "one", 5.0), (n + 1, "nulls", None)]
    return rows


@pytest.mark.parametrize("accuracy,max_band,small_group", [
    (stats.QUANTILE_ACCURACY, stats.MAX_BAND_ROWS, stats.SMALL_GROUP), (stats.QUANTILE_ACCURACY, stats.MAX_BAND_ROWS, 0),
    (20, 10 ** 9, 0), (40, 5, 0), (40, 5, 700)])
def test_exact_quantiles_match_numpy(spark, accuracy, max_band, small_group):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    long = stats.to_long(df, ["g"], ["v"])
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = stats.exact_quantiles(long, ["g", "variable"], probs, accuracy=accuracy, max_band=max_band,
                                small_group=small_group)
    for g in {r[1] for r in rows}:
        vals = np.array([r[2] for r in rows if r[1] == g and r[2] is not None])
        if len(vals) == 0:
            assert (g, "v") not in got
            continue
        want = np.quantile(vals, probs, method="linear")
        assert got[(g, "v")].n == len(vals)
        assert np.allclose(got[(g, "v")].values, want, rtol=1e-12, atol=1e-9)


def test_global_rank_is_a_total_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score long").repartition(5)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["id"]) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_hash_draw_matches_md5(spark):
    import hashlib
    df = spark.createDataFrame([(1,), (42,), (123456789012345,)], "k long")
    got = {r["k"]: r["u"] for r in df.select("k", hash_draw(F.col("k"), 42).alias("u")).collect()}
    for k, u in got.items():
        assert u == int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16)


def test_random_split_is_partitioning_independent(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["part"] for r in random_split(df.repartition(7), "k").collect()}
    b = {r["k"]: r["part"] for r in random_split(df.coalesce(1), "k").collect()}
    assert a == b
    assert 300 < sum(p == "test" for p in a.values()) < 500


def test_stratified_split_exact_class_sizes(spark):
    import hashlib
    rows = [(i, "x" if i % 10 < 7 else ("y" if i % 10 < 9 else "z")) for i in range(1, 1001)] + [(5000, "solo")]
    df = spark.createDataFrame(rows, "k long, c string")
    got = {r["k"]: r["part"] for r in stratified_split(df, "k", "c", 0.2, 42).collect()}
    assert len(got) == len(rows)
    for cls in {"x", "y", "z", "solo"}:
        members = [k for k, c in rows if c == cls]
        t = math.floor(0.2 * len(members) + 0.5)
        draw = sorted(members, key=lambda k: (int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16), k))
        assert {k for k in members if got[k] == "test"} == set(draw[:t])


def test_skewness_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (1.0, 4.0, 2.0), (1.0, 9.0, None), (1.0, 30.0, None)],
                               "const double, skew double, short double")
    got = {r["variable"]: r["skewness"] for r in profile.skewness(df, ["const", "skew", "short"]).collect()}
    x = np.array([2.0, 4.0, 9.0, 30.0])
    n, m = len(x), x.mean()
    g = ((x - m) ** 3).mean() / ((x - m) ** 2).mean() ** 1.5
    assert got["const"] == 0.0
    assert got["short"] is None
    assert math.isclose(got["skew"], g * math.sqrt(n * (n - 1)) / (n - 2), rel_tol=1e-9)


def test_moments_keep_precision_for_large_ids(spark):
    base = 300_000_000_000_000
    vals = [base + i * 3 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "id long")
    row = profile.describe_numeric(df, ["id"]).first()
    assert math.isclose(row["std"], float(np.std(np.array(vals) - base, ddof=1)), rel_tol=1e-9)
    assert row["mean"] == base + 1498.5


def test_global_rank_with_fewer_rows_than_partitions(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k long, v string")
    ranked = sorted((r["rank"], r["v"]) for r in global_rank(df, [F.col("k").asc()]).collect())
    assert ranked == [(1, "a"), (2, "b"), (3, "c")]
    empty = spark.createDataFrame([], "k long, v string")
    assert global_rank(empty, [F.col("k").asc()]).count() == 0


def test_repeated_values_need_no_narrowing(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(stats, "_narrow", lambda *a: calls.append(a))
    long = spark.range(5000).select(F.lit("c").alias("variable"), F.lit(3.0).alias("value"))
    got = stats.exact_quantiles(long, ["variable"], [0.25, 0.5], max_band=0, small_group=0)
    assert got[("c",)].values == [3.0, 3.0] and not calls
