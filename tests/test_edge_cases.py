"""Empty input, one row, all-NULL and constant columns, NaN, unseen levels and awkward column names."""

import math

from pyspark.sql import functions as F

from sparklab.operators import aggregate, charts, clean, features, lines, profile

ODD_NAMES = "`Roll No` long, `score.v1` double, `pct/max` double, `first-name` string"


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, 1.0, float("nan"), "a"), (2, 3.0, 4.0, None), (3, None, 6.0, "a")], ODD_NAMES)
    prof = {r["variable"]: r for r in profile.profile(df).collect()}
    assert prof["first-name"]["nulls"] == 1 and prof["pct/max"]["non_null"] == 3
    miss = {r["variable"]: r["missing"] for r in profile.missing_report(df).collect()}
    assert miss["pct/max"] == 1 and miss["score.v1"] == 1 and miss["(all)"] == 3
    d = {r["variable"]: r for r in profile.describe_numeric(df, ["score.v1", "pct/max"]).collect()}
    assert d["pct/max"]["count"] == 2 and d["pct/max"]["median"] == 5.0
    assert d["score.v1"]["mean"] == 2.0
    r = {(x["row_var"], x["col_var"]): x["r"] for x in profile.correlation_matrix(df, ["score.v1", "pct/max"]).collect()}
    assert r[("score.v1", "pct/max")] is None  # one complete pair only


def test_empty_and_all_null_inputs(spark):
    empty = spark.createDataFrame([], "k long, x double, g string")
    d = profile.describe_numeric(empty, ["x"]).first()
    assert d["count"] == 0 and d["median"] is None and d["mean"] is None
    assert clean.impute_median(empty, ["x"]).count() == 0
    h = charts.histogram(empty, "x", 5).collect()
    assert len(h) == 5 and all(r["count"] == 0 for r in h)
    assert aggregate.group_describe(empty, ["g"], ["x"]).count() == 0
    nulls = spark.createDataFrame([(1, None, "a"), (2, None, "a")], "k long, x double, g string")
    assert clean.impute_median(nulls, ["x"]).where(F.col("x").isNull()).count() == 2
    s = profile.skewness(nulls, ["x"]).first()
    assert s["n"] == 0 and s["skewness"] is None


def test_constant_and_single_row(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0)], "k long, x double")
    assert {r["x"] for r in features.minmax_scale(df, ["x"]).collect()} == {0.0}
    assert {r["x"] for r in features.zscore_scale(df, ["x"]).collect()} == {0.0}
    h = charts.histogram(df, "x", 2).collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in sorted(h, key=lambda r: r["bin"])] == [(4.5, 5.0, 0), (5.0, 5.5, 3)]
    one = spark.createDataFrame([(1, 2.0)], "k long, x double")
    d = profile.describe_numeric(one, ["x"]).first()
    assert d["std"] is None and d["q1"] == d["q3"] == 2.0
    dens = charts.kde(one.withColumn("g", F.lit("a")), "x", ["g"]).collect()
    assert len(dens) == 1 and dens[0]["density"] is None


def test_unseen_levels(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    test = spark.createDataFrame([("b",), ("z",), (None,)], "c string")
    levels = features.collect_levels(train, ["c"])
    codes = [r["c"] for r in features.label_encode(test, ["c"], levels).collect()]
    assert codes == [1, None, None]
    hot = features.one_hot(test, ["c"], levels=levels).collect()
    assert [(r["c_a"], r["c_b"]) for r in hot] == [(0, 1), (0, 0), (0, 0)]


def test_capping_keeps_nulls_and_respects_fences(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 100.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, x double")
    fences = clean.iqr_fences(df, ["x"])["x"]
    capped = [r["x"] for r in clean.cap_outliers(df, ["x"]).orderBy("k").collect()]
    assert capped[-1] is None
    assert all(fences[3] <= v <= fences[4] for v in capped[:-1])
    assert math.isclose(max(capped[:-1]), fences[4])


def test_prebinned_density_is_close_to_exact(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    vals = rng.normal(10, 2, size=3000)
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, x double")
    exact = {r["point"]: r["density"] for r in charts.kde(df, "x", ["g"], grid=50).collect()}
    approx = {r["point"]: r["density"] for r in charts.kde(df, "x", ["g"], grid=50, prebin=2000).collect()}
    assert exact.keys() == approx.keys()
    assert max(abs(exact[k] - approx[k]) for k in exact) < 1e-3 * max(exact.values())


def test_pair_diagonals_equal_single_column_densities(spark):
    df = spark.createDataFrame([(float(i % 7), float(i % 11) * 0.5) for i in range(200)], "a double, b double")
    diag = {(r["variable"], r["point"]): r["density"] for r in charts.pair_diagonals(df, ["a", "b"], grid=20).collect()}
    for c in ["a", "b"]:
        single = {r["point"]: r["density"] for r in charts.kde(df, c, [], grid=20).collect()}
        assert all(math.isclose(diag[(c, p)], d, rel_tol=1e-12) for p, d in single.items())


def test_label_encoding_has_no_limit_of_levels(spark):
    df = spark.range(3000).selectExpr("if(id = 7, NULL, lpad(id, 4, '0')) AS c", "id")
    got = {r["id"]: r["c"] for r in features.label_encode(df, ["c"]).collect()}
    assert got == {i: None if i == 7 else i - (i > 7) for i in range(3000)}


def test_gap_repair_across_months_and_without_station(spark):
    """Gaps look past months without readable values, and lines of no station are neighbours of each other only."""
    schema = "station string, line_no long, value string"
    rows = [("A", 1, "2020-01-31 1 x 5"), ("A", 2, "2020-02-10 x x x"), ("A", 3, "2020-02-10 x x 7"), ("A", 4, "2021-05-01 4 x 9"),
            ("A", 5, "2020-02-30 9 9 9"), ("A", 6, "2020-03-01 9 9"), ("A", 7, None), ("B", 1, "2020-02-01 x NaN 1e1"),
            (None, 2, "2020-03-05 x 2 x"), (None, 1, "2020-01-05 8 x x"), (None, None, "2020-03-05 6 4 x")]
    got = {(r[0], r[1]): tuple(r[3:]) for r in lines.repaired_measurements(spark.createDataFrame(rows, schema), "station", "line_no").collect()}
    assert got == {("A", 1): (1.0, None, 5.0, 1), ("A", 2): (2.5, None, 6.0, 3), ("A", 3): (2.5, None, 7.0, 2), ("A", 4): (4.0, None, 9.0, 1),
                   ("B", 1): (None, None, 10.0, 2),
                   (None, 1): (8.0, 4.0, None, 2), (None, None): (6.0, 4.0, None, 1), (None, 2): (6.0, 2.0, None, 2)}
    assert lines.repaired_measurements(spark.createDataFrame([], schema), "station", "line_no").count() == 0
