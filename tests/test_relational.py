"""Projections, filters, orderings, shares, pivots and small feature transforms on hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from sparklab.operators import aggregate, clean, features, relational


@pytest.fixture()
def df(spark):
    return spark.createDataFrame([
        (1, "a", 10.0, "3", 2020), (2, "b", None, "x", 2021), (3, "a", 30.0, "4.5", 2022), (4, "c", 5.0, None, 2020),
    ], "id long, g string, v double, t string, year long")


def test_select_filter_cast_coerce(df):
    assert relational.select_features(df, target="v", drop=["id"], kind="numeric").columns == ["year", "v"]
    got = relational.filter_rows(df, equals={"g": "a"}, between={"year": (2020, 2021)}).collect()
    assert [r["id"] for r in got] == [1]
    assert relational.filter_rows(df, isin={"v": [10.0, 5.0]}).count() == 2
    assert [r["t"] for r in relational.coerce_numeric(df, ["t"]).orderBy("id").collect()] == [3.0, None, 4.5, None]
    assert dict(relational.cast_columns(df, {"year": "string"}).dtypes)["year"] == "string"
    assert relational.drop_missing(df, ["v", "t"]).count() == 2


def test_orderings_and_top_groups(df):
    assert [r["id"] for r in relational.sort_rows(df, ["v"], False).collect()] == [3, 1, 4, 2]
    assert [(r["g"], r["total"], r["rank"]) for r in relational.top_groups(df, "g", "v", 2).collect()] == [("a", 40.0, 1), ("c", 5.0, 2)]
    r = relational.argmax_group(df, "g", "v").first()
    assert (r["g"], r["total"]) == ("a", 40.0)
    shares = {r["g"]: r["percent"] for r in relational.share_of_total(df, ["g"], "v", digits=1).collect()}
    assert shares["a"] == 88.9 and shares["c"] == 11.1 and shares["b"] is None


def test_pivot_rejects_duplicate_cells(spark):
    long = spark.createDataFrame([(1, 2020, 5), (1, 2021, 6), (2, 2020, 7)], "k long, y long, v long")
    wide = {r["k"]: (r["y2020"], r["y2021"]) for r in aggregate.pivot_wide(long, ["k"], "y", "v", [2020, 2021], ["y2020", "y2021"]).collect()}
    assert wide == {1: (5, 6), 2: (7, None)}
    dup = long.unionByName(spark.createDataFrame([(1, 2020, 9)], "k long, y long, v long"))
    with pytest.raises(Exception):
        aggregate.pivot_wide(dup, ["k"], "y", "v", [2020, 2021]).collect()


def test_small_transforms(df):
    out = features.log_transform(features.sqrt_transform(df, ["v"], "_sqrt"), ["v"], "_log").orderBy("id").collect()
    assert math.isclose(out[0]["v_log"], math.log1p(10.0)) and math.isclose(out[0]["v_sqrt"], math.sqrt(10.0))
    assert [r["hi"] for r in features.binarize(df, "v", 10.0, "hi").orderBy("id").collect()] == [1, None, 1, 0]
    assert [r["code"] for r in features.map_encode(df, "g", {"a": 1, "b": 2}, "code").orderBy("id").collect()] == [1, 2, 1, None]
    filled = clean.impute_mean(df, ["v"]).orderBy("id").collect()
    assert math.isclose(filled[1]["v"], 15.0)
    mode = clean.impute_mode(df.withColumn("g", F.when(F.col("id") == 4, None).otherwise(F.col("g"))), ["g"]).orderBy("id").collect()
    assert mode[3]["g"] == "a"
    rates = {r["g"]: r["rate"] for r in aggregate.event_rate(df.withColumn("y", (F.col("v") > 8).cast("long")), "y", ["g"]).collect()}
    assert rates == {"a": 1.0, "b": None, "c": 0.0}


def test_canonical_labels_and_scaler(spark):
    # Made-up label spellings for the test.
    df = spark.createDataFrame([(" M",), ("female ",), ("Unknown",), (None,), ("\tMALE",)], "gender string")
    got = [r["gender"] for r in clean.canonicalize_labels(df, "gender", {"m": "Male", "male": "Male", "female": "Female"}).collect()]
    assert got == ["Male", "Female", None, None, "Male"]
    train = spark.createDataFrame([(1.0,), (3.0,), (3.0,)], "x double")
    sc = features.standard_scaler(train, ["x"])
    assert math.isclose(sc.stds[0], math.sqrt(8 / 9)) and sc.means[0] == 7 / 3


def test_bin_by_edges_is_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (5.5,), (18.0,), (60.0,), (61.0,), (None,)], "age double")
    got = [(r["bin"], r["label"]) for r in features.bin_by_edges(df, "age", [0, 5, 18, 60], ["child", "teen", "adult"]).collect()]
    assert got == [(None, None), (0, "child"), (1, "teen"), (1, "teen"), (2, "adult"), (None, None), (None, None)]
    low = [r["bin"] for r in features.bin_by_edges(df, "age", [0, 5, 18, 60], include_lowest=True).collect()]
    assert low[0] == 0


def test_equal_width_labels_stay_null_for_missing_values(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, None), (4, 9.0)], "k long, d double")
    got = [(r["bin"], r["label"]) for r in features.bin_equal_width(df, "d", 3, ["Low", "Medium", "High"]).orderBy("k").collect()]
    assert got == [(0, "Low"), (0, "Low"), (None, None), (2, "High")]
