"""Values on bin edges, fractions in integer columns, quoted text in files, missing groups, many labels."""

import numpy as np

from sparklab.functions.bins import left_closed_bin
from sparklab.operators import aggregate, clean, lines, metrics, relational
from sparklab.sources.files import read_csv, write_csv


def test_values_on_edges_fall_in_the_bin_that_starts_there(spark):
    lo, hi, bins = 2.0, 4.6, 20
    values = [round(2.0 + 0.1 * i, 1) for i in range(27)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    got = np.bincount([r[0] for r in rows.select(left_closed_bin(rows.x, lo, hi, bins)).collect()], minlength=bins)
    edges = [lo + i * ((hi - lo) / bins) for i in range(bins)] + [hi]
    assert got.tolist() == np.histogram(values, edges)[0].tolist()


def test_imputing_integers_keeps_fractions(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "n long, s string")
    assert sorted(r["n"] for r in clean.impute_median(rows).collect()) == [1.0, 1.5, 2.0]
    assert sorted(r["n"] for r in clean.impute_mean(rows).collect()) == [1.0, 1.5, 2.0]


def test_csv_round_trip_with_quotes_commas_and_line_breaks(spark, tmp_path):
    texts = ['Ann "Lily", Mrs', "two\nlines", 'a\\b, "', " padded "]
    path = write_csv(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), str(tmp_path / "out"))
    assert [r["text"] for r in read_csv(spark, path, "id int, text string").orderBy("id").collect()] == texts


def test_missing_groups_are_left_out(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 4), ("b", 2), (None, 99)], "g string, v int")
    assert relational.argmax_group(rows, "g", "v").first()["g"] == "a"
    assert [r["g"] for r in relational.top_groups(rows, "g", "v", 5).collect()] == ["a", "b"]
    assert {r["g"] for r in aggregate.cross_counts(rows, "g").collect()} == {"a", "b"}
    got = {r["g"]: (r["mid"], r["n"]) for r in aggregate.group_aggregate(rows, ["g"], {"mid": ("median", "v"), "n": ("count", None)}).collect()}
    assert got == {"a": (2.5, 2), "b": (2.0, 1)}


def test_confusion_matrix_of_many_labels(spark):
    rows = spark.range(120).selectExpr("id AS y", "id % 101 AS p")
    out = metrics.confusion_matrix(rows, "y", "p")
    assert out.count() == 120 * 120 and out.agg({"count": "sum"}).first()[0] == 120


def test_second_sixty_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01", "10:00:60"), ("2024-01-01", "10:00:59")], "d string, t string")
    got = {r["t"]: r["at"] for r in rows.withColumn("at", lines.parse_datetime(rows.d, rows.t)).collect()}
    assert got["10:00:60"] is None and got["10:00:59"] is not None
