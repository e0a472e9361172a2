"""Jobs over similarities, changes, anomalies and model quality, against SQL, NumPy and plain searches."""

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle_check import compare
from sparklab.operators import charts, metrics, similarity
from sparklab.operators.text import idf_table, tfidf
from sparklab.plans import (
    classifiers, deliveries, delivery_models, exchange, flowers, logs, passages, passengers, patients, road_deaths, weather,
)
from sparklab.streaming import counts

CASES = [
    (passages.similar_passages_job, passages.SIMILAR_PASSAGES_SQL),
    (counts.log_error_rate_streaming, counts.LOG_ERROR_RATE_SQL),
    (road_deaths.road_deaths_growth_job, road_deaths.ROAD_DEATHS_GROWTH_SQL),
    (weather.weather_anomaly_job, weather.WEATHER_ANOMALIES_SQL),
    (weather.weather_rolling_average_job, weather.WEATHER_ROLLING_AVERAGES_SQL),
    (patients.patient_feature_job, patients.PATIENT_FEATURES_SQL),
    (exchange.text_csv_exchange_job, exchange.TEXT_CSV_EXCHANGE_SQL),
    (classifiers.wine_standardized_features, classifiers.WINE_STANDARDIZED_SQL),
    (passengers.passenger_age_bands, passengers.PASSENGER_AGE_BANDS_SQL),
    (logs.top_error_messages_job, logs.TOP_ERROR_MESSAGES_SQL),
    (deliveries.difficult_deliveries, deliveries.DIFFICULT_DELIVERIES_SQL),
]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_root, job, sql, table):
    folder = os.path.join(data_root, table)
    compare(job(spark, folder), sql, folder)


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(5)
    bags = [{w: rng.randint(1, 3) for w in rng.choices("abcdefghijklmnop", k=rng.randint(1, 9))} for _ in range(60)]
    bags += [dict(bags[3]), dict(bags[3]), {w: 2 * n for w, n in bags[3].items()}, {**bags[7], "zz": 1}]
    rows = [(i, w, n) for i, b in enumerate(bags) for w, n in b.items()]
    frequency = {w: sum(w in b for b in bags) for w in {r[1] for r in rows}}
    vectors = [{w: n * (math.log((1 + 70) / (1 + frequency[w])) + 1) for w, n in b.items()} for b in bags]
    norm = [math.sqrt(sum(x * x for x in v.values())) for v in vectors]
    cosine = {(i, j): sum(x * vectors[j].get(w, 0) for w, x in vectors[i].items()) / norm[i] / norm[j]
              for i in range(len(bags)) for j in range(i + 1, len(bags))}
    for threshold in (0.5, 0.9):
        found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, term string, count long"), 70, threshold)
        got = {(r[0], r[1]): r[2] for r in found.collect()}
        want = {k: c for k, c in cosine.items() if c >= threshold}
        assert got.keys() == want.keys() and all(abs(got[k] - c) < 1e-9 for k, c in want.items())


def test_similar_passages_with_repeated_ids_and_without_text(spark, tmp_path):
    rows = [(1, "Red apples grow"), (2, "grow the apples, RED"), (2, "grow the apples, RED"), (3, None), (4, ""), (5, "the"), (6, "red"),
            (None, "blue plums")]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s")).write.parquet(f"{tmp_path}/passages.parquet")
    spark.createDataFrame([("The", True)], "word string, is_stop boolean").write.parquet(f"{tmp_path}/lexicon.parquet")
    got = passages.similar_passages_job(spark, str(tmp_path)).collect()
    assert [(r[0], r[1], round(r[2], 9)) for r in got] == [(1, 2, 1.0)]


def test_similar_vectors_among_few_words(spark, monkeypatch):
    """Few words make nearly all documents meet; blocks and folded vectors of any size find the same pairs."""
    rng = random.Random(6)
    rows = [(i, f"w{w}", n) for i in range(500) for w, n in {rng.randrange(30): rng.randint(1, 3) for _ in range(rng.randint(2, 25))}.items()]
    docs = spark.createDataFrame(rows, "doc_id long, term string, count long")
    frequencies = idf_table(docs, 500)
    weights = tfidf(docs, frequencies)
    dense = weights.toPandas().pivot(index="doc_id", columns="term", values="weight").fillna(0).to_numpy()
    want = {(a, b) for a, b in zip(*np.nonzero(np.triu(dense @ dense.T >= 0.9, 1)))}
    for block, slots in ((8192, 256), (40, 7)):
        monkeypatch.setattr(similarity, "BLOCK", block)
        monkeypatch.setattr(similarity, "SLOTS", slots)
        pairs = similarity.similar_vectors(weights, frequencies, 0.9)
        got = {(r["a"], r["b"]): r["similarity"] for r in pairs.collect()}
        assert got.keys() == want and all(abs(dense[a] @ dense[b] - c) < 1e-9 for (a, b), c in got.items())


def test_roc_with_equal_scores_matches_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 1), rng.randint(0, 20) / 20) for _ in range(300)] + [(None, 0.5), (1, None)]
    curve = metrics.roc_curve(spark.createDataFrame(rows, "label int, score double").repartition(7), "label", "score")
    p, n = ([s for lab, s in rows if lab == x and s is not None] for x in (1, 0))
    auc = sum((a > b) + (a == b) / 2 for a in p for b in n) / len(p) / len(n)
    got = metrics.area_under_roc(curve).first()
    assert got[:2] == (len(p), len(n)) and abs(got["auc"] - auc) < 1e-12
    for r in curve.collect():
        assert r["true_positive_rate"] == pytest.approx(sum(s >= r["score"] for s in p) / len(p))
        assert r["false_positive_rate"] == pytest.approx(sum(s >= r["score"] for s in n) / len(n))
    one_class = spark.createDataFrame([(1, 0.5)], "label int, score double")
    assert metrics.area_under_roc(metrics.roc_curve(one_class, "label", "score")).first()["auc"] is None


def test_folds_match_separate_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["fold"]: r for r in delivery_models.delivery_cross_validation_job(spark, folder).collect()}
    data, predictors = delivery_models.encoded_deliveries(spark, folder)
    rows = data.select("order_id", *predictors, delivery_models.TARGET).toPandas()
    fold = np.array([int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5 for i in rows["order_id"]])
    x = np.column_stack([np.ones(len(rows)), rows[predictors].to_numpy(float)])
    y = rows[delivery_models.TARGET].to_numpy(float)
    scores = []
    for f in range(5):
        e = y[fold == f] - x[fold == f] @ np.linalg.lstsq(x[fold != f], y[fold != f], rcond=None)[0]
        own = y[fold == f]
        scores.append((np.mean(e ** 2), np.sqrt(np.mean(e ** 2)), np.mean(abs(e)), 1 - np.sum(e ** 2) / np.sum((own - own.mean()) ** 2)))
        assert got[str(f)]["n_test"] == len(own) and tuple(got[str(f)])[2:] == pytest.approx(scores[-1], rel=1e-8)
    assert got["mean"]["n_test"] == len(y) and tuple(got["mean"])[2:] == pytest.approx(np.mean(scores, axis=0), rel=1e-8)


def test_automatic_histograms_match_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = flowers.flowers(spark, folder).toPandas()
    got = flowers.flower_distribution_job(spark, folder).toPandas()
    for (measure, species), part in got.groupby(["measurement", "species"]):
        edges = np.histogram_bin_edges(rows[measure], "auto")
        part = part.sort_values("bin")
        assert np.allclose([*part["lower"], part["upper"].iloc[-1]], edges, rtol=0, atol=1e-12)
        ours = [*part["lower"], part["upper"].iloc[-1]]
        assert part["count"].tolist() == np.histogram(rows[measure][rows["species"] == species], ours)[0].tolist()
    odd = spark.createDataFrame([(1.0, None, "a"), (1.0, None, None)], "x double, y double, g string")
    assert [tuple(r) for r in charts.grouped_histograms(odd, ["x", "y"], "g").collect()] == [("x", "a", 0, 0.5, 1.5, 1)]


def test_wine_coefficients_are_ranked_by_sign(spark, data_root):
    rows = classifiers.wine_quality_coefficients(spark, os.path.join(data_root, "sf0.01")).where(F.col("rank").isNotNull()).orderBy("rank").collect()
    values = [r["coefficient"] for r in rows]
    assert len(rows) == 11 and values == sorted(values, reverse=True) and values[0] > 0 > values[-1]


def test_late_and_earlier_deliveries_correct_windows(spark, tmp_path):
    """Made-up log lines: the second run brings a late line and an earlier delivery of a known one."""
    def deliver(rows):
        (spark.createDataFrame(rows, "host string, path string, line_no long, value string, received_at string")
         .withColumn("received_at", F.col("received_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in")))
        found = counts.track_error_rate(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return [(r["window_start"].strftime("%H:%M"), *r[1:]) for r in found.orderBy("window_start").collect()]

    assert deliver([("h", "p", 1, "2024-01-01 10:04:59 ERROR a", "2024-01-01 10:05:00"), ("h", "p", 2, "2024-01-01 10:05:00 info b", "2024-01-01 10:05:01")]) == [
        ("10:00", 1, 1, 100.0), ("10:05", 1, 0, 0.0)]
    assert deliver([("h", "p", 1, "2024-01-01 10:04:59 WARN a", "2024-01-01 10:04:59"), ("h", "p", 3, "2024-01-01 10:01:00 ERROR c", "2024-01-03 00:00:00")]) == [
        ("10:00", 2, 1, 50.0), ("10:05", 1, 0, 0.0)]
