"""Classification jobs: penalized logistic regression on the advertisement and wine
tables, Gaussian naive Bayes on the flowers, each evaluated on held-out rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.splits import random_split, stratified_split
from sparklab.operators import features, metrics, models
from sparklab.sources import new_output_dir, read_table

WINE_FEATURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
                 "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
CLICK_FEATURES = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage", "male"]
FLOWER_FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def _logistic_job(spark: SparkSession, data: DataFrame, key: str, predictors, label: str, out_dir: str,
                  sorted_coefficients: bool = False, report: bool = False) -> DataFrame:
    train = data.where(F.col("part") == "train")
    model = models.logistic_regression(train, predictors, label, C=1.0)
    coef = model.coefficients(spark)
    if sorted_coefficients:
        coef = coef.orderBy(F.col("coefficient").desc(), "feature")
    coef.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out_dir, "coefficients"))
    pred_path = os.path.join(out_dir, "test_predictions")
    model.predict(data.where(F.col("part") == "test")).select(
        key, F.col(label).alias("actual"), "probability", "prediction").write.mode("errorifexists").parquet(pred_path)
    scored = spark.read.parquet(pred_path)
    if report:
        metrics.classification_report(scored, "actual", "prediction").write.mode("errorifexists").parquet(
            os.path.join(out_dir, "classification_report"))
    return metrics.binary_metrics(scored, "actual", "prediction", 1)


def purchase_logistic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchase from age and salary: 75/25 hash split (seed 0), penalized logistic
    regression; writes predictions and coefficients, returns held-out confusion counts and rates."""
    out_dir = out_dir or new_output_dir(spark, "purchase_logistic")
    users = read_table(spark, data_dir, "ad_users")
    data = random_split(users, "user_id", 0.25, 0)
    return _logistic_job(spark, data, "user_id", ["age", "estimated_salary"], "purchased", out_dir)


def click_logistic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Advertisement clicks from site time, age, income, internet use and gender, with a
    stratified 80/20 split; returns held-out metrics."""
    out_dir = out_dir or new_output_dir(spark, "click_logistic")
    return _logistic_job(spark, _click_data(spark, data_dir), "user_id", CLICK_FEATURES, "clicked_on_ad", out_dir)


def wine_quality_logistic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good wines (quality at least 6) from chemistry, stratified 80/20 split; writes the
    coefficient table sorted by value and the classification report."""
    out_dir = out_dir or new_output_dir(spark, "wine_quality_logistic")
    return _logistic_job(spark, _wine_data(spark, data_dir), "wine_id", WINE_FEATURES, "good", out_dir, sorted_coefficients=True, report=True)


def flower_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 train/test label of every flower, species shares kept."""
    flowers = read_table(spark, data_dir, "flowers").select("flower_id", "species")
    return stratified_split(flowers, "flower_id", "species", 0.2, 42)


def flower_naive_bayes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gaussian naive Bayes on the flower measurements; writes per-row predictions with
    one posterior per species and the classification report; returns the held-out
    confusion matrix."""
    out_dir = out_dir or new_output_dir(spark, "flower_naive_bayes")
    data = stratified_split(read_table(spark, data_dir, "flowers"), "flower_id", "species", 0.2, 42)
    model = models.gaussian_nb(data.where(F.col("part") == "train"), FLOWER_FEATURES, "species")
    pred_path = os.path.join(out_dir, "test_predictions")
    scored = model.predict(data.where(F.col("part") == "test"))
    scored.select("flower_id", F.col("species").alias("actual"), "prediction",
                  *[c for c in scored.columns if c.startswith("posterior_")]).write.mode("errorifexists").parquet(pred_path)
    scored = spark.read.parquet(pred_path)
    metrics.classification_report(scored, "actual", "prediction").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "classification_report"))
    return metrics.confusion_matrix(scored, "actual", "prediction", labels=model.classes)


def _click_data(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_table(spark, data_dir, "ad_users").withColumn("male", F.when(F.col("gender") == "Male", 1).otherwise(0))
    return stratified_split(users, "user_id", "clicked_on_ad", 0.2, 42)


def _wine_data(spark: SparkSession, data_dir: str) -> DataFrame:
    wines = read_table(spark, data_dir, "wines").withColumn("good", (F.col("quality") >= 6).cast("long"))
    return stratified_split(wines, "wine_id", "good", 0.2, 42)


def click_roc_auc_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area under the ROC curve of the advertisement click model on held-out users; writes the curve."""
    path = os.path.join(out_dir or new_output_dir(spark, "click_roc"), "roc_curve")
    data = _click_data(spark, data_dir)
    model = models.logistic_regression(data.where(F.col("part") == "train"), CLICK_FEATURES, "clicked_on_ad", C=1.0)
    scored = model.predict(data.where(F.col("part") == "test"))
    metrics.roc_curve(scored, "clicked_on_ad", "probability").write.mode("errorifexists").parquet(path)
    return metrics.area_under_roc(spark.read.parquet(path))


def wine_quality_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """What pushes towards good wine: coefficients of the logistic model, from the most positive to the most negative."""
    train = _wine_data(spark, data_dir).where(F.col("part") == "train")
    return models.coefficient_table(models.logistic_regression(train, WINE_FEATURES, "good", C=1.0), spark, signed=True)


def wine_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry of all wines, standardized by the mean and spread of the training rows."""
    data = _wine_data(spark, data_dir)
    scaler = features.standard_scaler(data.where(F.col("part") == "train"), WINE_FEATURES)
    return scaler.transform(data).select("wine_id", "part", *WINE_FEATURES)


# --- SQL statements of the same results (used as test oracles) ---

FLOWER_SPLIT_SQL = """
WITH d AS (SELECT flower_id, species, ('0x' || substr(md5('42:' || flower_id::VARCHAR), 1, 8))::UBIGINT AS u FROM flowers),
r AS (SELECT *, row_number() OVER (PARTITION BY species ORDER BY u, flower_id) AS k,
             floor(0.2 * count(*) OVER (PARTITION BY species) + 0.5) AS t FROM d)
SELECT flower_id, species, CASE WHEN k <= t THEN 'test' ELSE 'train' END AS part FROM r
"""

WINE_STANDARDIZED_SQL = """
WITH d AS (SELECT *, quality >= 6 AS good, ('0x' || substr(md5('42:' || wine_id::VARCHAR), 1, 8))::UBIGINT AS u FROM wines),
r AS (SELECT *, row_number() OVER (PARTITION BY good ORDER BY u, wine_id) <= floor(0.2 * count(*) OVER (PARTITION BY good) + 0.5) AS test
      FROM d)
SELECT wine_id, CASE WHEN test THEN 'test' ELSE 'train' END AS part, """ + ", ".join(
    f"({c} - avg({c}) FILTER (NOT test) OVER ()) / coalesce(nullif(stddev_pop({c}) FILTER (NOT test) OVER (), 0), 1) AS {c}"
    for c in WINE_FEATURES) + " FROM r"
