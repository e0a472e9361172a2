"""Regression jobs predicting delivery time: splits, least squares, gradient descent
and model comparison, all evaluated on held-out orders.

Train and test rows are chosen by a hash of the order id (``u(key)`` < 20% of
2^32 is test), so the split is the same on any cluster and partitioning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.splits import hash_draw, random_split
from sparklab.operators import features, metrics, models
from sparklab.plans.deliveries import CATEGORIES, PREDICTORS, TARGET, deliveries
from sparklab.sources import new_output_dir, read_table

SEED = 42
#: Table: column to predict, and its id.
REGRESSIONS = {"deliveries": ("delivery_time_min", "order_id"), "wines": ("quality", "wine_id"),
               "flowers": ("petal_width", "flower_id"), "ad_users": ("estimated_salary", "user_id")}
TEST_SIZE = 0.2


def delivery_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test label of every order."""
    return random_split(deliveries(spark, data_dir).select("order_id"), "order_id", TEST_SIZE, SEED)


def _split(df: DataFrame) -> DataFrame:
    return random_split(df, "order_id", TEST_SIZE, SEED)


def encoded_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Complete rows with the four categories one-hot encoded (first sorted level dropped)."""
    df = deliveries(spark, data_dir).na.drop()
    levels = features.collect_levels(df, CATEGORIES)
    encoded = features.one_hot(df, CATEGORIES, drop_first=True, levels=levels)
    predictors = [c for c in encoded.columns if c not in ("order_id", TARGET)]
    return _split(encoded), predictors


def fit_delivery_model(spark: SparkSession, data_dir: str):
    data, predictors = encoded_deliveries(spark, data_dir)
    model = models.linear_regression(data.where(F.col("part") == "train"), predictors, TARGET)
    return model, data


def any_table_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same regression flow on several tables; writes the intercept and five largest coefficients of each
    and returns their held-out errors."""
    out_dir = out_dir or new_output_dir(spark, "any_table_regression")
    found = []
    for name, (target, key) in REGRESSIONS.items():
        scores, model = models.auto_regression(read_table(spark, data_dir, name), target, key, test_size=TEST_SIZE, seed=SEED)
        models.coefficient_table(model, spark, top=5).write.mode("errorifexists").parquet(os.path.join(out_dir, f"dataset={name}"))
        s = scores.first()
        found.append((name, len(model.features), model.n, s["n"], s["mse"], s["r2"]))
    return spark.createDataFrame(found, "dataset string, predictors int, n_train long, n_test long, mse double, r2 double")


def delivery_cross_validation_job(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Held-out error of the least-squares delivery time model in each of five folds, and the folds' mean."""
    data, predictors = encoded_deliveries(spark, data_dir)
    data = data.withColumn("fold", (hash_draw(F.col("order_id"), SEED) % folds).cast("int"))
    scored = models.cross_validated_regression(data, predictors, TARGET, "fold", folds)
    per_fold = metrics.regression_metrics(scored, TARGET, "prediction", by=["fold"])
    names = ["mse", "rmse", "mae", "r2"]
    mean = per_fold.agg(F.lit("mean").alias("fold"), F.sum("n").alias("n_test"), *[F.avg(m).alias(m) for m in names])
    return per_fold.select(F.col("fold").cast("string").alias("fold"), F.col("n").alias("n_test"), *names).unionByName(mean)


def delivery_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least squares on all predictors (one-hot categories) fitted on train rows;
    writes the coefficient table and the test predictions with residuals, and
    returns the held-out error."""
    out_dir = out_dir or new_output_dir(spark, "delivery_regression")
    model, data = fit_delivery_model(spark, data_dir)
    models.coefficient_table(model, spark).write.mode("errorifexists").parquet(os.path.join(out_dir, "coefficients"))
    test = model.predict(data.where(F.col("part") == "test"), actual=TARGET)
    pred_path = os.path.join(out_dir, "test_predictions")
    test.select("order_id", F.col(TARGET).alias("actual"), "prediction", "residual") \
        .write.mode("errorifexists").parquet(pred_path)
    scored = spark.read.parquet(pred_path)
    m = metrics.regression_metrics(scored, "actual", "prediction")
    return m.select(F.lit(model.n).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2")


def delivery_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted least-squares coefficients of the delivery time model, ranked by magnitude."""
    model, _ = fit_delivery_model(spark, data_dir)
    return models.coefficient_table(model, spark)


def delivery_best_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric predictor most correlated with delivery time on the training rows."""
    train = _split(deliveries(spark, data_dir)).where(F.col("part") == "train")
    return models.best_predictor(train, TARGET, PREDICTORS)


def delivery_simple_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of delivery time on distance over the training rows."""
    train = _split(deliveries(spark, data_dir)).where(F.col("part") == "train")
    return models.simple_regression(train, "distance_km", TARGET)


def _numeric_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(models.complete_rows(deliveries(spark, data_dir), PREDICTORS))


def delivery_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean baseline, simple and multiple least squares compared on held-out rows."""
    data = _numeric_split(spark, data_dir)
    train = data.where(F.col("part") == "train")
    mean_y = train.agg(F.avg(TARGET)).first()[0]
    simple = models.linear_regression(train, ["distance_km"], TARGET)
    multiple = models.linear_regression(train, PREDICTORS, TARGET)
    test = data.where(F.col("part") == "test").select(
        F.col(TARGET).cast("double").alias("actual"), F.lit(mean_y).cast("double").alias("baseline"),
        simple.prediction().alias("simple"), multiple.prediction().alias("multiple"))
    return metrics.compare_models(test, "actual", {"baseline": "baseline", "simple": "simple", "multiple": "multiple"},
                                  "baseline")


def delivery_gradient_descent_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full-batch gradient descent (eta 0.01, 1000 steps, ridge 1e-4) on standardized
    predictors; writes the fitted weights and returns the held-out error and intercept."""
    out_dir = out_dir or new_output_dir(spark, "delivery_gradient_descent")
    data = _numeric_split(spark, data_dir)
    model, scaler, _ = models.gradient_descent_regression(data.where(F.col("part") == "train"), PREDICTORS, TARGET)
    spark.createDataFrame(
        [(f, w, m, s) for f, w, m, s in zip(model.features, model.coefficients, scaler.means, scaler.stds)]
        + [("intercept", model.intercept, None, None)],
        "feature string, weight double, train_mean double, train_std double",
    ).write.mode("errorifexists").parquet(os.path.join(out_dir, "weights"))
    test = scaler.transform(data.where(F.col("part") == "test"))
    scored = test.select(F.col(TARGET).cast("double").alias("actual"), model.prediction().alias("prediction"))
    m = metrics.regression_metrics(scored, "actual", "prediction")
    return m.select("mse", "rmse", "mae", "r2", F.lit(model.intercept).alias("intercept"))


# --- SQL statements of the same results, over a ``deliveries`` view (used as test oracles) ---

_DRAW_SQL = "('0x' || substr(md5('42:' || order_id::VARCHAR), 1, 8))::UBIGINT"

DELIVERY_SPLIT_SQL = f"""
SELECT order_id, CASE WHEN {_DRAW_SQL} < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS part FROM deliveries
"""

_TRAIN_SQL = f"(SELECT * FROM deliveries WHERE {_DRAW_SQL} >= 0.2 * 4294967296)"

DELIVERY_BEST_PREDICTOR_SQL = "SELECT variable, r FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, corr({c}, delivery_time_min) AS r FROM {_TRAIN_SQL}" for c in PREDICTORS
) + ") ORDER BY abs(r) DESC NULLS LAST, variable LIMIT 1"

DELIVERY_SIMPLE_REGRESSION_SQL = f"""
SELECT regr_slope(delivery_time_min, distance_km) AS slope, regr_intercept(delivery_time_min, distance_km) AS intercept,
       regr_count(delivery_time_min, distance_km) AS n
FROM {_TRAIN_SQL}
"""
