"""Jobs over the heart examination table: validation, outliers, transforms and cleaning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.operators import clean, features
from sparklab.sources import new_output_dir, read_table, write_csv

MEASURES = ["age", "trestbps", "chol", "thalach", "oldpeak"]
VALID_RANGES = [clean.RangeRule("age", 0, 120), clean.RangeRule("chol", 0, 600), clean.RangeRule("trestbps", 0, 250)]


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def patient_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient value outside its valid range, one row per violation."""
    ordered = [VALID_RANGES[0], VALID_RANGES[1], VALID_RANGES[2]]
    return clean.range_violations(patients(spark, data_dir), ordered, ["patient_id"])


def patient_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient values strictly beyond the 1.5-IQR fences of their column."""
    return clean.iqr_outliers(patients(spark, data_dir), MEASURES, ["patient_id"])


def patient_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values more than three population standard deviations from their column mean."""
    return clean.zscore_outliers(patients(spark, data_dir), MEASURES, 3.0)


def cholesterol_transform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, mean and std of valid cholesterol under log, sqrt, min-max and z-score."""
    df = patients(spark, data_dir).where(F.col("chol").between(0, 600))
    return features.compare_transforms(df, "chol")


def cleaned_patients(df: DataFrame) -> DataFrame:
    """The cleaning flow; only the measures can have gaps, so the codes and the id stay whole numbers."""
    out = clean.clean_table(df, rules=VALID_RANGES, impute_cols=MEASURES, cap_cols=MEASURES,
                            log_cols={"chol_log": "chol"})
    return out.select(*df.columns, "chol_log")


def patient_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impossible values removed, medians imputed, outliers capped, log of cholesterol added; written out."""
    out_dir = out_dir or new_output_dir(spark, "patient_cleaning")
    cleaned = cleaned_patients(patients(spark, data_dir))
    write_csv(cleaned, os.path.join(out_dir, "cleaned_patients"))
    return cleaned


def patient_feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model features: impossible values and gaps filled with means, cholesterol in three bands, chest pain type one-hot encoded; written out."""
    path = os.path.join(out_dir or new_output_dir(spark, "patient_features"), "features")
    filled = clean.impute_mean(clean.nullify_out_of_range(patients(spark, data_dir), VALID_RANGES), MEASURES)
    banded = features.bin_equal_width(filled, "chol", 3, ["Low", "Medium", "High"], label_col="chol_band").drop("bin")
    features.one_hot(banded, ["cp"], levels={"cp": ["0", "1", "2", "3"]}).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- SQL statements of the same results, over a ``patients`` view (used as test oracles) ---

PATIENT_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT patient_id, '{r.column}' AS variable, {r.column}::DOUBLE AS value, {float(r.lower)} AS lower, "
    f"{float(r.upper)} AS upper FROM patients WHERE {r.column} < {r.lower} OR {r.column} > {r.upper}"
    for r in VALID_RANGES)

PATIENT_IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"SELECT patient_id, '{c}' AS variable, {c}::DOUBLE AS value, lo AS lower, hi AS upper FROM patients, "
    f"(SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM "
    f"(SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM patients)) "
    f"WHERE {c} < lo OR {c} > hi"
    for c in MEASURES)

PATIENT_ZSCORE_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, m AS mean, s AS std, "
    f"(SELECT count(*) FROM patients WHERE s > 0 AND abs({c} - m) / s > 3) AS outliers "
    f"FROM (SELECT avg({c}) AS m, stddev_pop({c}) AS s FROM patients)"
    for c in MEASURES)

CHOLESTEROL_TRANSFORM_COMPARISON_SQL = """
WITH v AS (SELECT chol AS x FROM patients WHERE chol BETWEEN 0 AND 600),
s AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS m, stddev_samp(x) AS sd FROM v),
t AS (SELECT x AS original, ln(1 + x) AS log, sqrt(x) AS sqrt,
             CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS minmax,
             CASE WHEN sd = 0 OR sd IS NULL THEN 0.0 ELSE (x - m) / sd END AS zscore FROM v, s)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS transform, CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skewness, "
    f"avg({c}) AS mean, stddev_samp({c}) AS std FROM t"
    for c in ["original", "log", "sqrt", "minmax", "zscore"])

_PATIENT_ALL = ["patient_id", "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak",
                "slope", "ca", "thal", "target"]

CLEANED_PATIENTS_SQL = (
    "WITH s AS (SELECT patient_id, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age, sex, cp, "
    "CASE WHEN trestbps BETWEEN 0 AND 250 THEN trestbps END AS trestbps, CASE WHEN chol BETWEEN 0 AND 600 THEN chol END AS chol, "
    "fbs, restecg, thalach::DOUBLE AS thalach, exang, oldpeak, slope, ca, thal, target FROM patients),\n"
    "m AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in MEASURES) + " FROM s),\n"
    "i AS (SELECT " + ", ".join(f"coalesce(s.{c}, m.{c}) AS {c}" if c in MEASURES else f"s.{c}" for c in _PATIENT_ALL)
    + " FROM s, m),\n"
    "f AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in MEASURES)
    + " FROM i),\n"
    "c AS (SELECT " + ", ".join(
        (f"CASE WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
         f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) ELSE {c} END AS {c}")
        if c in MEASURES else c for c in _PATIENT_ALL) + " FROM i, f)\n"
    "SELECT *, ln(1 + chol) AS chol_log FROM c")

PATIENT_FEATURES_SQL = """
WITH v AS (SELECT * REPLACE (CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age, CASE WHEN chol BETWEEN 0 AND 600 THEN chol END AS chol,
                             CASE WHEN trestbps BETWEEN 0 AND 250 THEN trestbps END AS trestbps) FROM patients),
f AS (SELECT * REPLACE (coalesce(age, avg(age) OVER ()) AS age, coalesce(trestbps, avg(trestbps) OVER ()) AS trestbps,
                        coalesce(chol, avg(chol) OVER ()) AS chol, coalesce(thalach, avg(thalach) OVER ()) AS thalach,
                        coalesce(oldpeak, avg(oldpeak) OVER ()) AS oldpeak) FROM v),
w AS (SELECT *, min(chol) OVER () AS lo, (max(chol) OVER () - min(chol) OVER ()) / 3 AS w FROM f)
SELECT * EXCLUDE (cp, lo, w), CASE WHEN chol <= lo + w THEN 'Low' WHEN chol <= lo + 2 * w THEN 'Medium' ELSE 'High' END AS chol_band,
       (cp = 0)::INT AS cp_0, (cp = 1)::INT AS cp_1, (cp = 2)::INT AS cp_2, (cp = 3)::INT AS cp_3 FROM w
"""
