"""Jobs over the ship passenger list: summaries, encoding, scaling and survival rates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.operators import aggregate, charts, clean, features, profile
from sparklab.sources import new_output_dir, read_table, write_csv

TEXT_COLUMNS = ["name", "sex", "ticket", "cabin", "embarked"]
ENCODED = ["survived", "pclass", "sex", "embarked"]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def passenger_text_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct count, most frequent value and its frequency of each text column."""
    return profile.describe_categorical(passengers(spark, data_dir), TEXT_COLUMNS)


def passenger_describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary table for every passenger column, numeric and text."""
    return profile.describe_all(passengers(spark, data_dir))


def class_survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per (class, survival outcome), the numbers of a grouped count chart."""
    return aggregate.cross_counts(passengers(spark, data_dir), "pclass", "survived")


def _filled(df: DataFrame) -> DataFrame:
    """Age gaps take the median age; missing ports take the most frequent port."""
    med = clean.medians(df, ["age"])
    mode = clean.modes(df, ["embarked"])
    return clean.impute_values(df, {"age": med["age"], "embarked": mode["embarked"]})


def passenger_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps of the passenger list: median age, most frequent port, cabin 'Unknown'."""
    df = passengers(spark, data_dir)
    filled = clean.impute_values(df, {"age": clean.medians(df, ["age"])["age"],
                                      "embarked": clean.modes(df, ["embarked"])["embarked"]})
    return clean.impute_constant(filled, {"cabin": "Unknown"}).select("passenger_id", "age", "embarked", "cabin")


def passenger_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of fares with the bin count chosen by NumPy's automatic rule."""
    return charts.histogram(passengers(spark, data_dir), "fare", "auto")


def passenger_minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age (median-filled), fare, siblings and parents scaled to [0, 1]."""
    df = passengers(spark, data_dir)
    df = clean.impute_values(df, clean.medians(df, ["age"]))
    cols = ["age", "fare", "sibsp", "parch"]
    return features.minmax_scale(df, cols).select("passenger_id", *cols)


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, port and class as 0/1 columns, the first sorted level of each dropped."""
    df = passengers(spark, data_dir)
    df = clean.impute_values(df, clean.modes(df, ["embarked"]))
    cols = ["sex", "embarked", "pclass"]
    encoded = features.one_hot(df.select("passenger_id", *cols), cols, drop_first=True)
    return encoded


def passenger_wrangling_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill gaps, encode categories as sorted codes, drop free text, and write the
    encoded table and the level-to-code table of each encoded column."""
    out_dir = out_dir or new_output_dir(spark, "passenger_wrangling")
    df = _filled(passengers(spark, data_dir))
    levels = features.category_levels(df, ENCODED)
    lv = features.collect_levels(df, ENCODED)
    encoded = features.label_encode(df, ENCODED, lv).select(
        "passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")
    levels.write.mode("errorifexists").parquet(os.path.join(out_dir, "levels"))
    write_csv(encoded, os.path.join(out_dir, "encoded_passengers"))
    return encoded


def survival_report(df: DataFrame) -> DataFrame:
    """Survival rate overall and per sex, class and (non-missing) port, in one pass."""
    y = F.col("survived")
    dims = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("level")),
        F.struct(F.lit("sex").alias("dimension"), F.col("sex").cast("string").alias("level")),
        F.struct(F.lit("pclass").alias("dimension"), F.col("pclass").cast("string").alias("level")),
        F.struct(F.lit("embarked").alias("dimension"), F.col("embarked").cast("string").alias("level")),
    )
    rows = df.select(F.explode(F.filter(dims, lambda s: s["level"].isNotNull())).alias("d"), y)
    out = rows.groupBy("d.dimension", "d.level").agg(
        F.count(F.lit(1)).alias("passengers"), F.count_if(y == 1).alias("survivors"))
    return out.withColumn("rate", F.col("survivors") / F.col("passengers"))


def survival_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the survival rate table and the class-by-outcome counts."""
    out_dir = out_dir or new_output_dir(spark, "survival_report")
    df = passengers(spark, data_dir)
    report = survival_report(df)
    report.write.mode("errorifexists").parquet(os.path.join(out_dir, "survival_rates"))
    aggregate.cross_counts(df, "pclass", "survived").write.mode("errorifexists").parquet(
        os.path.join(out_dir, "class_by_outcome"))
    return spark.read.parquet(os.path.join(out_dir, "survival_rates"))


def age_violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split violin numbers of age by class and sex: density curves and quartiles."""
    return charts.violin_stats(passengers(spark, data_dir), "age", ["pclass", "sex"], grid=100, cut=2.0)


def passenger_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's age band by fixed edges: child, teen, adult or senior."""
    people = passengers(spark, data_dir).select("passenger_id", "age")
    return features.bin_by_edges(people, "age", [0, 12, 18, 60, 120], ["Child", "Teen", "Adult", "Senior"], include_lowest=True)


# --- SQL statements of the same results, over a ``passengers`` view (used as test oracles) ---

PASSENGER_TEXT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, (SELECT count({c}) FROM passengers) AS count, "
    f"(SELECT count(DISTINCT {c}) FROM passengers) AS unique, t.v AS top, t.n AS freq "
    f"FROM (SELECT 1) AS d LEFT JOIN (SELECT {c} AS v, count(*) AS n FROM passengers WHERE {c} IS NOT NULL "
    f"GROUP BY {c} ORDER BY n DESC, v LIMIT 1) AS t ON true"
    for c in TEXT_COLUMNS)

CLASS_SURVIVAL_COUNTS_SQL = "SELECT pclass, survived, count(*) AS count FROM passengers GROUP BY pclass, survived"

_FILLED_PASSENGERS_SQL = """
WITH f AS (
  SELECT p.* REPLACE (coalesce(p.age, (SELECT quantile_cont(age, 0.5) FROM passengers)) AS age,
                      coalesce(p.embarked, (SELECT embarked FROM passengers WHERE embarked IS NOT NULL
                                            GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)) AS embarked)
  FROM passengers p)
"""

PASSENGER_GAP_FILL_SQL = _FILLED_PASSENGERS_SQL + """
SELECT passenger_id, age, embarked, coalesce(cabin, 'Unknown') AS cabin FROM f
"""

PASSENGER_MINMAX_SQL = _FILLED_PASSENGERS_SQL + """,
r AS (SELECT min(age) a0, max(age) a1, min(fare) f0, max(fare) f1, min(sibsp) s0, max(sibsp) s1, min(parch) p0, max(parch) p1 FROM f)
SELECT passenger_id,
  CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age,
  CASE WHEN f1 = f0 THEN 0.0 ELSE (fare - f0) / (f1 - f0) END AS fare,
  CASE WHEN s1 = s0 THEN 0.0 ELSE (sibsp - s0)::DOUBLE / (s1 - s0) END AS sibsp,
  CASE WHEN p1 = p0 THEN 0.0 ELSE (parch - p0)::DOUBLE / (p1 - p0) END AS parch
FROM f, r
"""

PASSENGER_ONE_HOT_SQL = _FILLED_PASSENGERS_SQL + """
SELECT passenger_id, (sex = 'male')::INTEGER AS sex_male, (embarked = 'Q')::INTEGER AS embarked_Q,
       (embarked = 'S')::INTEGER AS embarked_S, (pclass = 2)::INTEGER AS pclass_2, (pclass = 3)::INTEGER AS pclass_3
FROM f
"""

ENCODED_PASSENGERS_SQL = _FILLED_PASSENGERS_SQL + """
SELECT passenger_id,
  (dense_rank() OVER (ORDER BY survived::VARCHAR) - 1)::INTEGER AS survived,
  (dense_rank() OVER (ORDER BY pclass::VARCHAR) - 1)::INTEGER AS pclass,
  (dense_rank() OVER (ORDER BY sex) - 1)::INTEGER AS sex,
  age, sibsp, parch, fare,
  (dense_rank() OVER (ORDER BY embarked) - 1)::INTEGER AS embarked
FROM f
"""

SURVIVAL_REPORT_SQL = """
WITH d AS (
  SELECT 'all' AS dimension, 'all' AS level, survived FROM passengers
  UNION ALL SELECT 'sex', sex, survived FROM passengers WHERE sex IS NOT NULL
  UNION ALL SELECT 'pclass', pclass::VARCHAR, survived FROM passengers WHERE pclass IS NOT NULL
  UNION ALL SELECT 'embarked', embarked, survived FROM passengers WHERE embarked IS NOT NULL)
SELECT dimension, level, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1)::DOUBLE / count(*) AS rate
FROM d GROUP BY dimension, level
"""

AGE_VIOLIN_SQL = """
WITH v AS (SELECT pclass, sex, age FROM passengers WHERE age IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL),
g AS (SELECT pclass, sex, count(*) AS n, stddev_samp(age) * pow(count(*), -0.2) AS h, min(age) AS lo, max(age) AS hi,
             quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
      FROM v GROUP BY pclass, sex),
p AS (SELECT g.*, i AS point, (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS x
      FROM g, range(100) AS t(i))
SELECT p.pclass, p.sex, p.point::INTEGER AS point, p.x,
       sum(exp(-0.5 * pow((p.x - v.age) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density, p.q1, p.median, p.q3
FROM p JOIN v ON v.pclass = p.pclass AND v.sex = p.sex
GROUP BY p.pclass, p.sex, p.point, p.x, p.n, p.h, p.q1, p.median, p.q3
"""

PASSENGER_FARE_HISTOGRAM_SQL = """
WITH s AS (SELECT count(fare) AS n, min(fare) AS lo, max(fare) AS hi, quantile_cont(fare, 0.25) AS q1,
                  quantile_cont(fare, 0.75) AS q3 FROM passengers),
w AS (SELECT *, least(greatest(2 * (q3 - q1) * pow(n, -1.0 / 3), (hi - lo) / sqrt(n) / 2), (hi - lo) / (log2(n) + 1)) AS bw FROM s),
b AS (SELECT CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS hi,
             CASE WHEN hi = lo OR bw <= 0 THEN 1 ELSE ceil((hi - lo) / bw)::INTEGER END AS k FROM w),
c AS (SELECT len(list_filter(range(1, k), lambda j: lo + j * ((hi - lo) / k) <= fare))::INTEGER AS bin, count(*) AS n
      FROM passengers, b WHERE fare IS NOT NULL GROUP BY 1)
SELECT g.i::INTEGER AS bin, lo + g.i * (hi - lo) / k AS lower, lo + (g.i + 1) * (hi - lo) / k AS upper, coalesce(c.n, 0) AS count
FROM b, range((SELECT k FROM b)) AS g(i) LEFT JOIN c ON c.bin = g.i
"""

_NUMERIC_PASSENGER = ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]

PASSENGER_DESCRIBE_ALL_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS variable, count({c}) AS count, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq, "
     f"avg({c} - mn) + any_value(mn) AS mean, stddev_samp({c} - mn) AS std, min({c})::DOUBLE AS min, "
     f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
     f"max({c})::DOUBLE AS max FROM passengers, (SELECT min({c})::DOUBLE AS mn FROM passengers)"
     for c in _NUMERIC_PASSENGER]
    + [f"SELECT '{c}', (SELECT count({c}) FROM passengers), (SELECT count(DISTINCT {c}) FROM passengers), t.v, t.n, "
       f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE "
       f"FROM (SELECT 1) AS d LEFT JOIN (SELECT {c} AS v, count(*) AS n FROM passengers WHERE {c} IS NOT NULL "
       f"GROUP BY {c} ORDER BY n DESC, v LIMIT 1) AS t ON true"
       for c in TEXT_COLUMNS])

PASSENGER_AGE_BANDS_SQL = """
SELECT *, ['Child', 'Teen', 'Adult', 'Senior'][bin + 1] AS label FROM (
  SELECT passenger_id, age, CASE WHEN age < 0 THEN NULL WHEN age <= 12 THEN 0 WHEN age <= 18 THEN 1 WHEN age <= 60 THEN 2
                                 WHEN age <= 120 THEN 3 END AS bin FROM passengers)
"""
