"""Jobs over the food delivery orders: chart numbers, grouped statistics and category tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.bins import span
from sparklab.operators import aggregate, charts, features, profile, relational
from sparklab.sources import new_output_dir, read_table

CATEGORIES = ["weather", "traffic_level", "time_of_day", "vehicle_type"]
NUMERIC = ["distance_km", "preparation_time_min", "courier_experience_yrs", "delivery_time_min"]
PREDICTORS = ["distance_km", "preparation_time_min", "courier_experience_yrs"]
TARGET = "delivery_time_min"


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def delivery_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of delivery time, empty bins kept."""
    return charts.histogram(deliveries(spark, data_dir), "delivery_time_min", 30)


def delivery_time_density(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Density curve of delivery time over all orders (200 points, min to max), with the
    curve scaled to counts per bin of a histogram with ``bins`` bins for overlaying."""
    df = deliveries(spark, data_dir)
    stats = df.agg(F.count("delivery_time_min").alias("n"), F.min("delivery_time_min").alias("lo"),
                   F.max("delivery_time_min").alias("hi")).first()
    lo, hi = span(stats["lo"], stats["hi"])
    width = (hi - lo) / bins if lo is not None else 0.0
    dens = charts.kde(df, "delivery_time_min", [], grid=200, cut=0.0)
    return dens.select("point", "x", "density",
                       (F.col("density") * F.lit(float(stats["n"] or 0)) * F.lit(width)).alias("overlay_count"))


def distance_time_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and centroid of orders per cell of a 50 x 50 distance-by-time grid."""
    return charts.scatter_grid(deliveries(spark, data_dir), "distance_km", "delivery_time_min", 50)


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance labelled Low, Medium or High by three equal-width, right-closed bins."""
    df = deliveries(spark, data_dir).select("order_id", "distance_km")
    return features.bin_equal_width(df, "distance_km", 3, ["Low", "Medium", "High"])


def weather_delivery_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and mean delivery time per weather condition (bar chart numbers)."""
    return aggregate.group_aggregate(deliveries(spark, data_dir), ["weather"], {
        "orders": ("count", None), "mean_delivery_time": ("mean", "delivery_time_min")})


def traffic_delivery_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery time per traffic level as aligned lists and as a lookup map."""
    return aggregate.group_values_list(deliveries(spark, data_dir), "traffic_level", "delivery_time_min", "mean")


def delivery_group_report(df: DataFrame) -> DataFrame:
    return aggregate.group_summary(df, ["traffic_level"], NUMERIC)


def delivery_group_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean, median, min, max and std of delivery measures per traffic level, written out."""
    out_dir = out_dir or new_output_dir(spark, "delivery_group_report")
    path = os.path.join(out_dir, "traffic_level_statistics")
    delivery_group_report(deliveries(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def weather_order_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weather condition and their percent of all orders (pie chart numbers)."""
    df = deliveries(spark, data_dir).where("weather IS NOT NULL")
    return relational.share_of_total(df, ["weather"]).withColumnRenamed("total", "orders")


def delivery_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each category column, missing included, with distinct counts."""
    return profile.distinct_values(deliveries(spark, data_dir), CATEGORIES)


def delivery_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted level table with integer codes for each category column."""
    return features.category_levels(deliveries(spark, data_dir), CATEGORIES)


def delivery_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric delivery columns."""
    return profile.correlation_matrix(deliveries(spark, data_dir), NUMERIC)


def delivery_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """r of each numeric predictor with delivery time, ranked."""
    return profile.target_correlations(deliveries(spark, data_dir), TARGET, PREDICTORS)


def difficult_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries over 10 to 20 km in bad weather and heavy traffic, numeric columns only."""
    orders = deliveries(spark, data_dir).where(
        (F.col("traffic_level") == "High") & F.col("weather").isin("Rainy", "Foggy", "Snowy") & F.col("distance_km").between(10, 20))
    return relational.select_features(orders, kind="numeric")


def delivery_factor_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time per level of each condition, and the share of its variance that the condition explains."""
    return aggregate.factor_report(deliveries(spark, data_dir), CATEGORIES, TARGET)


# --- SQL statements of the same results, over a ``deliveries`` view (used as test oracles) ---

def _bins_sql(x: str, bins: int, table: str = "deliveries", where: str = "TRUE") -> str:
    """Equal-width bin range of a column: lo, hi (widened by 0.5 when constant) and width w."""
    return (f"(SELECT lo, hi, (hi - lo) / {bins} AS w FROM (SELECT CASE WHEN min({x}) = max({x}) THEN min({x}) - 0.5 "
            f"ELSE min({x}) END AS lo, CASE WHEN min({x}) = max({x}) THEN max({x}) + 0.5 ELSE max({x}) END AS hi "
            f"FROM {table} WHERE {where}))")


DELIVERY_TIME_HISTOGRAM_SQL = f"""
WITH r AS {_bins_sql("delivery_time_min", 30)},
c AS (SELECT len(list_filter(range(1, 30), lambda j: lo + j * w <= delivery_time_min))::INTEGER AS bin, count(*) AS n
      FROM deliveries, r WHERE delivery_time_min IS NOT NULL GROUP BY 1)
SELECT b.i::INTEGER AS bin, lo + b.i * w AS lower, lo + (b.i + 1) * w AS upper, coalesce(c.n, 0) AS count
FROM range(30) AS b(i) CROSS JOIN r LEFT JOIN c ON c.bin = b.i
"""

DISTANCE_TIME_SCATTER_SQL = f"""
WITH rx AS {_bins_sql("distance_km", 50, where="distance_km IS NOT NULL AND delivery_time_min IS NOT NULL")},
ry AS {_bins_sql("delivery_time_min", 50, where="distance_km IS NOT NULL AND delivery_time_min IS NOT NULL")}
SELECT len(list_filter(range(1, 50), lambda j: rx.lo + j * rx.w <= distance_km))::INTEGER AS xbin,
       len(list_filter(range(1, 50), lambda j: ry.lo + j * ry.w <= delivery_time_min))::INTEGER AS ybin,
       count(*) AS count, avg(distance_km) AS mean_x, avg(delivery_time_min) AS mean_y
FROM deliveries, rx, ry WHERE distance_km IS NOT NULL AND delivery_time_min IS NOT NULL GROUP BY 1, 2
"""

DISTANCE_BANDS_SQL = """
WITH r AS (SELECT min(distance_km) AS lo, (max(distance_km) - min(distance_km)) / 3 AS w FROM deliveries)
SELECT order_id, distance_km,
       CASE WHEN distance_km IS NULL THEN NULL WHEN distance_km <= lo + w THEN 0 WHEN distance_km <= lo + 2 * w THEN 1 ELSE 2 END AS bin,
       CASE WHEN distance_km IS NULL THEN NULL WHEN distance_km <= lo + w THEN 'Low' WHEN distance_km <= lo + 2 * w THEN 'Medium'
            ELSE 'High' END AS label
FROM deliveries, r
"""

WEATHER_DELIVERY_MEANS_SQL = """
SELECT weather, count(*) AS orders, avg(delivery_time_min) AS mean_delivery_time
FROM deliveries WHERE weather IS NOT NULL GROUP BY weather
"""

DELIVERY_GROUP_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT traffic_level, '{c}' AS variable, avg({c}) AS mean, quantile_cont({c}, 0.5) AS median, min({c})::DOUBLE AS min, "
    f"max({c})::DOUBLE AS max, stddev_samp({c}) AS std FROM deliveries WHERE traffic_level IS NOT NULL GROUP BY traffic_level"
    for c in NUMERIC)

DELIVERY_DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS variable, {c} AS value, (SELECT count(DISTINCT {c}) FROM deliveries) AS n_unique FROM deliveries"
    for c in CATEGORIES)

DELIVERY_CATEGORY_LEVELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, v AS level, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code "
    f"FROM (SELECT DISTINCT {c} AS v FROM deliveries WHERE {c} IS NOT NULL)"
    for c in CATEGORIES)

DELIVERY_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_var, '{b}' AS col_var, "
    + ("CASE WHEN corr(" + a + ", " + a + ") IS NOT NULL AND NOT isnan(corr(" + a + ", " + a + ")) THEN 1.0 END" if a == b
       else f"corr({a}, {b})")
    + " AS r FROM deliveries"
    for a in NUMERIC for b in NUMERIC)

DELIVERY_TARGET_CORRELATIONS_SQL = "WITH c AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, corr({c}, delivery_time_min) AS r FROM deliveries" for c in PREDICTORS) + """)
SELECT variable, r, row_number() OVER (ORDER BY r DESC NULLS LAST, variable) AS rank FROM c
"""

WEATHER_ORDER_SHARES_SQL = """
SELECT weather, count(*) AS orders, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM deliveries WHERE weather IS NOT NULL GROUP BY weather
"""

TRAFFIC_DELIVERY_MEANS_SQL = """
WITH m AS (SELECT traffic_level AS k, avg(delivery_time_min)::DOUBLE AS v FROM deliveries
           WHERE traffic_level IS NOT NULL GROUP BY traffic_level)
SELECT list(k ORDER BY k) AS levels, list(v ORDER BY k) AS means, map(list(k ORDER BY k), list(v ORDER BY k)) AS mapping FROM m
"""

DELIVERY_TIME_DENSITY_SQL = """
WITH v AS (SELECT delivery_time_min::DOUBLE AS x FROM deliveries WHERE delivery_time_min IS NOT NULL),
g AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT g.*, i AS point, CASE WHEN hi = lo THEN lo ELSE lo + i * (hi - lo) / 199 END AS gx
      FROM g, range(200) AS t(i) WHERE hi > lo OR i = 0),
d AS (SELECT p.point, p.gx AS x, p.n, p.lo, p.hi,
             CASE WHEN p.h > 0 THEN sum(exp(-0.5 * pow((p.gx - v.x) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) END AS density
      FROM p, v GROUP BY p.point, p.gx, p.n, p.h, p.lo, p.hi)
SELECT point::INTEGER AS point, x, density,
       density * n * (CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) END / 30) AS overlay_count FROM d
"""

DIFFICULT_DELIVERIES_SQL = """
SELECT order_id, distance_km, preparation_time_min, courier_experience_yrs, delivery_time_min FROM deliveries
WHERE traffic_level = 'High' AND weather IN ('Rainy', 'Foggy', 'Snowy') AND distance_km BETWEEN 10 AND 20
"""

DELIVERY_FACTOR_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS factor, {c} AS level, count(*) AS orders, avg({TARGET}) AS mean, median({TARGET}) AS median, stddev_samp({TARGET}) AS std,
       (SELECT sum(n * (m - g) ** 2) / nullif(any_value(t), 0)
        FROM (SELECT count(*) AS n, avg({TARGET}) AS m FROM deliveries WHERE {c} IS NOT NULL GROUP BY {c}),
             (SELECT avg({TARGET}) AS g, var_pop({TARGET}) * count(*) AS t FROM deliveries WHERE {c} IS NOT NULL)) AS explained
FROM deliveries WHERE {c} IS NOT NULL GROUP BY {c}""" for c in CATEGORIES)
