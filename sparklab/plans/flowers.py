"""Jobs over the flower measurements: distribution charts, grouped statistics, unit conversion."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.operators import aggregate, charts, clean, features
from sparklab.sources import new_output_dir, read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers")


def petal_length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Petal length histogram per species on 20 shared bins, with stacking offsets."""
    return charts.grouped_histogram(flowers(spark, data_dir), "petal_length", "species", 20)


def petal_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of petal length per species on 200 points from min to max."""
    return charts.kde(flowers(spark, data_dir), "petal_length", ["species"], grid=200, cut=0.0)


def sepal_width_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot numbers of sepal width per species."""
    return charts.box_stats(flowers(spark, data_dir), "sepal_width", ["species"])


def flower_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned pairwise scatter counts of the four measurements (20 bins each)."""
    return charts.pair_grid(flowers(spark, data_dir), MEASURES, 20)


def flower_inches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements converted from centimetres to inches, two decimals, halves to even."""
    df = flowers(spark, data_dir)
    return features.convert_units(df, MEASURES, divide=2.54, digits=2, suffix="_in").select(
        "flower_id", *[m + "_in" for m in MEASURES])


def flower_group_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each measurement per species."""
    return aggregate.group_describe(flowers(spark, data_dir), ["species"], MEASURES)


def flower_distribution_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histograms of all measurements by species with automatic bins; writes them, the box plot numbers and the outliers."""
    out_dir = out_dir or new_output_dir(spark, "flower_distribution")
    df = flowers(spark, data_dir)
    boxes = [charts.box_stats(df, m, ["species"]).withColumn("measurement", F.lit(m)) for m in MEASURES]
    reduce(DataFrame.unionByName, boxes).write.mode("errorifexists").parquet(os.path.join(out_dir, "box_stats"))
    clean.iqr_outliers(df, MEASURES, ["flower_id", "species"]).write.mode("errorifexists").parquet(os.path.join(out_dir, "outliers"))
    path = os.path.join(out_dir, "histograms")
    charts.grouped_histograms(df, MEASURES, "species").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- SQL statements of the same results, over a ``flowers`` view (used as test oracles) ---

PETAL_LENGTH_HISTOGRAMS_SQL = """
WITH r AS (SELECT lo, hi, (hi - lo) / 20 AS w FROM (
    SELECT CASE WHEN min(petal_length) = max(petal_length) THEN min(petal_length) - 0.5 ELSE min(petal_length) END AS lo,
           CASE WHEN min(petal_length) = max(petal_length) THEN max(petal_length) + 0.5 ELSE max(petal_length) END AS hi
    FROM flowers WHERE petal_length IS NOT NULL)),
c AS (SELECT species, len(list_filter(range(1, 20), lambda j: lo + j * w <= petal_length))::INTEGER AS bin, count(*) AS n
      FROM flowers, r WHERE petal_length IS NOT NULL AND species IS NOT NULL GROUP BY 1, 2),
g AS (SELECT s.species, b.i::INTEGER AS bin, coalesce(c.n, 0) AS count
      FROM (SELECT DISTINCT species FROM flowers WHERE petal_length IS NOT NULL AND species IS NOT NULL) s
      CROSS JOIN range(20) AS b(i) LEFT JOIN c ON c.species = s.species AND c.bin = b.i)
SELECT species, bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, count,
       coalesce(sum(count) OVER (PARTITION BY bin ORDER BY species ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
FROM g, r
"""

PETAL_LENGTH_DENSITY_SQL = """
WITH v AS (SELECT species, petal_length AS x FROM flowers WHERE petal_length IS NOT NULL AND species IS NOT NULL),
g AS (SELECT species, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v GROUP BY species),
p AS (SELECT g.*, i AS point, CASE WHEN hi = lo THEN lo ELSE lo + i * (hi - lo) / 199 END AS gx
      FROM g, range(200) AS t(i) WHERE hi > lo OR i = 0)
SELECT p.species, p.point::INTEGER AS point, p.gx AS x,
       CASE WHEN p.h > 0 THEN sum(exp(-0.5 * pow((p.gx - v.x) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) END AS density
FROM p JOIN v ON v.species = p.species
GROUP BY p.species, p.point, p.gx, p.n, p.h
"""

SEPAL_WIDTH_BOX_STATS_SQL = """
WITH q AS (SELECT species, quantile_cont(sepal_width, 0.25) AS q1, quantile_cont(sepal_width, 0.5) AS median,
                  quantile_cont(sepal_width, 0.75) AS q3 FROM flowers WHERE sepal_width IS NOT NULL GROUP BY species)
SELECT q.species, q1, median, q3, q3 - q1 AS iqr,
       min(sepal_width) FILTER (WHERE sepal_width >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(sepal_width) FILTER (WHERE sepal_width <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE sepal_width < q1 - 1.5 * (q3 - q1) OR sepal_width > q3 + 1.5 * (q3 - q1)) AS fliers
FROM flowers f JOIN q ON f.species = q.species WHERE sepal_width IS NOT NULL
GROUP BY q.species, q1, median, q3
"""

FLOWER_PAIR_GRID_SQL = "WITH r AS (SELECT " + ", ".join(
    f"CASE WHEN min({m}) = max({m}) THEN min({m}) - 0.5 ELSE min({m}) END AS {m}_lo, "
    f"CASE WHEN min({m}) = max({m}) THEN max({m}) + 0.5 ELSE max({m}) END AS {m}_hi"
    for m in MEASURES) + " FROM flowers)\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var_x, '{b}' AS var_y, len(list_filter(range(1, 20), lambda j: {a}_lo + j * (({a}_hi - {a}_lo) / 20) <= {a}))::INTEGER AS xbin, "
    f"len(list_filter(range(1, 20), lambda j: {b}_lo + j * (({b}_hi - {b}_lo) / 20) <= {b}))::INTEGER AS ybin, count(*) AS count "
    f"FROM flowers, r WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2, 3, 4"
    for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:])

FLOWER_INCHES_SQL = "SELECT flower_id, " + ", ".join(
    f"round_even(100 * {m} / 2.54, 0) / 100 AS {m}_in" for m in MEASURES) + " FROM flowers"

FLOWER_GROUP_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT species, '{m}' AS variable, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std, min({m}) AS min, "
    f"quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3, max({m}) AS max "
    f"FROM flowers WHERE species IS NOT NULL GROUP BY species"
    for m in MEASURES)
