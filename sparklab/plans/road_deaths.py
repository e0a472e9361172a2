"""Jobs over the yearly road accident reports.

Reports arrive late and get revised: the valid figure for a (region, year)
is the report with the latest ``reported_at``; exact repeats count once.
Every job starts from that latest-report view, built by a grouped ``max_by``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklab.operators import aggregate, relational
from sparklab.sources import new_output_dir, read_table
from sparklab.sources.storage import write_next_version

KEYS = ["region_id", "year"]
YEARS = list(range(2015, 2024))
COLUMNS = ["region_id", "year", "region", "accidents", "deaths", "reported_at"]


def road_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_deaths")


def latest_reports(df: DataFrame) -> DataFrame:
    """One current row per (region_id, year): the latest report wins."""
    return relational.latest_by_key(df.select(*COLUMNS), KEYS, "reported_at").select(*COLUMNS)


def upsert_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of reports into the current table: a newer ``reported_at``
    replaces an older row, and merging the same batch again changes nothing."""
    rows = batch.select(*COLUMNS)
    if current is not None:
        rows = current.select(*COLUMNS).unionByName(rows)
    return latest_reports(rows)


def road_deaths_latest_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the reports table into the panel kept in ``out_dir`` and write its new version.

    Merging is idempotent and order-free: a rerun of the same reports, or the
    reports split into batches and merged one by one, yields the same panel.
    """
    out_dir = out_dir or new_output_dir(spark, "road_deaths_merge")
    reports = road_deaths(spark, data_dir)
    return write_next_version(spark, os.path.join(out_dir, "panel"), lambda panel: upsert_latest(panel, reports))


def region_totals(latest: DataFrame) -> DataFrame:
    return latest.groupBy("region_id").agg(
        F.min("region").alias("region"), F.sum("accidents").alias("total_accidents"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("total_deaths"))


def region_report(latest: DataFrame) -> DataFrame:
    """Per region: totals, deaths per 100 accidents, share of all deaths and rank."""
    totals = region_totals(latest)
    grand = totals.agg(F.sum("total_deaths")).first()[0]
    report = totals.select(
        "region_id", "region", "total_accidents", "total_deaths",
        F.try_divide(F.col("total_deaths") * F.lit(100.0), F.col("total_accidents").cast("double")).alias("deaths_per_100"),
        F.try_divide(F.col("total_deaths") * F.lit(100.0), F.lit(float(grand or 0))).alias("share"))
    order = [F.col("total_deaths").desc(), F.col("region").asc(), F.col("region_id").asc()]
    return relational.rank_all(report, order, "rank")


def deaths_by_year(latest: DataFrame, years=YEARS) -> DataFrame:
    """Region-by-year deaths, one column per year named d<year>."""
    wide = aggregate.pivot_wide(latest, ["region_id"], "year", "deaths", years, [f"d{y}" for y in years])
    names = latest.groupBy("region_id").agg(F.min("region").alias("region"))
    return names.join(wide, "region_id").select("region_id", "region", *[f"d{y}" for y in years])


def road_deaths_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest reports, then write the per-region summary, the region-by-year
    deaths pivot and the totals per year."""
    out_dir = out_dir or new_output_dir(spark, "road_deaths_report")
    latest_path = os.path.join(out_dir, "latest_reports")
    latest_reports(road_deaths(spark, data_dir)).write.mode("errorifexists").parquet(latest_path)
    latest = spark.read.parquet(latest_path)
    summary_path = os.path.join(out_dir, "region_summary")
    region_report(latest).write.mode("errorifexists").parquet(summary_path)
    deaths_by_year(latest).write.mode("errorifexists").parquet(os.path.join(out_dir, "deaths_by_year"))
    latest.groupBy("year").agg(F.sum("accidents").alias("accidents"), F.sum("deaths").alias("deaths")) \
        .write.mode("errorifexists").parquet(os.path.join(out_dir, "totals_by_year"))
    return spark.read.parquet(summary_path).select(
        "region_id", "region", "total_accidents", "total_deaths", "deaths_per_100", "share", "rank")


def deaths_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide region-by-year deaths table from the latest reports."""
    return deaths_by_year(latest_reports(road_deaths(spark, data_dir)))


def top_regions_by_deaths(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k regions with the most deaths over all years."""
    totals = region_totals(latest_reports(road_deaths(spark, data_dir)))
    top = relational.top_k(totals, [F.col("total_deaths").desc(), F.col("region").asc(), F.col("region_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "region_id", "region", "total_deaths")


def worst_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region with the largest total deaths and that total."""
    totals = region_totals(latest_reports(road_deaths(spark, data_dir)))
    return totals.orderBy(F.col("total_deaths").desc(), F.col("region").asc(), F.col("region_id").asc()) \
        .limit(1).select("region_id", "region", "total_deaths")


def region_year_series(spark: SparkSession, data_dir: str, first_year: int = 2017, last_year: int = 2021) -> DataFrame:
    """Accident and death series per region over an inclusive year range, numbered by year."""
    latest = latest_reports(road_deaths(spark, data_dir))
    s = relational.entity_series(latest, "region_id", "year", between=(first_year, last_year))
    return s.select("region_id", "year", "region", "accidents", "deaths", F.col("seq").cast("int"))


def road_deaths_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of deaths against the calendar year before, per region, from the latest reports."""
    latest = latest_reports(road_deaths(spark, data_dir))
    year_before = Window.partitionBy("region_id").orderBy("year").rangeBetween(-1, -1)
    previous = latest.withColumn("previous_deaths", F.max("deaths").over(year_before))
    change = F.lit(100.0) * (F.col("deaths") - F.col("previous_deaths"))
    return previous.select("region_id", "year", "region", "deaths", "previous_deaths",
                           F.try_divide(change, F.col("previous_deaths").cast("double")).alias("growth_percent"))


# --- SQL statements of the same results, over a ``road_deaths`` view (used as test oracles) ---

LATEST_REPORTS_SQL = """
WITH l AS (SELECT DISTINCT region_id, year, region, accidents, deaths, reported_at FROM road_deaths
           QUALIFY reported_at = max(reported_at) OVER (PARTITION BY region_id, year))
"""

ROAD_DEATHS_LATEST_SQL = LATEST_REPORTS_SQL + "SELECT * FROM l"

_TOTALS_SQL = LATEST_REPORTS_SQL + """,
t AS (SELECT region_id, min(region) AS region, sum(accidents) AS total_accidents, coalesce(sum(deaths), 0) AS total_deaths
      FROM l GROUP BY region_id)
"""

ROAD_DEATHS_REPORT_SQL = _TOTALS_SQL + """
SELECT region_id, region, total_accidents, total_deaths,
       CASE WHEN total_accidents = 0 THEN NULL ELSE 100.0 * total_deaths / total_accidents END AS deaths_per_100,
       CASE WHEN sum(total_deaths) OVER () = 0 THEN NULL ELSE 100.0 * total_deaths / sum(total_deaths) OVER () END AS share,
       row_number() OVER (ORDER BY total_deaths DESC, region, region_id)::INTEGER AS rank
FROM t
"""

DEATHS_PIVOT_SQL = LATEST_REPORTS_SQL + "SELECT region_id, min(region) AS region, " + ", ".join(
    f"max(deaths) FILTER (WHERE year = {y}) AS d{y}" for y in YEARS) + " FROM l GROUP BY region_id"

TOP_REGIONS_SQL = _TOTALS_SQL + """
SELECT row_number() OVER (ORDER BY total_deaths DESC, region, region_id)::INTEGER AS rank, region_id, region, total_deaths
FROM t ORDER BY rank LIMIT 5
"""

WORST_REGION_SQL = _TOTALS_SQL + "SELECT region_id, region, total_deaths FROM t ORDER BY total_deaths DESC, region, region_id LIMIT 1"

REGION_YEAR_SERIES_SQL = LATEST_REPORTS_SQL + """
SELECT region_id, year, region, accidents, deaths, row_number() OVER (PARTITION BY region_id ORDER BY year)::INTEGER AS seq
FROM l WHERE year BETWEEN 2017 AND 2021
"""

ROAD_DEATHS_GROWTH_SQL = f"""
WITH l AS ({ROAD_DEATHS_LATEST_SQL})
SELECT a.region_id, a.year, a.region, a.deaths, b.deaths AS previous_deaths,
       100.0 * (a.deaths - b.deaths) / nullif(b.deaths, 0) AS growth_percent
FROM l a LEFT JOIN l b ON a.region_id = b.region_id AND a.year = b.year + 1
"""
