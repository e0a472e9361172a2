"""Jobs over raw daily weather station lines: averages, parsing and per-station statistics.

Line format: ``yyyy-MM-dd temperature dew_point wind_speed``. A line's identity
is (station, line_no); exact repeats of a line exist.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.operators import lines
from sparklab.sources import new_output_dir, read_table, write_key_values


def weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines")


def weather_average_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean, count, min and max of each field over valid lines (repeats count again);
    writes ``field<TAB>mean`` text files."""
    out_dir = out_dir or new_output_dir(spark, "weather_average")
    readings = lines.parse_measurements(weather_lines(spark, data_dir).select("value"), keep=[])
    table_path = os.path.join(out_dir, "field_statistics")
    lines.measurement_averages(readings).write.mode("errorifexists").parquet(table_path)
    stats = spark.read.parquet(table_path)
    write_key_values(stats, "field", "mean", os.path.join(out_dir, "field_means"))
    return stats


def parsed_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as typed daily readings; the day is NULL when not a real date."""
    return lines.parse_measurements(weather_lines(spark, data_dir), keep=["station", "line_no"]).select(
        "station", "line_no", "day", *lines.WEATHER_FIELDS)


def weather_averages_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and field: mean, count, min, max over valid lines, each file line once."""
    raw = weather_lines(spark, data_dir).dropDuplicates(["station", "line_no"])
    readings = lines.parse_measurements(raw, keep=["station"])
    return lines.measurement_averages(readings, ["station"])


def dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with a real date, each file line once."""
    raw = weather_lines(spark, data_dir).dropDuplicates(["station", "line_no"])
    return lines.parse_measurements(raw, keep=["station", "line_no"]).where("day IS NOT NULL")


def weather_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured values more than three standard deviations from the mean of their station and month of the year."""
    readings = dated_readings(spark, data_dir).withColumn("month", F.month("day"))
    return lines.measurement_anomalies(readings, ["station", "line_no", "day"], ["station", "month"])


def weather_rolling_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling average of each station's daily means; days without readings stay empty."""
    return lines.rolling_averages(dated_readings(spark, data_dir), "station")


def weather_gap_repair_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings of all dated lines, unreadable fields filled from the station's neighbouring readings; written as a table."""
    path = os.path.join(out_dir or new_output_dir(spark, "weather_gap_repair"), "readings")
    raw = weather_lines(spark, data_dir).dropDuplicates(["station", "line_no"])
    lines.repaired_measurements(raw, "station", "line_no").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- SQL statements of the same results, over a ``weather_lines`` view (used as test oracles) ---

_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

_READINGS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\r\f\v]+') END AS tok
  FROM (SELECT *, regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM {source})),
v AS (SELECT *, CASE WHEN regexp_full_match(tok[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(tok[1], '%Y-%m-%d')::DATE END AS day,
             tok[2]::DOUBLE AS temperature, tok[3]::DOUBLE AS dew_point, tok[4]::DOUBLE AS wind_speed
      FROM t WHERE len(tok) >= 4 AND regexp_full_match(tok[2], '{num}') AND regexp_full_match(tok[3], '{num}')
                   AND regexp_full_match(tok[4], '{num}'))
"""

PARSED_WEATHER_READINGS_SQL = _READINGS_SQL.format(source="weather_lines", num=_NUM) + \
    "SELECT station, line_no, day, temperature, dew_point, wind_speed FROM v"

WEATHER_AVERAGES_SQL = _READINGS_SQL.format(source="weather_lines", num=_NUM) + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, avg({f}) AS mean, count({f}) AS count, min({f}) AS min, max({f}) AS max FROM v"
    for f in lines.WEATHER_FIELDS)

WEATHER_AVERAGES_BY_STATION_SQL = _READINGS_SQL.format(
    source="(SELECT DISTINCT ON (station, line_no) * FROM weather_lines)", num=_NUM) + "\nUNION ALL\n".join(
    f"SELECT station, '{f}' AS field, avg({f}) AS mean, count({f}) AS count, min({f}) AS min, max({f}) AS max "
    f"FROM v GROUP BY station"
    for f in lines.WEATHER_FIELDS)

WEATHER_INGEST_OUTCOMES_SQL = (r"""
WITH t AS (
  SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\r\f\v]+') END AS tok
  FROM (SELECT regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM weather_lines))
SELECT CASE WHEN len(tok) = 0 THEN 'blank' WHEN len(tok) < 4 THEN 'too_few_tokens'
            WHEN NOT (regexp_full_match(tok[2], 'NUM') AND regexp_full_match(tok[3], 'NUM')
                      AND regexp_full_match(tok[4], 'NUM')) THEN 'bad_number' ELSE 'ok' END AS reason,
       count(*) AS lines
FROM t GROUP BY 1
""").replace("NUM", _NUM)

_DATED_SQL = _READINGS_SQL.format(source="(SELECT DISTINCT ON (station, line_no) * FROM weather_lines)", num=_NUM) + """,
r AS (SELECT station, line_no, day, unnest(['temperature', 'dew_point', 'wind_speed']) AS field,
             unnest([temperature, dew_point, wind_speed]) AS value FROM v WHERE day IS NOT NULL)
"""

WEATHER_ANOMALIES_SQL = _DATED_SQL + """,
z AS (SELECT *, (value - avg(value) OVER g) / nullif(stddev_samp(value) OVER g, 0) AS zscore FROM r
      WINDOW g AS (PARTITION BY station, month(day), field))
SELECT * FROM z WHERE abs(zscore) > 3
"""

WEATHER_ROLLING_AVERAGES_SQL = _DATED_SQL + """,
d AS (SELECT station, day, field, avg(value) AS value FROM r GROUP BY ALL)
SELECT a.station, a.day, a.field, a.value, count(*)::INT AS days, avg(b.value) AS average
FROM d a JOIN d b ON a.station = b.station AND a.field = b.field AND b.day BETWEEN a.day - 6 AND a.day GROUP BY ALL
"""

WEATHER_GAP_REPAIR_SQL = r"""
WITH t AS (SELECT station, line_no, list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda w: w <> '') AS tok
           FROM (SELECT DISTINCT ON (station, line_no) * FROM weather_lines)),
r AS (SELECT station, line_no, CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(tok[1], '%Y-%m-%d')::DATE END AS day,
             FIELDS FROM t WHERE len(tok) >= 4)
SELECT station, line_no, day, FILLED, (temperature IS NULL)::INT + (dew_point IS NULL)::INT + (wind_speed IS NULL)::INT AS gaps
FROM r WHERE day IS NOT NULL
WINDOW b AS (PARTITION BY station ORDER BY day, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       a AS (PARTITION BY station ORDER BY day, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
""".replace("FIELDS", ", ".join(
    f"CASE WHEN regexp_full_match(tok[{i + 2}], '{_NUM}') THEN tok[{i + 2}]::DOUBLE END AS {f}" for i, f in enumerate(lines.WEATHER_FIELDS))
).replace("FILLED", ", ".join(
    f"coalesce({f}, (last_value({f} IGNORE NULLS) OVER b + first_value({f} IGNORE NULLS) OVER a) / 2, "
    f"last_value({f} IGNORE NULLS) OVER b, first_value({f} IGNORE NULLS) OVER a) AS {f}" for f in lines.WEATHER_FIELDS))
