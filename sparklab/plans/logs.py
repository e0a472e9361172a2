"""Jobs over raw application log lines: level counts, parsing, de-duplication and ingest.

Lines are collected from many hosts; one host may hold a large share of them,
and about one line in a hundred is delivered twice. A line's identity is
(host, path, line_no).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklab.functions.text import ws_tokens
from sparklab.operators import lines
from sparklab.sources import new_output_dir, read_key_values, read_table, write_key_values
from sparklab.sources.storage import write_next_version

IDENTITY = ["host", "path", "line_no"]


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def level_counts(raw: DataFrame) -> DataFrame:
    return lines.log_level_counts(lines.parse_log_lines(raw.select("value"), keep=[]))


def log_level_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count lines per standard level (every delivery counts) with percent shares;
    writes ``level<TAB>count`` part files sorted by level."""
    out_dir = out_dir or new_output_dir(spark, "log_level_count")
    records = lines.parse_log_lines(log_lines(spark, data_dir).select("value"), keep=[])
    counts = records.groupBy("level").agg(F.count(F.lit(1)).alias("count"))
    path = os.path.join(out_dir, "level_counts")
    write_key_values(counts, "level", "count", path)
    return lines.with_percent(read_key_values(spark, path, "level", "count", "long"))


def parsed_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as typed records with time, level and message; repeats included."""
    parsed = lines.parse_log_lines(log_lines(spark, data_dir), keep=["host", "path", "line_no", "received_at"])
    return parsed.select("host", "path", "line_no", "ts", "level", "message", "received_at")


def first_deliveries(raw: DataFrame) -> DataFrame:
    return lines.first_arrivals(raw.select(*IDENTITY, "value", "received_at"), IDENTITY, "received_at")


def log_line_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each line of each host file once, with its first arrival.

    A further run with the same ``out_dir`` merges its lines with those stored there, so running
    again over the same lines adds nothing.
    """
    out_dir = out_dir or new_output_dir(spark, "log_line_dedup")
    columns = [*IDENTITY, "value", "received_at"]
    raw = log_lines(spark, data_dir).select(*columns)
    merged = lambda stored: first_deliveries(raw if stored is None else stored.unionByName(raw))
    return write_next_version(spark, os.path.join(out_dir, "log_lines_once"), merged).select(*columns)


def _distinct_valid(raw: DataFrame) -> DataFrame:
    """Valid lines, each identity once: the text of its first delivery decides."""
    return lines.parse_log_lines(first_deliveries(raw), keep=IDENTITY)


def log_levels_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid lines per (host, level).

    De-duplication shuffles on the full line identity, which spreads the
    busiest host over all tasks; the per-host count then combines map-side,
    so the hot host reaches the final aggregate as a few partial counts.
    """
    d = _distinct_valid(log_lines(spark, data_dir))
    return d.groupBy("host", "level").agg(F.count(F.lit(1)).alias("count"))


def log_levels_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid lines per (day written in the line, level); lines with an impossible date are left out."""
    d = _distinct_valid(log_lines(spark, data_dir)).where(F.col("ts").isNotNull())
    return d.groupBy(F.to_date("ts").alias("day"), "level").agg(F.count(F.lit(1)).alias("count"))


def top_error_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent kinds of ERROR message; words with digits count as equal."""
    first = lines.first_arrivals(log_lines(spark, data_dir), ["host", "path", "line_no"], "received_at")
    words = first.select(ws_tokens(F.col("value")).alias("words")).where(F.upper(F.get("words", F.lit(2))) == "ERROR")
    masked = F.transform(F.slice("words", 4, F.size("words")), lambda w: F.when(w.rlike("[0-9]"), "#").otherwise(w))
    counts = words.groupBy(F.array_join(masked, " ").alias("pattern")).agg(F.count("*").alias("count"))
    top = counts.orderBy(F.desc("count"), "pattern").limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "pattern"))  # Over ten rows.
    return top.select(rank.alias("rank"), "pattern", "count")


def log_error_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's outages: its ERROR lines grouped wherever less than half an hour of quiet lies between them."""
    first = lines.first_arrivals(log_lines(spark, data_dir), IDENTITY, "received_at")
    errors = lines.parse_log_lines(first, keep=["host"], levels=["ERROR"]).where("ts IS NOT NULL")
    return lines.incidents(errors, "host")


# --- SQL statements of the same results, over a ``log_lines`` view (used as test oracles) ---

_TOKENS_SQL = r"""
WITH t AS (
  SELECT *, CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\r\f\v]+') END AS tok
  FROM (SELECT *, regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM log_lines)),
v AS (SELECT *, upper(tok[3]) AS level FROM t WHERE len(tok) >= 3 AND upper(tok[3]) IN ('INFO', 'WARN', 'ERROR', 'DEBUG'))
"""

LOG_LEVEL_COUNTS_SQL = _TOKENS_SQL + """
SELECT level, count(*) AS count, round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS percent FROM v GROUP BY level
"""

PARSED_LOG_RECORDS_SQL = _TOKENS_SQL + """
SELECT host, path, line_no,
       CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(tok[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(tok[1] || ' ' || tok[2], '%Y-%m-%d %H:%M:%S') END AS ts,
       level, array_to_string(tok[4:], ' ') AS message, received_at
FROM v
"""

LOG_LINE_DEDUP_SQL = """
SELECT host, path, line_no, arg_min(value, (received_at, value)) AS value, min(received_at) AS received_at
FROM log_lines GROUP BY host, path, line_no
"""

_FIRST_TOKENS_SQL = _TOKENS_SQL.replace(
    "FROM log_lines))", "FROM (SELECT host, path, line_no, arg_min(value, (received_at, value)) AS value "
    "FROM log_lines GROUP BY ALL)))")

LOG_LEVELS_BY_HOST_SQL = _FIRST_TOKENS_SQL + """
SELECT host, level, count(*) AS count FROM v GROUP BY host, level
"""

LOG_LEVELS_BY_DAY_SQL = _FIRST_TOKENS_SQL + """,
d AS (SELECT host, path, line_no, level,
             CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(tok[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(tok[1] || ' ' || tok[2], '%Y-%m-%d %H:%M:%S') END AS ts FROM v)
SELECT ts::DATE AS day, level, count(*) AS count FROM d WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LOG_INGEST_OUTCOMES_SQL = r"""
WITH t AS (
  SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\r\f\v]+') END AS tok
  FROM (SELECT regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM log_lines))
SELECT CASE WHEN len(tok) = 0 THEN 'blank' WHEN len(tok) < 3 THEN 'too_few_tokens'
            WHEN upper(tok[3]) NOT IN ('INFO', 'WARN', 'ERROR', 'DEBUG') THEN 'unknown_level' ELSE 'ok' END AS reason,
       count(*) AS lines
FROM t GROUP BY 1
"""

TOP_ERROR_MESSAGES_SQL = r"""
WITH f AS (SELECT arg_min(value, (received_at, value)) AS value FROM log_lines GROUP BY host, path, line_no),
t AS (SELECT list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda w: w <> '') AS w FROM f),
c AS (SELECT array_to_string([CASE WHEN regexp_matches(x, '[0-9]') THEN '#' ELSE x END FOR x IN w[4:]], ' ') AS pattern, count(*) AS count
      FROM t WHERE len(w) >= 3 AND upper(w[3]) = 'ERROR' GROUP BY 1)
SELECT row_number() OVER (ORDER BY count DESC, pattern)::INT AS rank, pattern, count FROM c ORDER BY count DESC, pattern LIMIT 10
"""

LOG_ERROR_INCIDENTS_SQL = _FIRST_TOKENS_SQL + """,
e AS (SELECT host, CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(tok[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN try_strptime(tok[1] || ' ' || tok[2], '%Y-%m-%d %H:%M:%S') END AS ts FROM v WHERE level = 'ERROR'),
n AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTES, FALSE)::INT AS fresh FROM e WHERE ts IS NOT NULL),
i AS (SELECT *, sum(fresh) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS incident FROM n)
SELECT host, min(ts) AS start_time, max(ts) AS end_time, count(*) AS errors FROM i GROUP BY host, incident
"""
