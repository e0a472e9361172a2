"""Running counts over lines arriving as a stream.

Word counts are a stateful streaming aggregate in update mode. Each
micro-batch appends its changed counts, tagged with the batch id, to the
output table; a word's current count is the one from its latest batch. A
batch replayed after a failure appends the same rows again, so the result is
unchanged: restarts neither lose nor double-count input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.text import word_count_words, ws_tokens
from sparklab.operators import lines
from sparklab.sources import new_output_dir
from sparklab.sources.storage import write_next_version

LOG_SCHEMA = "host string, path string, line_no long, value string, received_at timestamp_ntz"
#: What identifies a log line.
LINE = ["host", "path", "line_no"]
PASSAGE_SCHEMA = "doc_id long, source string, text string"


def table_source(data_dir: str, name: str) -> str:
    """Stream source path for the table file ``<name>.parquet`` of a data folder.

    A file source watches a folder or a glob pattern; a one-file table is
    named as a one-element glob so that new files can join it later.
    """
    return os.path.join(data_dir, "{" + name + ".parquet}")


def append_updates(path: str):
    """A ``foreachBatch`` writer that appends each batch's changed counts, tagged with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def run_counts(counts: DataFrame, out_dir: str, key: str) -> DataFrame:
    """Drive ``counts`` (a streaming aggregate) over all available input and return
    the current count per key from the update log."""
    updates = os.path.join(out_dir, "updates")
    q = (counts.writeStream.outputMode("update").foreachBatch(append_updates(updates))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_counts(counts.sparkSession, updates, key)


def current_counts(spark: SparkSession, updates: str, key: str) -> DataFrame:
    log = spark.read.parquet(updates)
    latest = log.groupBy(key).agg(F.max_by("count", "batch_id").alias("count"))
    return latest


def append_first_deliveries(path: str):
    """A ``foreachBatch`` writer that appends each batch's earliest delivery of every line, with its level."""
    def write(batch: DataFrame, batch_id: int) -> None:
        toks = ws_tokens(F.col("value"))
        first = lines.first_arrivals(batch.select(*LINE, "value", "received_at"), LINE, "received_at")
        first.withColumn("level", F.when(lines.log_reason(F.col("value"), toks) == "ok", F.upper(F.get(toks, 2)))) \
            .write.mode("append").parquet(path)
    return write


def count_log_levels(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid lines per level over all log files that have arrived at ``source`` so far.

    A line may be delivered several times, in any order and with different texts; its
    earliest delivery (then the smallest text) decides. Deliveries are stored as they come, and
    the smallest one of a line doesn't depend on their order or on a batch being stored
    again after a stop. So the stream itself needs no state, however late lines are.
    """
    stored = os.path.join(out_dir, "deliveries")
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source).writeStream.foreachBatch(append_first_deliveries(stored))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    first = lines.first_arrivals(spark.read.schema(f"{LOG_SCHEMA}, level string").parquet(stored), LINE, "received_at")
    counts = first.where("level IS NOT NULL").groupBy("level").agg(F.count(F.lit(1)).alias("count"))
    return write_next_version(spark, os.path.join(out_dir, "level_counts"), lambda _: counts)


def append_first_events(path: str):
    """A ``foreachBatch`` writer that appends each batch's earliest delivery of every line, with the time and level of valid ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        first = lines.first_arrivals(batch.select(*LINE, "value", "received_at"), LINE, "received_at")
        fields = lines.log_fields(ws_tokens(F.col("value")))
        valid = fields["ts"].isNotNull() & fields["level"].isin(lines.LOG_LEVELS)
        first.select("*", F.when(valid, fields["ts"]).alias("time"), F.when(valid, fields["level"]).alias("level")).write.mode("append").parquet(path)
    return write


def track_error_rate(spark: SparkSession, source: str, out_dir: str, minutes: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(window_start, lines, errors, error_percent)`` per window of the lines' own time, over all log files that have arrived so far.

    No watermark closes a window: a line that comes days late still counts, and an earlier delivery that
    turns up later replaces the one counted before. Each run writes a new version of the table ``windows``.
    """
    stored = os.path.join(out_dir, "events")
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (reader.parquet(source).writeStream.foreachBatch(append_first_events(stored)).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    first = lines.first_arrivals(spark.read.parquet(stored), LINE, "received_at").where("time IS NOT NULL")
    rates = (first.groupBy(F.window("time", f"{minutes} minutes")["start"].alias("window_start"))
             .agg(F.count("*").alias("lines"), F.count_if(F.col("level") == "ERROR").alias("errors"))
             .withColumn("error_percent", F.lit(100.0) * F.col("errors") / F.col("lines")))
    return write_next_version(spark, os.path.join(out_dir, "windows"), lambda _: rates)


def word_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts over passages as a streaming aggregate; each input row counts once."""
    reader = spark.readStream.schema(PASSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    words = raw.select(F.explode(word_count_words(F.col("text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def log_level_counts_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Level counts maintained over the log lines read as a stream."""
    out_dir = out_dir or new_output_dir(spark, "log_level_stream")
    return count_log_levels(spark, table_source(data_dir, "log_lines"), out_dir).select("level", "count")


def word_count_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts maintained over the passages read as a stream."""
    out_dir = out_dir or new_output_dir(spark, "word_count_stream")
    counts = word_stream(spark, table_source(data_dir, "passages"))
    return run_counts(counts, out_dir, "word").select("word", "count")

def log_error_rate_streaming(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of ERROR lines per five-minute window, maintained over the log lines read as a stream."""
    return track_error_rate(spark, table_source(data_dir, "log_lines"), out_dir or new_output_dir(spark, "log_error_rate"))


# --- SQL statements of the final counts, over ``log_lines`` and ``passages`` views (used as test oracles) ---

LOG_LEVEL_STREAM_SQL = r"""
WITH f AS (SELECT arg_min(value, (received_at, value)) AS value FROM log_lines GROUP BY host, path, line_no),
t AS (SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\r\f\v]+') END AS tok
      FROM (SELECT regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s FROM f))
SELECT upper(tok[3]) AS level, count(*) AS count FROM t
WHERE len(tok) >= 3 AND upper(tok[3]) IN ('INFO', 'WARN', 'ERROR', 'DEBUG') GROUP BY 1
"""

WORD_COUNT_STREAM_SQL = r"""
WITH w AS (SELECT regexp_replace(lower(unnest(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f\v]+'))), '[^a-z]', '', 'g') AS word
           FROM passages)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""

LOG_ERROR_RATE_SQL = r"""
WITH f AS (SELECT arg_min(value, (received_at, value)) AS value FROM log_lines GROUP BY host, path, line_no),
w AS (SELECT list_filter(regexp_split_to_array(value, '[ \t\n\r\f\v]+'), lambda w: w <> '') AS w FROM f),
t AS (SELECT upper(w[3]) AS level, CASE WHEN regexp_full_match(w[1] || ' ' || w[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
             THEN try_strptime(w[1] || ' ' || w[2], '%Y-%m-%d %H:%M:%S') END AS time FROM w)
SELECT time_bucket(INTERVAL 5 minutes, time) AS window_start, count(*) AS lines, count(*) FILTER (level = 'ERROR') AS errors,
       100.0 * count(*) FILTER (level = 'ERROR') / count(*) AS error_percent
FROM t WHERE time IS NOT NULL AND level IN ('INFO', 'WARN', 'ERROR', 'DEBUG') GROUP BY 1
"""
