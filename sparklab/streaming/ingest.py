"""Restartable ingest of raw lines into a typed table and a quarantine table.

Each run takes the rows of the source that aren't stored yet, parses them once and appends
them in one write: valid lines as typed records, the others with the reason for which they
were rejected. What is new is decided row by row, by a digest of the whole row, not by file
name. Rows added to a file that was read before are therefore found, and a run after a stop
completes what is missing and stores nothing twice. Rows that occur several times in the
source are stored as often.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.functions.text import ws_tokens
from sparklab.operators import lines
from sparklab.sources import new_output_dir
from sparklab.sources.storage import entries, materialize
from sparklab.sources.tables import read_table

RECORDS, QUARANTINE = "records", "quarantine"
_DIGEST = "row_digest"


def _with_digest(raw: DataFrame) -> DataFrame:
    whole_row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return raw.withColumn(_DIGEST, F.unhex(F.md5(whole_row)))


def not_stored(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``raw`` beyond those in ``stored``, each as often as it is missing there.

    Only digests are shuffled to find them, and the rows themselves just for what is new.
    """
    missing = materialize(
        raw.select(_DIGEST, F.lit(1).alias("n")).unionByName(stored.select(_DIGEST, F.lit(-1).alias("n")))
        .groupBy(_DIGEST).agg(F.sum("n").alias("missing")).where("missing > 0"))
    return (raw.join(broadcast_if_small(missing), _DIGEST).dropDuplicates([_DIGEST])
            .withColumn("missing", F.explode(F.sequence(F.lit(1), F.col("missing")))).drop("missing"))


def ingest(raw: DataFrame, reason_of: Callable[[Column, Column], Column], fields_of: Callable[[Column], dict[str, Column]],
           out_dir: str) -> DataFrame:
    """Add the new rows of ``raw``, whose lines are in ``value``, to the tables in ``out_dir``; return
    the line count per reason over everything ingested so far."""
    spark = raw.sparkSession
    new = _with_digest(raw)
    if any(name.startswith("table=") for name in entries(spark, out_dir)):
        new = not_stored(new, spark.read.parquet(out_dir))
    split = new.withColumn("tokens", ws_tokens(F.col("value"))).withColumn("reason", reason_of(F.col("value"), F.col("tokens")))
    ok = F.col("reason") == "ok"
    fields = {name: F.when(ok, x) for name, x in fields_of(F.col("tokens")).items()}
    tables = split.withColumns({**fields, "value": F.when(~ok, F.col("value")),
                                "table": F.when(ok, RECORDS).otherwise(QUARANTINE)}).drop("tokens")
    tables.write.mode("append").partitionBy("table").parquet(out_dir)
    return spark.read.schema(tables.schema).parquet(out_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table: one row per valid line, without the raw text."""
    return spark.read.parquet(out_dir).where(F.col("table") == RECORDS).drop("table", "reason", "value", _DIGEST)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines as they came, with their reason; the typed columns are NULL."""
    return spark.read.parquet(out_dir).where(F.col("table") == QUARANTINE).drop("table", _DIGEST)


def log_ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    columns = raw.select("host", "path", "line_no", "value", "received_at")
    return ingest(columns, lines.log_reason, lines.log_fields, out_dir)


def weather_ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    return ingest(raw.select("station", "line_no", "value"), lines.weather_reason, lines.weather_fields, out_dir)


def log_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw log lines table into typed records and a quarantine; counts per outcome."""
    return log_ingest(read_table(spark, data_dir, "log_lines"), out_dir or new_output_dir(spark, "log_ingest"))


def weather_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw weather lines table into typed readings and a quarantine; counts per outcome."""
    return weather_ingest(read_table(spark, data_dir, "weather_lines"), out_dir or new_output_dir(spark, "weather_ingest"))
