"""Handing tables to other tools as CSV files, and taking them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.sources import new_output_dir, read_csv, read_table, write_csv


def text_csv_exchange_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write passengers and passages as CSV files with a header and load their free text back from there.

    Quotes, commas and line breaks in texts survive; an empty text comes back as a missing one.
    """
    out_dir = out_dir or new_output_dir(spark, "csv_exchange")

    def exchanged(name: str, key: str, text: str) -> DataFrame:
        table = read_table(spark, data_dir, name)
        back = read_csv(spark, write_csv(table, os.path.join(out_dir, name)), table.schema)
        return back.select(F.lit(name).alias("dataset"), F.col(key).alias("id"), F.col(text).alias("content"))

    return exchanged("passengers", "passenger_id", "name").unionByName(exchanged("passages", "doc_id", "text"))


# The same result over ``passengers`` and ``passages`` views, without files in between.
TEXT_CSV_EXCHANGE_SQL = """
SELECT 'passengers' AS dataset, passenger_id AS id, nullif(name, '') AS content FROM passengers
UNION ALL SELECT 'passages', doc_id, nullif(text, '') FROM passages
"""
