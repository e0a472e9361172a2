"""Loading the input tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The scan is lazy: Catalyst pushes later filters and column choices into the
    Parquet reader, so callers select only what they use.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
