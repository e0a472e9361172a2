"""Cutting long jobs into stages that leave only their result behind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparklab.sources.storage import new_output_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(spark: SparkSession, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``rows()``, written to the shared folder and read back.

    Spark deletes the shuffle files of this stage once the table is written, so a job of
    several stages never needs disk for all of them at once. The setting that asks for it is
    put back afterwards.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        path = new_output_dir(spark, name)
        rows().write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(path)
