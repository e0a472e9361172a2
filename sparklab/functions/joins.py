"""Join helpers: broadcast only what has a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.stats import BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``limit`` rows; otherwise leave the
    choice to the planner (a shuffle join, or a broadcast picked by adaptive
    execution from runtime sizes).

    The check counts at most ``limit + 1`` rows, so it stays cheap for large inputs.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions. Passed to ``repartition``, it keeps Spark from merging partitions
    that are small when shuffled and grow afterwards, such as texts to be split into words."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
