"""Global ordering and ranking without an unpartitioned window.

A window with no ``partitionBy`` moves every row into one task. ``global_rank``
instead range-partitions the rows on the sort keys (Spark samples the key
distribution), sorts each partition, numbers rows locally, and adds the row
counts of all earlier partitions. Only one row per partition reaches the
driver. The sorted, numbered rows are checkpointed to the shared folder, so
both passes see the same partitioning even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklab.sources.storage import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... following ``order``, which must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = sorted((r["_pid"], r["count"]) for r in numbered.groupBy("_pid").count().collect())
    offsets, total = {}, 0
    for pid, c in counts:
        offsets[pid] = total
        total += c
    if offsets:
        offset = F.element_at(F.create_map(*[x for pid, off in offsets.items()
                                             for x in (F.lit(pid), F.lit(off))]), F.col("_pid"))
    else:
        offset = F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (numbered.withColumn(rank_col, (offset + local + 1).cast("int"))
            .drop("_pid", "_mid"))


def running_totals(df: DataFrame, order: Sequence[Column], columns: Sequence[str], prefix: str = "before_") -> DataFrame:
    """Add ``<prefix><column>``, the sum of each of ``columns`` over all rows that come earlier in ``order``.

    Each range partition adds up its own rows; what comes before a partition is the total of the earlier
    ones, one row for each of which reaches the driver. ``order`` must be a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
             .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    sums = parts.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("_pid").collect()
    offsets, total = [], [0] * len(columns)
    for r in sums:
        offsets.append((r["_pid"], *total))
        total = [t + (r[c] or 0) for t, c in zip(total, columns)]
    types = {f.name: f.dataType.simpleString() for f in parts.groupBy().agg(*[F.sum(c).alias(c) for c in columns]).schema}
    earlier = spark.createDataFrame(offsets, ", ".join(["_pid int", *[f"`_before_{c}` {types[c]}" for c in columns]]))
    window = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.join(F.broadcast(earlier), "_pid").withColumns({
        prefix + c: F.coalesce(F.sum(c).over(window), F.lit(0)) + F.col(f"_before_{c}") for c in columns
    }).drop("_pid", *[f"_before_{c}" for c in columns])
