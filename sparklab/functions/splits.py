"""Reproducible, partitioning-independent train/test assignment.

A row's draw is ``u(key)``: the first 8 hex digits of ``md5('<seed>:<key>')``
read as an unsigned 32-bit integer. The same seed and key always give the
same draw on any cluster, in any partitioning, and in SQL engines that have
``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklab.functions.columns import col
from sparklab.functions.stats import small_frame_broadcast

BUCKET_SHIFT = 12  # 2^20 hash buckets per class for the stratified cut


def hash_draw(key: Column, seed: int) -> Column:
    """``u(key)`` as a long in [0, 2^32)."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42,
                 part: str = "part") -> DataFrame:
    """Label each row 'test' when ``u(key) < test_size * 2^32``, else 'train'."""
    cut = test_size * float(2 ** 32)
    return df.withColumn(part, F.when(hash_draw(col(key), seed) < F.lit(cut), "test").otherwise("train"))


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42,
                     part: str = "part") -> DataFrame:
    """Per class of n rows, the ``floor(test_size*n + 0.5)`` rows with the smallest
    ``(u(key), key)`` are 'test', the others 'train'.

    The exact cut is found without ranking whole classes: rows are counted per
    (class, top 20 bits of the draw), a running sum over those bounded bucket
    counts locates the bucket holding each class's boundary, and only rows of
    that one bucket are ranked.
    """
    u = hash_draw(col(key), seed)
    keyed = df.withColumn("_u", u).withColumn("_bucket", F.shiftright(F.col("_u"), BUCKET_SHIFT))
    lab = col(label)
    counts = keyed.groupBy(lab.alias("_cls"), "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy("_cls")
    w_run = w_all.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_n", F.sum("_c").over(w_all))
              .withColumn("_before", F.coalesce(F.sum("_c").over(w_run), F.lit(0)))
              .withColumn("_t", F.floor(F.col("_n") * F.lit(test_size) + F.lit(0.5))))
    cuts = (counts.where((F.col("_before") < F.col("_t")) & (F.col("_t") <= F.col("_before") + F.col("_c")))
            .select("_cls", F.col("_bucket").alias("_cut"), (F.col("_t") - F.col("_before")).alias("_need"))
            .collect())
    spark = df.sparkSession
    cut_df = spark.createDataFrame(
        [(r["_cls"], r["_cut"], r["_need"]) for r in cuts],
        f"_cls {df.schema[label].dataType.simpleString()}, _cut long, _need long",
    )
    cut_df = small_frame_broadcast(cut_df, len(cuts))
    joined = keyed.join(cut_df, keyed[f"`{label}`"].eqNullSafe(cut_df["_cls"]), "left")
    decided = joined.where(F.col("_cut").isNull() | (F.col("_bucket") != F.col("_cut")))
    decided = decided.withColumn(
        part, F.when(F.col("_cut").isNotNull() & (F.col("_bucket") < F.col("_cut")), "test").otherwise("train"))
    edge = joined.where(F.col("_bucket") == F.col("_cut"))
    w_edge = Window.partitionBy("_cls").orderBy("_u", col(key))
    edge = edge.withColumn(part, F.when(F.row_number().over(w_edge) <= F.col("_need"), "test").otherwise("train"))
    out_cols = [c for c in df.columns] + [part]
    return decided.select(*[col(c) for c in out_cols]).unionByName(edge.select(*[col(c) for c in out_cols]))
