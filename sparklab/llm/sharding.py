"""Shards of bounded size by extendible hashing.

A directory indexed by the leading bits of a row's hash names its shard. It starts as one
bucket; only buckets over the byte limit split on another bit, so the shards lie at
different depths and none is larger than the limit.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.llm.rows import packed, unpacked
from sparklab.sources.storage import materialize
from sparklab.sources.tables import read_table

SHARD_BYTES = 32 << 20
#: Bits looked at together, once the expected depth is reached.
STEP = 6


def _prefix(hash_: str, depth: str) -> Column:
    return F.expr(f"if({depth} = 0, 0L, shiftrightunsigned({hash_}, 64 - {depth}))")


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """Buckets ``(depth, prefix, bytes, repeated, fill)`` for rows of ``hash`` and ``bytes``.

    A bucket whose rows all have the same hash can't split. A single row over the limit is a shard of
    its own. Where equal rows exceed it together, ``repeated`` is their hash, and ``fill`` of them fit in a shard.
    """
    rows = materialize(rows.select("hash", F.col("bytes").cast("long").alias("bytes")))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    low, high, found = 0, ceil(log2(max(1, total / limit))) + 2, []
    while True:
        high = min(64, high)
        fine = rows.groupBy(_prefix("hash", str(high)).alias("at")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n"), F.min("hash").alias("a"), F.max("hash").alias("b"),
            F.max("bytes").alias("largest"))
        sums = materialize(
            fine.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
            .groupBy("depth", F.expr(f"shiftrightunsigned(at, {high} - depth)").alias("prefix"))
            .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"), F.min("a").alias("a"), F.max("b").alias("b"),
                 F.max("largest").alias("largest"))
            .withColumn("fits", (F.col("bytes") <= limit) | (F.col("a") == F.col("b"))))
        whole = sums.where("fits")
        parents = whole.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        found.append(whole.withColumn("parent", F.expr("shiftright(prefix, 1)"))
                     .join(parents, ["depth", "parent"], "left_anti"))
        split = sums.where((F.col("depth") == high) & ~F.col("fits")).select("prefix")
        if split.isEmpty():
            break
        rows = materialize(rows.withColumn("prefix", _prefix("hash", str(high))).join(split, "prefix", "left_semi")
                           .drop("prefix"))
        low, high = high + 1, high + STEP
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.unionByName(more)
    over = (F.col("bytes") > limit) & (F.col("n") > 1)
    fill = F.greatest(F.lit(1), F.floor(F.try_divide(F.lit(limit), F.col("largest"))))
    return materialize(buckets.select("depth", "prefix", "bytes", F.when(over, F.col("a")).alias("repeated"), fill.cast("long").alias("fill")))


def _dealt(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` whose hash is in ``repeated``, with ``part``: their number among equal rows, over ``fill``.

    Equal rows are numbered within each partition, then by what the partitions before it hold of them, so
    no task gets more rows than one partition has. They are written first, which fixes the partitions.
    """
    many = materialize(rows.join(broadcast_if_small(repeated), "hash").withColumn("at", F.spark_partition_id())
                       .withColumn("order", F.monotonically_increasing_id()))
    before = Window.partitionBy("hash").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counts = many.groupBy("hash", "at").count().select("hash", "at", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("hash", "at").orderBy("order")) - 1
    return (many.withColumn("own", own).join(broadcast_if_small(counts), ["hash", "at"])
            .withColumn("part", F.floor((F.col("own") + F.col("before")) / F.col("fill")))
            .drop("at", "order", "own", "before", "fill"))


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``bytes`` (of the UTF-8 text; 0 for NULL) and ``shard``, replacing columns of these names.

    The shard's name is its hash prefix in binary digits, so names sort in hash order; rows that repeat id
    and text beyond the limit are dealt over numbered shards under that prefix. Every row gets a shard;
    texts in one shard are at most ``limit`` bytes together, unless it holds a single longer text.
    An empty table stays empty.

    Most buckets lie at one depth. Only the others are looked up, so the rows aren't shuffled for it.
    """
    rows = packed(docs, bytes=F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), hash=F.xxhash64(F.lit(3), key, text))
    buckets = directory(rows, limit)
    usual, *others = [r["depth"] for r in buckets.groupBy("depth").count().orderBy(F.desc("count"), "depth").collect()] or [0]
    depth = F.lit(usual)
    placed = rows
    for d in others:
        there = buckets.where(F.col("depth") == d).select(F.col("prefix").alias(f"at_{d}"))
        placed = placed.join(broadcast_if_small(there), _prefix("hash", str(d)) == F.col(f"at_{d}"), "left")
        depth = F.when(F.col(f"at_{d}").isNotNull(), d).otherwise(depth)
    placed = placed.select("row", "bytes", "hash", depth.alias("depth"))
    repeated = buckets.where("repeated IS NOT NULL").select(F.col("repeated").alias("hash"), "fill")
    if repeated.isEmpty():
        placed = placed.withColumn("part", F.lit(None).cast("long"))
    else:
        rest = placed.join(broadcast_if_small(repeated.select("hash")), "hash", "left_anti")
        placed = _dealt(placed, repeated).unionByName(rest.withColumn("part", F.lit(None).cast("long")))
    bits = F.when(F.col("depth") == 0, "all").otherwise(F.lpad(F.bin(_prefix("hash", "depth")), F.col("depth"), F.lit("0")))
    return unpacked(placed.withColumn("shard", F.concat_ws("-", bits, "part")), docs.columns, "bytes", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, at most 32 MB of text each."""
    return assign_shards(read_table(spark, data_dir, "documents")).select("doc_id", "bytes", "shard")
