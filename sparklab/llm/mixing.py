"""Mixing document sources to target weights by iterative proportional fitting.

The corpus is summed up in cells, one for each combination of source, language and topic.
Raking multiplies the tokens of every cell by one factor for each of its three values, and
corrects these factors in turn until the weighted tokens have the wanted share for every
source, every language and every topic at once. The factors, scaled so that the largest
is 1, are the probabilities by which documents are then sampled.

The wanted shares are those of one table, the cells with small groups weighted up, so they
never contradict each other, whichever sources and languages occur together. Raking starts
from the tokens as they are and so changes their distribution within these shares the least.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.llm.rows import packed, unpacked
from sparklab.sources.storage import materialize, new_output_dir
from sparklab.sources.tables import read_table

#: Topic of a text: the first one whose mark it contains.
TOPIC_MARKS = {"licensed": "icense", "tabular": " | ", "contact": "@"}
OTHER_TOPIC = "prose"

#: Shares are raised to about this power, which gives small groups more weight; no tokens count
#: more than MAX_BOOST times as much as before normalization.
EVENNESS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
MAX_BOOST = 4.0


def topic(text: Column) -> Column:
    found = F.lit(OTHER_TOPIC)
    for name, mark in reversed(TOPIC_MARKS.items()):
        found = F.when(F.contains(text, F.lit(mark)), F.lit(name)).otherwise(found)
    return found


def tokens(text: Column) -> Column:
    """Words separated by white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def evened(cells: DataFrame, evenness: dict[str, float] = EVENNESS, max_boost: float = MAX_BOOST) -> DataFrame:
    """``cells`` with a ``factor`` that gives small sources, languages and topics more weight.

    For each column, tokens of a group with a share s count s ** (power - 1) times; together at most ``max_boost`` times.
    """
    total = cells.agg(F.sum("tokens").alias("total"))
    out = cells.withColumn("factor", F.lit(1.0))
    for column, power in evenness.items():
        boosts = (cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("weight")).where("weight > 0")
                  .join(F.broadcast(total)).select("value", F.pow(F.col("weight") / F.col("total"), power - 1).alias("boost")))
        out = (out.join(boosts, F.col(column).eqNullSafe(F.col("value")), "left")
               .withColumn("factor", F.col("factor") * F.coalesce("boost", F.lit(1.0))).drop("value", "boost"))
    return out.withColumn("factor", F.least("factor", F.lit(max_boost)))


def shares(cells: DataFrame, column: str) -> DataFrame:
    """``(value, target)``: the share of each value of ``column`` in the tokens weighted by ``factor``."""
    weight = F.sum(F.col("tokens") * F.col("factor"))
    return (cells.groupBy(F.col(column).alias("value")).agg(weight.alias("weight")).where("weight > 0")
            .join(F.broadcast(cells.agg(weight.alias("total")))).select("value", (F.col("weight") / F.col("total")).alias("target")))


def _written(cells: DataFrame) -> DataFrame:
    """``cells`` as a table of their own. A checkpoint would keep Spark's estimate of their size, which squares in every round."""
    path = new_output_dir(cells.sparkSession, "raked_cells")
    cells.write.parquet(path)
    return cells.sparkSession.read.parquet(path)


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.001, max_rounds: int = 100) -> DataFrame:
    """``cells`` (one row per combination, with ``tokens``) with the raked ``factor`` of each.

    Fitting starts from the ``factor`` that ``cells`` have, or else from 1.
    ``targets`` maps a column to its ``(value, target)`` shares; NULL is a value like any
    other, and values without tokens or without a target keep their factor. Fitting ends when
    every share is within ``tolerance`` of its target, relative to the target; targets that
    contradict each other, so that this isn't reached in ``max_rounds``, raise an error.
    """
    targets = {c: _written(t) for c, t in targets.items()}
    cells = _written(cells if "factor" in cells.columns else cells.withColumn("factor", F.lit(1.0)))
    for _ in range(max_rounds):
        off = []
        for column, target in targets.items():
            total = cells.agg(F.sum(F.col("tokens") * F.col("factor")).alias("total"))
            change = (cells.groupBy(F.col(column).alias("value")).agg(F.sum(F.col("tokens") * F.col("factor")).alias("weight"))
                      .where("weight > 0").join(F.broadcast(total))
                      .join(target.withColumnRenamed("value", "known"), F.col("value").eqNullSafe(F.col("known")))
                      .select("value", (F.col("target") * F.col("total") / F.col("weight")).alias("change")))
            cells = _written(
                cells.join(change, F.col(column).eqNullSafe(F.col("value")), "left")
                     .withColumn("factor", F.col("factor") * F.coalesce("change", F.lit(1.0)))
                     .withColumn(f"off_{column}", F.abs(F.coalesce("change", F.lit(1.0)) - 1)).drop("value", "change"))
            off.append(f"off_{column}")
        worst = cells.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0]
        cells = cells.drop(*off)
        if worst is None or worst <= tolerance:
            return cells
    raise ValueError(f"the target shares can't be met together: still off by {worst:.2%} after {max_rounds} rounds")


def sample_to_targets(docs: DataFrame, text: str = "text", key: str = "doc_id",
                      evenness: dict[str, float] = EVENNESS) -> DataFrame:
    """A sample of ``docs`` whose tokens are spread over sources, languages and topics as wanted.

    Adds ``topic``, ``tokens`` and ``probability`` (replacing columns of these names).
    Whether a row stays depends only on its key and text, so reruns agree. Rows without text
    are sampled like others of their source and language. An empty table stays empty.
    """
    draw = F.pmod(F.xxhash64(F.lit(11), key, text), F.lit(1 << 53)) / F.lit(float(1 << 53))
    rows = packed(docs, source=F.col("source"), lang=F.col("lang"), topic=topic(F.col(text)), tokens=tokens(F.col(text)),
                  draw=draw)
    dims = list(evenness)
    cells = materialize(evened(materialize(rows.groupBy(*dims).agg(F.sum("tokens").alias("tokens"))), evenness))
    raked = rake(cells.drop("factor"), {c: shares(cells, c) for c in dims})
    largest = raked.agg(F.max("factor").alias("largest"))
    rates = raked.join(F.broadcast(largest)).select(
        *[F.col(c).alias(f"cell_{c}") for c in dims], (F.col("factor") / F.col("largest")).alias("probability"))
    same_cell = reduce(and_, [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in dims])
    kept = rows.join(broadcast_if_small(rates), same_cell).where("draw < probability")
    return unpacked(kept, docs.columns, "topic", "tokens", "probability")


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled documents with their cell, tokens and sampling probability."""
    return sample_to_targets(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability")
