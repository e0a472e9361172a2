"""How text filters interact: what each one removes, and what others would have removed anyway.

Documents arrive as a stream of files. A document that repeats an earlier one's text fails the
filter for repeats, where earlier means a smaller id, whatever comes first. So for each
text the smallest id seen so far is kept as streaming state; when a smaller one arrives, the
counts under which the former holder was entered are taken back and entered again as a repeat.
About a hundred texts share one state, since each call into Python costs more than its rows.
The stream only writes changes of counts by source and by failed filters, and their sums tell
the result for any order of the filters.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparklab.sources.storage import entries, materialize, new_output_dir
from sparklab.sources.tables import read_table
from sparklab.streaming.counts import table_source

#: A: short, B: repetitive, C: many capitals, D: symbols, E: repeats an earlier document.
FILTERS = "ABCDE"
REPEATED = "E"
SCHEMA = "doc_id long, text string, source string"
#: The files at hand are taken in about so many micro-batches, however many there are.
BATCHES = 4
TEXTS_PER_STATE = 100

_HOLDER = ["doc_id", "part", "good", "toxic"]
_NO_ID = (1 << 63) - 1


def text_failures(text: Column) -> Column:
    """The letters of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    failed = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(condition, letter).otherwise("") for letter, condition in failed.items()])


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of equal texts in one batch only the first holder keeps its id; the rest, surely repeats, are counted together.

    So a text that very many documents share reaches its state in few rows.
    """
    for rows in batches:
        rows = rows.sort_values(["said", *_HOLDER], kind="stable")
        later = rows["said"].duplicated()
        counts = rows[later].groupby(["said", "failed", "part", "good", "toxic"], as_index=False).size().rename(columns={"size": "n"})
        yield pd.concat([rows[~later].assign(n=1, repeats=False), counts.assign(doc_id=0, repeats=True)])[
            ["said", "failed", *_HOLDER, "repeats", "n"]]


def _entered(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts by new documents. The state has the first holder of each text, in JSON."""
    holders = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for rows in batches:
        for said, failed, repeats, n, *new in zip(*(rows[c].tolist() for c in ("said", "failed", "repeats", "n", *_HOLDER))):
            holder = holders.get(said)
            if repeats or holder and holder <= new:
                changes[failed + REPEATED, *new[1:]] += n
                continue
            if holder:
                changes[failed, *holder[1:]] -= 1
                changes[failed + REPEATED, *holder[1:]] += 1
            holders[said] = new
            changes[failed, *new[1:]] += n
    state.update((json.dumps(holders),))
    found = [(*k, n) for k, n in changes.items() if n]
    yield pd.DataFrame(found, columns=["failed", "part", "good", "toxic", "change"])


def _state_keys(spark: SparkSession, source: str, out_dir: str) -> int:
    """How many states the texts are dealt to: set by the rows at hand in the first run and kept from then on."""
    path = os.path.join(out_dir, "state_keys")
    if "_SUCCESS" not in entries(spark, path):
        rows = spark.read.schema(SCHEMA).parquet(source).count()
        spark.createDataFrame([(max(64, rows // TEXTS_PER_STATE),)], "n long").coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path).agg(F.min("n")).first()[0]


def count_failures(spark: SparkSession, source: str, labels: DataFrame, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by source and by the filters that they fail, with those labelled good or toxic.

    Reads all Parquet files that have arrived at ``source`` since the last run with this ``out_dir``; a
    run that was stopped goes on without loss or double counting. NULL texts are empty, NULL
    sources the part with an empty name. NULL ids count as the largest; of rows that repeat both text and id one
    isn't a repeat. An empty table gives no rows.
    """
    if files_per_batch is None:
        files_per_batch = max(1, ceil(len(spark.read.schema(SCHEMA).parquet(source).inputFiles()) / BATCHES))
    known = materialize(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")))
    docs = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                         F.md5(text).alias("said"), text_failures(text).alias("failed"))
    labelled = judged.join(known, "doc_id", "left").select(
        "said", "failed", "doc_id", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    combined = labelled.mapInPandas(_combined, "said string, failed string, doc_id long, part string, good boolean, toxic boolean, repeats boolean, n long")
    keys = _state_keys(spark, source, out_dir)
    changes = (combined.withColumn("state", F.pmod(F.xxhash64("said"), F.lit(keys))).groupBy("state").applyInPandasWithState(
        _entered, "failed string, part string, good boolean, toxic boolean, change long", "holders string", "append", GroupStateTimeout.NoTimeout))
    path = os.path.join(out_dir, "changes")
    (changes.writeStream.outputMode("append").format("parquet").option("path", path)
     .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).trigger(availableNow=True).start().awaitTermination())
    total = F.sum("change")
    return spark.read.schema("failed string, part string, good boolean, toxic boolean, change long").parquet(path).groupBy("part", "failed").agg(
        total.alias("n"), F.coalesce(F.sum(F.when(F.col("good"), F.col("change"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("change"))), F.lit(0)).alias("toxic"))


def interactions(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, by part, from the ``counts`` of :func:`count_failures`.

    ``shapley`` is the number of documents that the step's filter removes, summed over all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    rows = (counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
            .withColumn("fails", F.expr("contains(failed, substring(filter_order, step, 1))"))
            .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")))
    fails, gone = F.col("fails"), F.col("gone")

    def documents(condition: Column, number: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, number).otherwise(0)).cast("long")

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    first_in = F.col("n") * len(orders) / F.length("failed")
    return rows.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~gone).alias("kept"), documents(fails & ~gone).alias("removed"), documents(fails & gone).alias("redundant"),
        documents(fails & (F.length("failed") == 1)).alias("unique_fails"), documents(fails & ~gone, F.col("good")).alias("good_lost"),
        documents(fails & ~gone, F.col("toxic")).alias("toxic_lost"), documents(fails, first_in).alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What five common filters remove from the documents, alone and together, in every order and by source."""
    out_dir = out_dir or new_output_dir(spark, "filter_interactions")
    return interactions(count_failures(spark, table_source(data_dir, "documents"), read_table(spark, data_dir, "labels"), out_dir))


# The same result over ``documents`` and ``labels`` views, for DuckDB.
FILTER_INTERACTIONS_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
                  list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words FROM documents),
l AS (SELECT doc_id, max(quality) AS good, max(toxic) AS toxic FROM labels GROUP BY doc_id),
f AS (SELECT part, coalesce(good = 1, false)::INT AS good, coalesce(toxic = 1, false)::INT AS toxic,
             CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
             || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
             || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 'C' ELSE '' END
             || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
             || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
      FROM d LEFT JOIN l USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
r AS (SELECT part, filter_order, failed, good, toxic, list_min([strpos(filter_order, x) FOR x IN string_split(failed, '') IF x <> '']) AS first
      FROM f, orders),
s AS (SELECT *, filter_order[step] AS letter FROM r, (SELECT unnest([1, 2, 3, 4, 5])::INT AS step)),
removals AS (SELECT part, filter_order[first] AS letter, count(*) AS shapley FROM r WHERE first IS NOT NULL GROUP BY ALL)
SELECT part, filter_order, step, count(*) FILTER (first IS NULL OR first > step) AS kept, count(*) FILTER (first = step) AS removed,
       count(*) FILTER (contains(failed, letter) AND first < step) AS redundant, count(*) FILTER (failed = letter) AS unique_fails,
       coalesce(sum(good) FILTER (first = step), 0)::BIGINT AS good_lost, coalesce(sum(toxic) FILTER (first = step), 0)::BIGINT AS toxic_lost,
       coalesce(any_value(shapley), 0) AS shapley
FROM s LEFT JOIN removals USING (part, letter) GROUP BY part, filter_order, step
"""
