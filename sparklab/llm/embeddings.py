"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learnt on a bounded sample turns vectors into balanced binary codes, in which
small angles become few differing bits. The codes are cut into several tables; vectors that
agree on all bits of one table's part meet in a bucket, and there the original vectors decide.
The bits per table follow the number of vectors, so buckets keep their size as data grows,
and the number of tables follows from the wanted recall at the threshold. Codes are taken about
the mean, from where close vectors lie at wider angles the more all vectors have in common.

Pairs never leave their bucket: each vector reports its number of links and one neighbour that
stands for its local group. A pair that meets in several tables counts in the first alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.llm.graph import connected_components
from sparklab.sources.storage import materialize
from sparklab.sources.tables import read_table

#: Vectors that the rotations are learnt from, at most.
SAMPLE = 10_000
#: Chance that a pair exactly at the threshold meets in at least one table.
RECALL = 0.98
#: Aimed-at vectors per bucket, and the most that one task compares with each other at a time.
BUCKET, BLOCK = 64, 1024


@dataclass(frozen=True)
class Quantiser:
    """Projections to ``tables`` parts of ``bits`` bits each."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket number per vector and table."""
        signs = (vectors - self.centre) @ self.projection > 0
        weights = 1 << np.arange(self.bits, dtype=np.int64)
        return signs.reshape(len(vectors), self.tables, self.bits) @ weights


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    """A rotation that brings the rows close to corners of the cube: alternately fix the codes and solve for it."""
    rotation = np.linalg.qr(rng.standard_normal((centred.shape[1],) * 2))[0]
    for _ in range(rounds):
        codes = np.where(centred @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ codes)
        rotation = left @ right
    return rotation


def fit(sample: np.ndarray, n: int, threshold: float) -> Quantiser:
    """Codes for ``n`` unit vectors like those of ``sample``: as many rotations as the tables need bits.

    Where tables would cost more than comparing all vectors, all share one bucket.
    """
    centre, rng = sample.mean(0), np.random.default_rng(5)
    centred = sample - centre
    bits = max(6, min(40, ceil(log2(max(2, n) / BUCKET))))
    # Two vectors at the threshold, both as far from the centre as one of the sample, and their angle there.
    cosine = 1 - (1 - threshold) / np.maximum((centred ** 2).sum(1), 1e-12)
    meet = (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** bits
    most = max(BUCKET, n // BUCKET)
    tables = 1 + bisect_left(range(1, most + 1), RECALL, key=lambda t: 1 - ((1 - meet) ** t).mean())
    if tables > most:
        return Quantiser(centre, np.zeros((sample.shape[1], 0)), 1, 0)
    rotations, width = [], 0
    while width < bits * tables:
        rotations.append(learn_rotation(centred, rng))
        width += sample.shape[1]
    return Quantiser(centre, np.hstack(rotations)[:, :bits * tables], tables, bits)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: Column, size: int) -> Column:
    return ((F.size(vector) == size) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _bucket_keys(distinct: DataFrame, quantiser: Quantiser) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(list(quantiser.keys(_unit(vectors))), dtype=object)

    return distinct.withColumn("keys", keys("vector"))


def _blocks(coded: DataFrame) -> DataFrame:
    """Rows for each bucket; a bucket over ``BLOCK`` rows is dealt in blocks, and every two of them meet once."""
    members = coded.select("*", F.posexplode("keys").alias("table", "bucket"))
    large = (members.groupBy("table", "bucket").count().where(F.col("count") > BLOCK)
             .select("table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = members.join(broadcast_if_small(large), ["table", "bucket"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("blocks", "other"))


def _links_in(group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Per vector of one block, or of two that meet: its links here and the smallest node of its group here."""
    table, low, high = (int(group[c].iat[0]) for c in ("table", "low", "high"))
    unit, keys = _unit(group["vector"]), np.stack(group["keys"].to_numpy())[:, :table]
    node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    if low != high:
        own = group["own"].to_numpy()
        apart = own[a] != own[b]
        a, b = a[apart], b[apart]
    new = np.ones(len(a), bool)
    for t in range(table):
        new &= keys[a, t] != keys[b, t]
    a, b = a[new], b[new]
    if not len(a):
        return None
    links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
    root = node.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": root[linked]})


def _compare(blocks: DataFrame, threshold: float) -> DataFrame:
    """Links within all buckets; buckets are small, so a task works through many of them from its sorted rows."""
    where = ["table", "bucket", "low", "high"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            starts = np.flatnonzero((rows[where] != rows[where].shift()).any(axis=1))
            yield from _found(rows, starts)
            rest = rows.iloc[starts[-1]:]
        if rest is not None:
            yield from _found(rest, np.array([0, len(rest)]))

    def _found(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        out = [x for i, j in zip(starts, starts[1:]) if j - i > 1
               and (x := _links_in(rows.iloc[i:j], threshold)) is not None]
        if out:
            yield pd.concat(out)

    return (blocks.repartition(*where).sortWithinPartitions(*where)
            .mapInPandas(scan, "node long, links long, root long"))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``vectors``.

    Two rows are linked if the cosine of their vectors is at least ``threshold`` (above 0).
    ``component_id`` is the smallest key that links lead to. Equal vectors are compared once
    and count as often as they occur. A vector that is NULL, zero, not of the commonest length or
    has NULL or non-finite components is linked with nothing. NULL keys are allowed.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    common = (rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
              .orderBy(F.desc("count"), "size").first())
    size = common["size"] if common else 0
    distinct = materialize(
        rows.where(_usable(F.col("vector"), size)).groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id")))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()["vector"] if n else []
    own = F.when(_usable(F.col("vector"), size), F.col("vector"))
    if n > 1:
        quantiser = fit(_unit(sample), n, threshold)
        found = materialize(_compare(_blocks(materialize(_bucket_keys(distinct, quantiser))), threshold))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        groups = connected_components(found, "node", "root")
        distinct = distinct.join(links, "node", "left").join(groups, "node", "left")
    else:
        distinct = distinct.withColumns({"links": F.lit(0), "root": F.col("node")})
    distinct = materialize(distinct.withColumn("root", F.coalesce("root", "node")))
    first = distinct.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = distinct.join(first, "root").select(
        F.col("vector").alias("known"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.withColumn("vector", own).join(known, F.col("vector") == F.col("known"), "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
