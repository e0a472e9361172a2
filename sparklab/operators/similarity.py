"""Exact similarity join of weighted term vectors, without comparing all pairs.

Terms are ordered from rare to common. Of each vector only the first terms are indexed: as many
as it takes for the rest to be shorter than the threshold. The rarest term that two similar
vectors share is then among the indexed ones of both, since otherwise all that they share would
lie in a part too short to reach the threshold. So vectors that share no indexed term need not
be compared, and the indexed terms are the rare ones.

Vectors meet at each indexed term with their part from that term on, and are compared there, so that
only similar pairs leave the task. At the rarest term that two vectors share, these parts hold all
that they share, and their product is the cosine; at later terms it is less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small, shuffle_partitions
from sparklab.operators.text import idf_table, tfidf
from sparklab.sources.storage import materialize

#: Allowance for rounding, so that no pair at the threshold is missed.
SLACK = 1e-9
#: Vectors, and terms of vectors, that meet in one block, about.
BLOCK, BLOCK_TERMS = 8192, 2_000_000
#: Length of the folded vectors that are compared first.
SLOTS = 256
#: Numbers that a comparison holds at a time, about.
CELLS = 4_000_000


def indexed_vectors(weights: DataFrame, frequencies: DataFrame, threshold: float) -> DataFrame:
    """``(doc_id, term, terms, weights)``: for each term of a unit vector that a similar vector may share as its rarest,
    the vector from this term on.

    ``frequencies`` gives the ``df`` of each term; terms are numbered from rare to common.
    """
    # A term of one document is shared with none.
    numbered = materialize(frequencies.where("df > 1").orderBy("df", "term").select("term", F.monotonically_increasing_id().alias("number")))
    vectors = (weights.join(broadcast_if_small(numbered), "term")
               .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("number", "weight"))).alias("vector")))

    def add(seen: Column, entry: Column) -> Column:
        rest = seen["rest"] + entry["weight"] * entry["weight"]
        return F.struct(rest.alias("rest"), (seen["indexed"] + (rest >= (threshold - SLACK) ** 2).cast("int")).alias("indexed"))

    # From the common end on, every term at which the rest is long enough to reach the threshold is indexed.
    none = F.struct(F.lit(0.0).alias("rest"), F.lit(0).alias("indexed"))
    indexed = F.aggregate(F.reverse("vector"), none, add, lambda seen: seen["indexed"])
    vectors = materialize(vectors.select("doc_id", "vector", indexed.alias("indexed")).where("indexed > 0"))
    parts = vectors.select("doc_id", "vector", F.explode(F.sequence(F.lit(1), F.col("indexed"))).alias("at"))
    part = F.slice("vector", F.col("at"), F.size("vector"))
    return parts.select("doc_id", F.col("vector")[F.col("at") - 1]["number"].alias("term"),
                        part["number"].alias("terms"), part["weight"].alias("weights"))


def _blocks(index: DataFrame) -> DataFrame:
    """The index rows in blocks; those of a frequent term are dealt over several, and every two of them meet once."""
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.size("terms")) / BLOCK_TERMS)).cast("int")
    large = index.groupBy("term").agg(blocks.alias("blocks")).where("blocks > 1")
    dealt = index.join(broadcast_if_small(large), "term", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("term", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "own", "doc_id", "terms", "weights")


def _similar_rows(terms: np.ndarray, weights: np.ndarray, part: np.ndarray, threshold: float) -> Iterator[tuple]:
    """Row numbers and products of those vectors of different ``part`` whose product reaches the threshold.

    Vectors are first compared folded: terms that share a slot count as one, which never makes a product smaller.
    """
    size = np.array([len(t) for t in terms])
    start, row = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
    weight = np.concatenate(weights)
    known, code = np.unique(np.concatenate(terms), return_inverse=True)
    slots = min(SLOTS, len(known))
    folded = np.bincount(row * slots + (len(known) - 1 - code) % slots, weight * weight, len(size) * slots)
    folded = np.sqrt(folded).astype(np.float32).reshape(-1, slots)
    places = row * len(known) + code
    step = max(1, CELLS // len(size))
    for at in range(0, len(size), step):
        left, right = np.nonzero(folded[at:at + step] @ folded[at:].T >= threshold - 1e-5)
        new = (left < right) & (part[left + at] != part[right + at])
        left, right = left[new] + at, right[new] + at
        many = max(1, CELLS // int(size.max()))
        for i in range(0, len(left), many):
            a, b = left[i:i + many], right[i:i + many]
            pair = np.repeat(np.arange(len(a)), size[a])
            entry = np.arange(len(pair)) + np.repeat(start[a] - (np.cumsum(size[a]) - size[a]), size[a])
            wanted = b[pair] * len(known) + code[entry]
            place = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
            product = np.bincount(pair, np.where(places[place] == wanted, weight[entry] * weight[place], 0), len(a))
            close = product >= threshold
            yield a[close], b[close], product[close]


def similar_vectors(weights: DataFrame, frequencies: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b, similarity)``, ``a < b``, of unit vectors ``(doc_id, term, weight)`` with a cosine of at least ``threshold``."""
    where = ["term", "low", "high"]

    def found(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, terms, parts, own, low, high = (rows[c].to_numpy() for c in ("doc_id", "terms", "weights", "own", "low", "high"))
        for i, j in zip(starts, starts[1:]):
            if j - i > 1:
                # Within one block all rows are compared, between two only those of different blocks.
                apart = own[i:j] if low[i] != high[i] else np.arange(j - i)
                for a, b, product in _similar_rows(terms[i:j], parts[i:j], apart, threshold):
                    yield pd.DataFrame({"a": ids[i:j][a], "b": ids[i:j][b], "similarity": product})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            starts = np.flatnonzero((rows[where] != rows[where].shift()).any(axis=1))
            yield from found(rows, starts)
            rest = rows.iloc[starts[-1]:]
        if rest is not None:
            yield from found(rest, np.array([0, len(rest)]))

    kind = weights.schema["doc_id"].dataType.simpleString()
    tasks = shuffle_partitions(weights.sparkSession)
    pairs = (_blocks(indexed_vectors(weights, frequencies, threshold)).repartition(tasks, *where).sortWithinPartitions(*where)
             .mapInPandas(scan, f"a {kind}, b {kind}, similarity double"))
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("similarity").alias("similarity"))


def similar_documents(counts: DataFrame, n_docs: int, threshold: float = 0.9) -> DataFrame:
    """``(doc_id_a, doc_id_b, similarity)`` of all documents whose TF-IDF weights have a cosine of at least ``threshold``.

    ``counts`` are the ``(doc_id, term, count)`` of ``n_docs`` documents. Documents with the same counts are
    compared with others once and only expanded into pairs at the end. Documents without terms have no partner.
    """
    # One row per document is kept; its terms are unfolded again where they are needed.
    terms = F.array_sort(F.collect_list(F.struct("term", "count"))).alias("terms")
    bags = materialize(counts.groupBy("doc_id").agg(terms).withColumn("bag", F.unhex(F.sha2(F.to_json("terms"), 256))))
    counts = bags.select("doc_id", F.inline("terms"))
    frequencies = materialize(idf_table(counts, n_docs))
    members = bags.select("doc_id", "bag")
    members = materialize(members.join(members.groupBy("bag").agg(F.min("doc_id").alias("first")), "bag").select("doc_id", "first"))
    firsts = members.where("doc_id = first").select("doc_id")
    weights = tfidf(counts.join(broadcast_if_small(firsts), "doc_id", "left_semi"), broadcast_if_small(frequencies))
    same = members.groupBy("first").count().where("count > 1").select(F.col("first").alias("a"), F.col("first").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = similar_vectors(weights, frequencies, threshold).unionByName(same)
    return (pairs.join(members.select(F.col("first").alias("a"), F.col("doc_id").alias("left")), "a")
            .join(members.select(F.col("first").alias("b"), F.col("doc_id").alias("right")), "b")
            .where("a != b OR left < right")
            .select(F.least("left", "right").alias("doc_id_a"), F.greatest("left", "right").alias("doc_id_b"), "similarity"))
