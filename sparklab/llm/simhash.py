"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up all word shingles of a text in 64 bits; texts that share most
shingles get fingerprints that differ in few bits. Close fingerprints are found
through an inverted index over their bytes and their positions, with count filtering:
``max_bits`` differing bits touch at most ``max_bits`` of the eight bytes, so a pair
that is close enough shares at least ``8 - max_bits`` bytes in place. Pairs that the
index brings together are tallied by shared bytes, those under that minimum are
dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.llm.graph import connected_components
from sparklab.llm.rows import packed, unpacked
from sparklab.sources.storage import materialize
from sparklab.sources.tables import read_table

SEED = 42


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of a whole UTF-8 text as a signed integer; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(grams), 4096):
        part = grams[i:i + 4096]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(grams)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash over the text's ``shingle``-word sequences, ASCII letters lower-cased.

    Words are runs of anything but ASCII white space. A text with fewer words is one
    shingle; a NULL or wordless text has the fingerprint zero.
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _index_entries(fp: Column, max_bits: int) -> Column:
    """Index keys of a fingerprint: its bytes at several positions, tagged with the choice of positions.

    Single bytes are far too common to look up by. Of the five bytes that a pair at
    three bits must share, three lie in the same half, so keys of three bytes from one
    half lose no pair; for other distances a key takes all the bytes that must agree.
    """
    if max_bits == 3:
        chosen = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
    else:
        chosen = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << (8 * i) for i in c) for c in chosen]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(k).alias("positions"), fp.bitwiseAND(F.lit(m)).alias("bytes"))
                     for k, m in enumerate(signed)])


def close_pairs(fingerprints: DataFrame, fp: str, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct fingerprints that differ in at most ``max_bits`` (0 to 7) bits."""
    entries = (fingerprints.where(F.col(fp).isNotNull()).select(F.col(fp).alias("fp")).distinct()
               .select("fp", F.explode(_index_entries(F.col("fp"), max_bits)).alias("entry"))
               .select("fp", "entry.positions", "entry.bytes"))
    left = entries.withColumnRenamed("fp", "a")
    right = entries.withColumnRenamed("fp", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared_bytes = sum(F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) == 0, 1).otherwise(0)
                       for i in range(8))
    return (left.join(right, ["positions", "bytes"])
            .where((F.col("a") < F.col("b")) & (shared_bytes >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, keys: list[str], text: str = "text", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """Each row's ``keys`` with its ``fp`` (long) and ``group_fp``, equal for rows that chains of close fingerprints join.

    Copies share one fingerprint and are linked once, however many there are. Columns
    of ``docs`` beside ``keys`` and ``text`` are not read. NULL keys are allowed.
    """
    rows = materialize(docs.select(*keys, fingerprint(F.col(text), shingle).alias("fp")))
    roots = connected_components(close_pairs(rows, "fp", max_bits), "a", "b")
    return (rows.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
            .select(*keys, "fp", F.coalesce("root", "fp").alias("group_fp")))


def document_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: the fingerprint as 16 hexadecimal digits and the
    smallest ``doc_id`` of the near-duplicate group (NULL only if the whole group has none)."""
    grouped = materialize(near_duplicate_groups(docs, ["doc_id"], "text", shingle, max_bits))
    first = grouped.groupBy("group_fp").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "group_fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id`` (NULL is last)."""
    identity = {"id": F.col("doc_id"), "digest": F.xxhash64("*")}
    grouped = materialize(near_duplicate_groups(packed(docs, text=F.col("text"), **identity), ["id", "digest"], "text",
                                                shingle, max_bits))
    kept = (grouped.groupBy("group_fp").agg(F.min(F.struct(F.isnull("id"), "id", "digest")).alias("first"))
            .select(F.col("first.id").alias("kept_id"), F.col("first.digest").alias("kept_digest")))
    rows = packed(docs, **identity).join(
        kept, (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    repeated = grouped.groupBy("id", "digest").count().where("count > 1").select("digest").distinct()
    if not repeated.isEmpty():
        rows = rows.join(repeated, "digest", "left_anti").unionByName(
            rows.join(repeated, "digest", "left_semi").dropDuplicates(["id", "digest"]))
    return unpacked(rows, docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return document_groups(read_table(spark, data_dir, "documents"))
