"""Benchmark passages inside training documents, found by winnowing.

Benchmark items and documents are cut into windows of a fixed number of words. Each
window is represented by its anchor (see ``winnow``). Anchors of the documents are
joined with those of the benchmark, and every hit is extended over all the windows that
the anchor stands for; those that occur in an item mark their words. A shared span of at
least one window is therefore always found. An item shorter than a window counts as one
window of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.llm.rows import packed, unpacked
from sparklab.llm.winnow import window_anchors, word_hashes
from sparklab.sources.storage import materialize
from sparklab.sources.tables import read_table

WINDOW = 10

#: Lower-cases A-Z and turns every ASCII character but digits and letters into a space.
_TO_WORDS = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))

_ANCHORS = "array<struct<anchor:bigint,start:int,windows:array<bigint>>>"


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(_TO_WORDS).split()


def word_count(text: Column) -> Column:
    """Number of such words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")


def _anchor_width(length: int) -> int:
    return (length + 1) // 2


def _anchor_lists(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Array:
    """The anchors of several texts as one Arrow column of ``_ANCHORS``, without a Python object per window."""
    per_text = np.cumsum([0, *(len(a) for a, _, _ in found)])
    before = np.cumsum([0, *(len(w) for _, _, w in found)])
    starts = np.concatenate([np.empty(0, np.int64), *(first for _, first, _ in found)])
    inner = np.append(starts + np.repeat(before[:-1], np.diff(per_text)), before[-1])
    windows = pa.ListArray.from_arrays(pa.array(inner, pa.int32()), pa.array(np.concatenate(
        [np.empty(0, np.int64), *(w for _, _, w in found)])))
    anchors = pa.array(np.concatenate([np.empty(0, np.int64), *(a for a, _, _ in found)]))
    rows = pa.StructArray.from_arrays([anchors, pa.array(starts, pa.int32()), windows], ["anchor", "start", "windows"])
    return pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows)


def _document_anchors(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``(key, length, anchor, start, windows)``: a row for each anchor of each text, for each window length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                hashes = [word_hashes(words(t)) for t in part.column("text").to_pylist()]
                for length in lengths:
                    found = [window_anchors(h, length, _anchor_width(length)) for h in hashes]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("key"), pa.array(np.full(len(part), length, np.int32)), _anchor_lists(found)],
                        ["key", "length", "anchors"])

    return (texts.mapInArrow(scan, f"key binary, length int, anchors {_ANCHORS}")
            .select("key", "length", F.inline("anchors")))


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """``(item_id, length, anchor, window)`` for every window of every item."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text").to_pylist()):
                hashes = word_hashes(words(text))
                if not len(hashes):
                    continue
                length = min(window, len(hashes))
                anchors, first, windows = window_anchors(hashes, length, _anchor_width(length))
                n = len(windows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item.as_py()] * n, pa.string()), pa.array(np.full(n, length, np.int32)),
                     pa.array(np.repeat(anchors, np.diff(first, append=n))), pa.array(windows)],
                    ["item_id", "length", "anchor", "window"])

    return (items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
            .mapInArrow(scan, "item_id string, length int, anchor bigint, window bigint"))


def contaminated_texts(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Texts of ``docs`` that hold a window of an item: ``(key, n_hit, item_ids)``.

    ``key`` is :func:`text_key` of the text, so copies appear once. ``n_hit`` counts the
    words inside any occurrence of a window, ``item_ids`` lists the items with occurring
    windows, sorted as strings (an item without an id marks words but isn't listed).
    """
    known = materialize(_item_windows(items, window).distinct())
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())
    anchors = known.select("length", "anchor").distinct()
    windows = known.select("length", "window").distinct()
    texts = docs.where(F.col("text").isNotNull()).select(
        text_key(F.col("text")).alias("key"), F.col("text").cast("binary").alias("text"))
    seeds = (_document_anchors(texts, lengths).join(broadcast_if_small(anchors), ["length", "anchor"], "left_semi")
             .select("key", "length", F.posexplode("windows").alias("i", "window"), "start"))
    hits = materialize(seeds.join(broadcast_if_small(windows), ["length", "window"], "left_semi")
                       .select("key", "length", "window", (F.col("start") + F.col("i")).alias("start")).distinct())
    covered = (hits.select("key", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("word")).distinct()
               .groupBy("key").agg(F.count("*").alias("n_hit")))
    found = (hits.select("key", "length", "window").distinct()
             .join(known.where("item_id IS NOT NULL").select("length", "window", "item_id").distinct(), ["length", "window"])
             .select("key", "item_id").distinct()
             .groupBy("key").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids")))
    return covered.join(found, "key", "left")


def text_key(text: Column) -> Column:
    """A 128-bit digest standing for the whole text."""
    return F.unhex(F.md5(text))


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found.

    NULL and wordless texts have no words and no hits; repeated rows and ids each keep
    their row; an empty benchmark leaves every document clean.
    """
    base = docs.select("doc_id", word_count(F.col("text")).alias("n_words"), text_key(F.col("text")).alias("key"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return base.join(contaminated_texts(docs, items, window), "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with their own columns."""
    found = contaminated_texts(docs, items, window).select("key")
    rows = packed(docs, key=text_key(F.col("text")))
    return unpacked(rows.join(broadcast_if_small(found), "key", "left_anti"), docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of benchmark passages of ten words in every document."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
