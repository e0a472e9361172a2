"""Personal data in texts: fixed patterns first, then identifiers learnt from their contexts.

E-mail and IP addresses, card and phone numbers of the usual forms are found by their shape.
They are the seeds of a bootstrapped search: the words around them make lexical patterns, and
patterns and the identifier-like tokens they surround make a graph. A pattern is as trustworthy
as the share of one kind among those of its tokens whose kind is known, by shape or from other
contexts, a token as the patterns around it together; both are scored in turn. Tokens of unknown
kind don't count against a pattern: they are what it is there to find. Tokens that end up trusted, such as a number without
country code after "my phone is", are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.joins import broadcast_if_small
from sparklab.sources.storage import materialize
from sparklab.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: A pattern counts once it surrounds so many different known identifiers of a kind and these make up
#: more than this share of its tokens of known kind; a token is added at this confidence.
LEAST_SEEDS, LEAST_SHARE, ACCEPTED, ROUNDS = 5, 0.5, 0.75, 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGIT = re.compile(r"[0-9]")

#: Neighbouring groups of digits, such as (555) 010-1234.
_RUN = re.compile(r"(?:(?<![\w(+])|(?<=\w[(+]))[(+]*+[0-9]++(?:(?:\.|[() -]{1,3})[0-9]++)+(?!\w)")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def shaped_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of identifiers known by their shape, ``kind`` counted in ``KINDS``; sorted."""
    if not _MARK.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := g.lstrip("0")) <= 3 and int(part or 0) <= 255 for g in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _mentions(text: str, spans: list[Span]) -> list[tuple[int, int, int, int]]:
    """``spans`` and other candidates, of kind -1, that touch none of them, as ``(start, kind, end, run)``.

    Candidates are tokens with an @ or at least four digits, and runs of digit groups with spaces
    between them. ``run`` is the start of the run that a token lies in, or else -1.
    """
    found, taken = [(*s, -1) for s in spans], sorted((a, b) for a, _, b in spans)
    runs, i, end = [], 0, 0
    for m in _RUN.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            end, i = max(end, taken[i][1]), i + 1
        if m.start() >= end and " " in m[0] and len(_DIGIT.findall(m[0])) >= 4:
            runs.append((m.start(), m.end()))
    found += [(a, -1, b, -1) for a, b in runs]
    i, end, run = 0, 0, 0
    for m in _TOKEN.finditer(text):
        token = m[0].strip(".,;:!?()[]{}<>\"'*#$%&")
        start = m.start() + m[0].find(token)
        while i < len(taken) and taken[i][0] < m.end():
            end, i = max(end, taken[i][1]), i + 1
        while run < len(runs) and runs[run][1] <= start:
            run += 1
        if start >= end and ("@" in token.strip("@") or len(_DIGIT.findall(token)) >= 4):
            inside = run < len(runs) and runs[run][0] < start + len(token)
            found.append((start, -1, start + len(token), runs[run][0] if inside else -1))
    return found


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a mention: the two words before it, and the words on both sides."""
    before = _DIGIT.sub("0", text[max(0, start - 80):start].lower()).split()[-2:]
    after = _DIGIT.sub("0", text[end:end + 40].lower()).split()[:1]
    patterns = [" ".join(before) + " _"] if len(before) == 2 else []
    return patterns + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _scan(docs: DataFrame, key: str, text: str) -> DataFrame:
    """A row per text: its shaped spans, and its mentions with value and patterns."""
    span = "struct<start:int,kind:int,end:int>"

    @F.pandas_udf(f"spans array<{span}>, mentions array<struct<start:int,kind:int,end:int,run:int,value:string,patterns:array<string>>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [shaped_spans(t or "") for t in texts]
            yield pd.DataFrame({
                "spans": [[dict(zip(("start", "kind", "end"), s)) for s in x] for x in spans],
                "mentions": [[{"start": a, "kind": k, "end": b, "run": r, "value": t[a:b].lower(), "patterns": _contexts(t, a, b)}
                              for a, k, b, r in _mentions(t, x)] if t and _MARK.search(t) else [] for t, x in zip(texts, spans)]})

    return docs.select(F.col(key).alias("key"), found(F.col(text)).alias("found")).select("key", "found.*")


def trusted_values(mentions: DataFrame) -> DataFrame:
    """``(value, kind)`` of tokens that their contexts show to be identifiers.

    ``mentions`` has ``value``, ``kind`` (-1: unknown) and ``patterns``. A value fitting several
    kinds gets the likeliest one.
    """
    edges = materialize(mentions.select("value", "kind", F.explode("patterns").alias("pattern")).distinct())
    known = edges.where("kind >= 0").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    links = edges.select("pattern", "value").distinct()
    seeds = links.join(known, "value").select("pattern", "kind", "trust")
    unknown = materialize(links.join(known.select("value"), "value", "left_anti"))
    evidence, learnt = seeds, None
    for _ in range(ROUNDS):
        support = evidence.groupBy("pattern", "kind").agg(F.sum("trust").alias("support"))
        sizes = support.groupBy("pattern").agg(F.sum("support").alias("size"))
        patterns = materialize(
            support.where(F.col("support") >= LEAST_SEEDS).join(sizes, "pattern")
            .select("pattern", "kind", (F.col("support") / F.col("size")).alias("share")).where(F.col("share") > LEAST_SHARE)
            .withColumn("doubt", F.greatest(1 - F.col("share"), F.lit(0.01))))
        learnt = materialize(unknown.join(broadcast_if_small(patterns), "pattern")
                             .groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log("doubt")))).alias("trust")))
        # What a pattern itself said about a token is no evidence for the pattern.
        others = (unknown.join(broadcast_if_small(learnt), "value").join(patterns, ["pattern", "kind"], "left")
                  .select("pattern", "kind", (1 - (1 - F.col("trust")) / F.coalesce("doubt", F.lit(1.0))).alias("trust")))
        evidence = seeds.unionByName(others)
    return (learnt.where(F.col("trust") >= ACCEPTED).groupBy("value")
            .agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind")))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, shaped, spans)`` per row of ``docs``: the identifiers known by shape, and all of them.

    Both are arrays of ``(start, kind, end)`` in code points, sorted; ``kind`` counts in ``KINDS``.
    NULL and empty texts have none; keys may repeat or be NULL.
    """
    rows = materialize(_scan(docs, key, text).withColumn("row", F.monotonically_increasing_id()))
    mentions = rows.select("row", F.inline("mentions"))
    values = trusted_values(mentions)
    accepted = materialize(mentions.where("kind < 0").drop("kind").join(broadcast_if_small(values), "value"))
    whole = accepted.where("run < 0").select("row", F.col("start").alias("run"))
    added = (accepted.join(whole, ["row", "run"], "left_anti").groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("added")))
    return rows.join(added, "row", "left").select(
        F.col("key").alias(key), F.col("spans").alias("shaped"),
        F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>")))).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the identifiers known by shape, and all spans."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    def number(kind: int) -> Column:
        return F.size(F.filter("shaped", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed("shaped").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
