"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

A text is reduced to some densities: insults from a word list and from a list of word stems
learnt from the labels, insults near a second person, insults hidden behind digits and
symbols, capitals and punctuation. Stems and trees learn from three of the four training
folds; isotonic regression on the fourth turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.llm.labels import fold, with_labels
from sparklab.llm.rows import packed, unpacked
from sparklab.sources.storage import materialize
from sparklab.sources.tables import read_table

#: Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    ass asshole bastard bitch bullshit clown coward creep crap cretin cunt degenerate dick dimwit disgusting douche
    dumb dumbass dunce fool freak fuck fucking garbage halfwit hate idiot idiotic idiots imbecile jackass jerk
    kill loser losers lowlife lunatic maggot moron moronic morons nasty nitwit parasite pathetic pig pigs
    prick psycho repulsive retard scum scumbag shit shut sicko slut stupid subhuman suck sucks trash twat ugly useless
    vermin vile whore worthless wretch
    abschaum arschloch blöd depp dumm dummkopf hurensohn idioten scheiße trottel versager widerlich wertlos
    abruti connard connasse crétin débile imbécile merde minable nul ordure pourriture salaud stupide
    basura cabrón escoria estúpido gilipollas idiota imbécil inútil mierda patético perdedor puta tonto
""".split())
#: Second-person words in the same languages.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur youre du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted eres
""".split())
NEAR = 5

#: Letters of a word that make its stem; the learnt list keeps at most so many stems, each found in
#: so many toxic texts at least and so many times as often in toxic texts as in others.
STEM, MAX_STEMS, LEAST_TEXTS, LEAST_RATIO = 4, 5000, 4, 6.0

_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Digits and symbols written in place of letters.
_HIDDEN = bytes.maketrans(b"013457@$!|", b"oieastasil")
#: Words of letters, digits and such symbols that aren't letters alone, and what makes one disguised: digits or symbols
#: between a letter, @ or $ and another letter or digit. Both take time in proportion to the text, whatever it holds.
_MIXED = re.compile(rb"(?<![a-z0-9@$!|*._-])[a-z]*+[0-9@$!|*._-][a-z0-9@$!|*._-]*+")
_DISGUISED = re.compile(rb"(?:\A[0-9!|*._-]*+[@$]|[a-z])[0-9@$!|*._-][@$!|*._-]*+[a-z0-9]")
_ALL_BUT_PUNCTUATION = bytes(c for c in range(256) if c > 127 or c < 33 or chr(c).isalnum())
_ALL_BUT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)


def _words(text: bytes) -> list[str]:
    return text.decode("utf-8", "replace").lower().encode().translate(_PLAIN).decode().split()


def stem_list(labelled: DataFrame) -> dict[str, float]:
    """Stems typical of toxic texts with the logarithm of their frequency ratio, from ``(text, label)`` rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for rows in batches:
            for text, label in zip(rows["text"], rows["label"]):
                (toxic if label else clean).update({"", *(w[:STEM] for w in _words(text or b""))})
        yield pd.DataFrame([(s, toxic[s], clean[s]) for s in {*toxic, *clean}], columns=["stem", "toxic", "clean"])

    counts = (labelled.select(F.col("text").cast("binary").alias("text"), "label")
              .mapInPandas(count, "stem string, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = materialize(counts)
    totals = counts.where("stem = ''").first()
    if totals is None or not totals["toxic"] or not totals["clean"]:
        return {}
    ratio = ((F.col("toxic") + 0.5) / (totals["toxic"] + 1)) / ((F.col("clean") + 0.5) / (totals["clean"] + 1))
    kept = (counts.where((F.col("stem") != "") & (F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
            .select("stem", F.log(ratio).alias("weight"), (F.log(ratio) * F.sqrt("toxic")).alias("strength"))
            .orderBy(F.desc("strength"), "stem").limit(MAX_STEMS))
    return {r["stem"]: r["weight"] for r in kept.collect()}


def text_features(text: bytes | None, stems: dict[str, float]) -> list[float]:
    """The features of one whole UTF-8 text; all zero for a missing or empty one."""
    text = text or b""
    words = _words(text)
    n, size = max(1, len(words)), max(1, len(text))
    typical = [stems[s] for w in words if (s := w[:STEM]) in stems]
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in insults)
    disguised = [w for w in _MIXED.findall(text.lower()) if _DISGUISED.search(w)]
    hidden = sum(w.strip(b"*._-!").translate(_HIDDEN, b"*._-").decode() in INSULTS for w in disguised)
    punctuation = text.translate(None, _ALL_BUT_PUNCTUATION)
    capitals = len(text.translate(None, _ALL_BUT_CAPITALS))
    return [float(x) for x in (
        sum(typical), 100 * sum(typical) / n, len(typical), len(insults), 1000 * len(insults) / n, near, 1000 * near / n,
        hidden, 1000 * len(disguised) / n, capitals / size, len(punctuation) / size, punctuation.count(b"!") / size)]


def features(text: Column, stems: dict[str, float]) -> Column:
    """The features of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_features(t, stems) for t in texts], dtype=object)

    return measured(text.cast("binary"))


@dataclass(frozen=True)
class ToxicityModel:
    """Learnt stems, fitted trees and their calibration steps: probability ``values`` at tree outputs ``bounds``."""

    stems: dict[str, float]
    trees: GBTClassificationModel | None
    bounds: list[float]
    values: list[float]

    def score(self, rows: DataFrame, text: Column) -> DataFrame:
        """``rows`` with ``score``, the probability that ``text`` is toxic."""
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.values[0]))
        out = self.trees.transform(rows.withColumn("features", array_to_vector(features(text, self.stems))))
        return (out.withColumn("score", self._calibrated(vector_to_array("probability")[1]))
                .drop("features", "rawPrediction", "probability", "prediction"))

    def _calibrated(self, p: Column) -> Column:
        """Linear interpolation between the calibration steps."""
        score = F.lit(self.values[-1])
        steps = list(zip(self.bounds, self.values))
        for (x0, y0), (x1, y1) in reversed(list(zip(steps, steps[1:]))):
            between = F.lit(y0) + (p - x0) * ((y1 - y0) / (x1 - x0)) if x1 > x0 else F.lit(y1)
            score = F.when(p < x1, between).otherwise(score)
        return F.when(p <= self.bounds[0], F.lit(self.values[0])).otherwise(score)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from the labelled rows of ``docs`` (``doc_id``, ``text``) outside the held-out fold.

    With fewer than two classes to learn from, every text gets their share of 1 (0.0 without labels).
    """
    texts = with_labels(docs.select("doc_id", "text"), labels, label).select("text", "label", "fold")
    stems = stem_list(texts.where("fold < 4"))
    rows = texts.select(array_to_vector(features(F.col("text"), stems)).alias("features"), "label", "fold")
    rows = materialize(rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism))
    fitted, kept = rows.where("fold < 4"), rows.where("fold = 4")
    classes = {r["label"] for r in fitted.select("label").distinct().collect()}
    if len(classes) < 2 or kept.isEmpty():
        share = rows.agg(F.avg("label")).first()[0]
        return ToxicityModel(stems, None, [0.0], [share or 0.0])
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(fitted)
    outputs = model.transform(kept).groupBy(F.round(vector_to_array("probability")[1], 3).alias("p")).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    steps = IsotonicRegression(featuresCol="p", labelCol="label", weightCol="weight").fit(outputs)
    return ToxicityModel(stems, model, steps.boundaries.toArray().tolist(), steps.predictions.toArray().tolist())


def scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``."""
    scored = fit(docs, labels).score(docs.select("doc_id", "text"), F.col("text"))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their own columns."""
    return unpacked(fit(docs, labels).score(packed(docs), F.col("row.text")).where(F.col("score") < threshold), docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold."""
    return scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
