"""Classification of texts by their words: multinomial naive Bayes over term counts.

Word statistics stay distributed as a table with one row per term, however large the
vocabulary; only the classes with their totals, of which there are few, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklab.functions.columns import col
from sparklab.sources.storage import materialize


@dataclass(frozen=True)
class MultinomialNB:
    """``terms`` holds ``(term, weights)``: per class the logarithm of one more than the term's count there."""

    terms: DataFrame
    classes: list[str]
    log_priors: list[float]
    log_totals: list[float]

    def predict(self, docs: DataFrame, key: str, terms: str = "terms", out: str = "prediction") -> DataFrame:
        """``docs`` with the most probable class of each; ``key`` must be unique.

        Terms that no training text had are ignored; a text without any other gets the commonest class.
        """
        words = (docs.select(col(key).alias("_key"), F.explode(col(terms)).alias("term")).groupBy("_key", "term")
                 .agg(F.count("*").alias("_n")).join(self.terms, "term"))
        sums = words.groupBy("_key").agg(F.sum("_n").alias("_length"), *[
            F.sum(F.col("_n") * F.get("weights", F.lit(i))).alias(f"_w{i}") for i in range(len(self.classes))])
        scores = [F.struct((F.lit(self.log_priors[i]) + F.coalesce(F.col(f"_w{i}") - F.col("_length") * self.log_totals[i], F.lit(0.0)))
                           .alias("score"), F.lit(c).alias("label")) for i, c in enumerate(self.classes)]
        return (docs.join(sums, col(key) == F.col("_key"), "left").withColumn(out, F.array_max(F.array(*scores))["label"])
                .drop("_key", "_length", *[f"_w{i}" for i in range(len(self.classes))]))


def multinomial_nb(train: DataFrame, label: str, terms: str = "terms") -> MultinomialNB:
    """Fit on rows with an array of ``terms`` and a ``label`` (NULL labels are left out), adding one to each count."""
    train = train.where(col(label).isNotNull())
    sizes = {r["label"]: r["n"] for r in train.groupBy(col(label).alias("label")).agg(F.count("*").alias("n")).collect()}
    classes = sorted(sizes)
    counts = (train.select(col(label).alias("label"), F.explode(col(terms)).alias("term"))
              .groupBy("term", "label").agg(F.count("*").alias("n")))
    per_class = [F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)) for c in classes]
    table = materialize(counts.groupBy("term").agg(F.array(*per_class).alias("counts")))
    totals = table.agg(F.count("*"), *[F.sum(F.get("counts", F.lit(i))) for i in range(len(classes))]).first()
    return MultinomialNB(
        table.select("term", F.transform("counts", lambda n: F.log(n + 1)).alias("weights")), classes,
        [log(sizes[c] / sum(sizes.values())) for c in classes], [log(max(1, (t or 0) + totals[0])) for t in totals[1:]])
