"""Model evaluation: regression errors, confusion tables and classification reports.

Every metric is computed from one aggregate over the scored rows; per-class
tables come from the (bounded) confusion table, never from the rows again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklab.functions.columns import col
from sparklab.functions.ranking import running_totals


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def regression_aggs(actual: Column, predicted: Column, prefix: str = "") -> list[Column]:
    e = actual.cast("double") - predicted.cast("double")
    return [F.count(e).alias(prefix + "n"), F.avg(e * e).alias(prefix + "mse"), F.avg(F.abs(e)).alias(prefix + "mae"),
            F.sum(e * e).alias(prefix + "ssres"),
            (F.var_pop(F.when(e.isNotNull(), actual.cast("double"))) * F.count(e)).alias(prefix + "sstot")]


def _r2(ssres: Column, sstot: Column) -> Column:
    return F.when(sstot > 0, F.lit(1.0) - ssres / sstot)


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 = 1 - SSres/SStot (SStot about the mean of the actual values), overall or per group."""
    m = df.groupBy(*[col(b) for b in by]).agg(*regression_aggs(col(actual), col(predicted)))
    return m.select(*[col(b) for b in by], "n", "mse", F.sqrt("mse").alias("rmse"), "mae", _r2(F.col("ssres"), F.col("sstot")).alias("r2"))


def compare_models(df: DataFrame, actual: str, predictions: Mapping[str, str], baseline: str) -> DataFrame:
    """The metrics of several prediction columns over the same rows, in one aggregate,
    with the percent MSE reduction against the baseline model."""
    names = list(predictions)
    aggs = []
    for i, name in enumerate(names):
        aggs += regression_aggs(col(actual), col(predictions[name]), f"_{i}_")
    wide = df.agg(*aggs)
    b = names.index(baseline)
    rows = F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"_{i}_mse").alias("mse"), F.sqrt(F.col(f"_{i}_mse")).alias("rmse"),
                 F.col(f"_{i}_mae").alias("mae"), _r2(F.col(f"_{i}_ssres"), F.col(f"_{i}_sstot")).alias("r2"),
                 F.try_divide((F.col(f"_{b}_mse") - F.col(f"_{i}_mse")) * F.lit(100.0), F.col(f"_{b}_mse")).alias("mse_reduction"))
        for i, name in enumerate(names)
    ])
    return wide.select(F.inline(rows))


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Rows per occurring (actual, predicted) pair."""
    return df.groupBy(col(actual).alias("actual"), col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, labels: Sequence | None = None) -> DataFrame:
    """Counts of actual x predicted over all label pairs, zero cells included.

    Labels default to the union of the actual and predicted values. The occurring pairs are
    counted first, then laid on the grid of labels, which is the size of the result.
    """
    dtype = df.schema[actual].dataType
    counts = confusion_counts(df, actual, predicted).withColumn("predicted", F.col("predicted").cast(dtype))
    if labels is None:
        known = counts.select(F.col("actual").alias("label")).union(counts.select("predicted")).distinct()
    else:
        known = df.sparkSession.createDataFrame([(v,) for v in labels], T.StructType([T.StructField("label", dtype)]))
    grid = known.select(F.col("label").alias("a")).crossJoin(known.select(F.col("label").alias("p")))
    same = F.col("a").eqNullSafe(F.col("actual")) & F.col("p").eqNullSafe(F.col("predicted"))
    return (grid.join(counts, same, "left")
            .select(F.col("a").alias("actual"), F.col("p").alias("predicted"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy(F.asc_nulls_last("actual"), F.asc_nulls_last("predicted")))


def binary_metrics(df: DataFrame, actual: str, predicted: str, positive=1) -> DataFrame:
    """TN, FP, FN, TP, accuracy, error rate, precision and recall; 0 on a zero denominator."""
    a = col(actual) == F.lit(positive)
    p = col(predicted) == F.lit(positive)
    c = df.agg(F.count_if(~a & ~p).alias("tn"), F.count_if(~a & p).alias("fp"),
               F.count_if(a & ~p).alias("fn"), F.count_if(a & p).alias("tp"))
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    acc = _ratio(F.col("tp") + F.col("tn"), n)
    return c.select("tn", "fp", "fn", "tp", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("error_rate"),
                    _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def per_class_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One-vs-rest TP, FP, FN, TN, precision and recall for each label."""
    cm = confusion_counts(df, actual, predicted)
    a = cm.groupBy(F.col("actual").alias("label")).agg(
        F.sum("count").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("tp"))
    p = cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("count").alias("predicted_n"))
    total = cm.agg(F.sum("count")).first()[0] or 0
    j = a.join(p, "label", "full_outer").select(
        "label", F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted_n", F.lit(0)).cast("long").alias("predicted_n"))
    fp = F.col("predicted_n") - F.col("tp")
    fn = F.col("support") - F.col("tp")
    return j.select("label", "tp", fp.alias("fp"), fn.alias("fn"),
                    (F.lit(total) - F.col("tp") - fp - fn).cast("long").alias("tn"),
                    _ratio(F.col("tp"), F.col("predicted_n")).alias("precision"),
                    _ratio(F.col("tp"), F.col("support")).alias("recall"), "support")


def averaged_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy, error rate, macro and support-weighted precision and recall."""
    pc = per_class_metrics(df, actual, predicted)
    total = F.sum("support")
    out = pc.agg(
        _ratio(F.sum("tp"), total).alias("accuracy"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("weighted_precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("weighted_recall"))
    return out.select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error_rate"), "macro_precision",
                      "macro_recall", "weighted_precision", "weighted_recall")


def classification_report(df: DataFrame, actual: str, predicted: str, names: Mapping | None = None) -> DataFrame:
    """Precision, recall, F1 and support per label, then 'accuracy', 'macro avg' and 'weighted avg' rows.

    ``names`` optionally maps labels to display names (e.g. 0/1 to 'stayed'/'left')."""
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    pc = per_class_metrics(df, actual, predicted).withColumn("f1", f1)
    label = F.col("label").cast("string")
    if names:
        mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(str(k)), F.lit(str(v)))])
        label = F.coalesce(F.try_element_at(mapping, label), label)
    per = pc.select(label.alias("label"), "precision", "recall", "f1", "support")
    total = F.sum("support")
    summary = pc.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        _ratio(F.sum("tp"), total).alias("acc"), total.cast("long").alias("n"))
    rows = summary.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("n").alias("support")),
    )))
    return per.unionByName(rows)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """One point per distinct score, from the highest down: ``(score, positives, negatives, true_positive_rate, false_positive_rate)``.

    The rates are those of predicting 1 from this score on; ``positives`` and ``negatives`` are the rows with just this
    score. A rate is NULL if its class is absent. Rows without label or score are left out.
    """
    points = df.where(col(label).isin(0, 1) & col(score).isNotNull()).groupBy(col(score).alias("score")).agg(
        F.count_if(col(label) == 1).alias("positives"), F.count_if(col(label) == 0).alias("negatives"))
    curve = running_totals(points, [F.desc("score")], ["positives", "negatives"])
    all_rows = curve.agg(F.sum("positives").alias("p"), F.sum("negatives").alias("n")).first()
    return curve.select("score", "positives", "negatives",
                        F.try_divide(F.col("before_positives") + F.col("positives"), F.lit(all_rows["p"])).alias("true_positive_rate"),
                        F.try_divide(F.col("before_negatives") + F.col("negatives"), F.lit(all_rows["n"])).alias("false_positive_rate"))


def area_under_roc(curve: DataFrame) -> DataFrame:
    """``(positives, negatives, auc)`` of a :func:`roc_curve`: the share of pairs of a positive and a negative in which the positive
    scores higher, equal scores counting half."""
    share_below = F.lit(1.0) - F.col("false_positive_rate")
    won = F.sum(F.col("positives") * share_below)
    tied = F.sum(F.col("positives") * F.col("negatives").cast("double"))
    p, n = F.coalesce(F.sum("positives"), F.lit(0)), F.coalesce(F.sum("negatives"), F.lit(0))
    return curve.agg(p.alias("positives"), n.alias("negatives"), F.try_divide(won + F.try_divide(tied, 2.0 * n), p.cast("double")).alias("auc"))
