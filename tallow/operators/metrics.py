"""Classification metrics over (label, prediction) rows, optionally per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(preds: DataFrame, label: str, prediction: str, out: str = "rows",
                     by: Sequence[str] = ()) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return preds.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias(out))


def confusion_matrix(preds: DataFrame, label: str, prediction: str, labels) -> DataFrame:
    """The confusion matrix in wide form: one row per true label and one count column
    per predicted label, in the given label order (a pivot with known values needs no
    extra pass to find them)."""
    counts = confusion_counts(preds, label, prediction, "_n")
    wide = counts.groupBy(label).pivot(prediction, list(labels)).agg(F.sum("_n"))
    return wide.select(label, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in labels])


def accuracy(preds: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, correct, accuracy and accuracy_pct (percent rounded half up to 2 places)."""
    correct = F.count(F.when(F.col(label) == F.col(prediction), F.lit(1)))
    agg = preds.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), correct.alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
    return agg.select(*by, "rows", "correct", acc.alias("accuracy"),
                      F.round(F.lit(100) * acc, 2).alias("accuracy_pct"))


def _ratio(n, d):
    return F.when(d > 0, n / d).otherwise(F.lit(0.0))


def class_metrics(preds: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Per true label value: support, precision, recall and F1 (0 for a zero denominator).

    Built from the confusion counts, a table of (labels x predictions) rows.
    """
    counts = confusion_counts(preds, label, prediction, "_n", by)
    keys = [*by, label]
    support = counts.groupBy(*keys).agg(F.sum("_n").alias("support"))
    predicted = (counts.groupBy(*by, F.col(prediction).alias(label))
                       .agg(F.sum("_n").alias("_predicted")))
    tp = counts.filter(F.col(label) == F.col(prediction)).select(*keys, F.col("_n").alias("_tp"))
    m = support.join(tp, keys, "left").join(predicted, keys, "left")
    tp_c = F.coalesce(F.col("_tp"), F.lit(0)).cast("double")
    precision = _ratio(tp_c, F.coalesce(F.col("_predicted"), F.lit(0)).cast("double"))
    recall = _ratio(tp_c, F.col("support").cast("double"))
    m = m.select(*keys, F.col("support").cast("long").alias("support"),
                 precision.alias("precision"), recall.alias("recall"))
    f1 = _ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return m.withColumn("f1", f1)


def weighted_metrics(per_class: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Class metrics averaged with weights equal to each class's support."""
    total = F.sum("support").cast("double")

    def wavg(c):
        return (F.sum(F.col(c) * F.col("support")) / total).alias(f"weighted_{c}")

    return per_class.groupBy(*by).agg(wavg("precision"), wavg("recall"), wavg("f1"))
