"""Model evaluation as aggregations, grouped by any columns (model, target, fold).

Counts use ``count_if`` so empty confusion cells stay 0; divisions by zero
give 0 where the metric defines it so. The exact AUC avoids a global sort:
scores are bucketed, negatives counted per bucket, prefix-summed over the
small bucket table and added to a within-bucket running count.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Probability clipping for log loss.
LOG_LOSS_EPS = 1e-15
# Inner edges of the ten calibration bins.
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Buckets used to split the score axis when ranking for AUC.
AUC_BUCKETS = 4096


def _div0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, pred: str, group: Sequence[str] = ()) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def roc_auc(df: DataFrame, label: str, score: str, group: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group (ties count half); NULL when a group has one class only."""
    g = list(group) or ["__all"]
    if "__all" in g:
        df = df.withColumn("__all", F.lit(1))
    s = F.col(score).cast("double")
    per_score = df.groupBy(*g, s.alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) == 0).alias("__neg")
    )
    lo_hi = per_score.groupBy(*g).agg(F.min("__s").alias("__lo"), F.max("__s").alias("__hi"))
    per_score = per_score.join(F.broadcast(lo_hi), g, "inner")
    width = F.when(F.col("__hi") > F.col("__lo"), F.col("__hi") - F.col("__lo")).otherwise(F.lit(1.0))
    per_score = per_score.withColumn(
        "__b", F.least(F.floor((F.col("__s") - F.col("__lo")) / width * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1)).cast("int")
    )
    buckets = per_score.groupBy(*g, "__b").agg(F.sum("__neg").alias("__bneg"))
    before = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__off", F.coalesce(F.sum("__bneg").over(before), F.lit(0)))
    j = per_score.join(buckets.select(*g, "__b", "__off"), [*g, "__b"], "inner")
    within = Window.partitionBy(*g, "__b").orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("__below", F.col("__off") + F.coalesce(F.sum("__neg").over(within), F.lit(0)))
    agg = j.groupBy(*g).agg(
        F.sum(F.col("__pos") * (F.col("__below") + F.col("__neg") / 2.0)).alias("__u"),
        F.sum("__pos").alias("__P"),
        F.sum("__neg").alias("__N"),
    )
    auc = F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__u") / (F.col("__P") * F.col("__N")))
    out = agg.select(*g, auc.alias("roc_auc"))
    return out.drop("__all") if not group else out


def classification_metrics(
    df: DataFrame, label: str = "y", prob: str = "p", pred: str = "pred", group: Sequence[str] = ()
) -> DataFrame:
    """rows, tn, fp, fn, tp, accuracy, precision, recall, f1 (class 1), roc_auc, log_loss, brier."""
    g = list(group) or ["__all"]
    if not group:
        df = df.withColumn("__all", F.lit(1))
    y = F.col(label).cast("double")
    q = F.least(F.greatest(F.col(prob), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    losses = df.groupBy(*g).agg(
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("__ll"),
        F.avg(F.pow(F.col(prob) - y, 2)).alias("brier"),
    )
    cm = confusion_counts(df, label, pred, g)
    prec = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    cm = cm.withColumns(
        {
            "accuracy": _div0(F.col("tp") + F.col("tn"), F.col("rows")),
            "precision": prec,
            "recall": rec,
        }
    ).withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    auc = roc_auc(df, label, prob, g)
    out = cm.join(auc, g, "left").join(losses, g, "left")
    return out.select(
        *list(group), "rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc",
        F.when(F.col("roc_auc").isNotNull(), F.col("__ll")).alias("log_loss"), "brier",
    )


def class_report(df: DataFrame, label: str = "y", pred: str = "pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    cm = confusion_counts(df, label, pred).first()
    tn, fp, fn, tp = cm["tn"], cm["fp"], cm["fn"], cm["tp"]

    def prf(correct, predicted, actual):
        p = correct / predicted if predicted else 0.0
        r = correct / actual if actual else 0.0
        f = 2 * p * r / (p + r) if (p + r) else 0.0
        return p, r, f

    rows = []
    c0 = prf(tn, tn + fn, tn + fp) + (tn + fp,)
    c1 = prf(tp, tp + fp, tp + fn) + (tp + fn,)
    rows.append(("0",) + c0)
    rows.append(("1",) + c1)
    total = c0[3] + c1[3]
    rows.append(("macro avg", (c0[0] + c1[0]) / 2, (c0[1] + c1[1]) / 2, (c0[2] + c1[2]) / 2, total))
    wavg = [(c0[k] * c0[3] + c1[k] * c1[3]) / total if total else 0.0 for k in range(3)]
    rows.append(("weighted avg", *wavg, total))
    return df.sparkSession.createDataFrame(rows, "label string, precision double, recall double, f1 double, support long")


def calibration_bin(p: Column) -> Column:
    """Number of inner edges 0.1 .. 0.9 strictly below p (0 to 9)."""
    return sum([(p > F.lit(e)).cast("int") for e in CALIBRATION_EDGES], F.lit(0))


def calibration_table(df: DataFrame, label: str = "y", prob: str = "p", group: Sequence[str] = ()) -> DataFrame:
    """Rows, mean probability and observed rate per non-empty bin."""
    return (
        df.withColumn("bin", calibration_bin(F.col(prob)).cast("int"))
        .groupBy(*group, "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.col(prob)).alias("mean_predicted"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, tolerances: Sequence[int] = (5, 10, 15), group: Sequence[str] = ()
) -> DataFrame:
    """rows, mae, rmse, r2 about the actual mean, and within_k shares, over rows with an actual value."""
    y = F.col(actual).cast("double")
    e = F.col(predicted).cast("double") - y
    d = df.filter(F.col(actual).isNotNull())
    agg = d.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("__mse"),
        F.var_pop(y).alias("__var"),
        F.max(F.abs(e)).alias("__maxerr"),
        *[F.avg((F.abs(e) <= k).cast("double")).alias(f"within_{k}") for k in tolerances],
    )
    r2 = (
        F.when(F.col("__var") > 0, F.lit(1.0) - F.col("__mse") / F.col("__var"))
        .when(F.col("__maxerr") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(*group, "rows", "mae", F.sqrt("__mse").alias("rmse"), r2.alias("r2"), *[f"within_{k}" for k in tolerances])
