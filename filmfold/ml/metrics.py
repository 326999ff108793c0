"""Evaluation as aggregations over a predictions table.

Every metric is a ``groupBy`` over (label, prediction) or per-score counts.
The area under the ROC curve is the rank-sum statistic: scores are reduced to
distinct values with their class counts, and the negatives below each score
come from a distributed prefix sum, so no task holds all scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.ordering import with_running_sum


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_matrix(pred: DataFrame, classes: list[int] = (0, 1)) -> DataFrame:
    """(label, prediction, n) for every pair of classes, zero cells included."""
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def binary_counts(pred: DataFrame) -> DataFrame:
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )


def _binary_from_counts(c: DataFrame, *keep: str) -> DataFrame:
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    with_pr = c.select(*keep, _safe_div(F.col("correct"), F.col("rows")).alias("accuracy"), precision.alias("precision"), recall.alias("recall"))
    f1 = _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select(*keep, "accuracy", "precision", "recall", f1.alias("f1"))


def binary_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    return _binary_from_counts(binary_counts(pred))


def roc_auc(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """(n_pos, n_neg, auc): the share of positive-negative pairs ordered correctly, ties counting half."""
    per_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    below = with_running_sum(per_score, [F.col("s")], {"neg_below": "neg"})
    pairs = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    agg = below.agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(pairs).alias("_u")
    )
    return agg.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def multilabel_f1(long_pred: DataFrame) -> DataFrame:
    """From (id, genre, actual, predicted): per-class tp/fp/fn/f1, plus 'macro' and 'micro' rows."""
    per = long_pred.groupBy(F.col("genre").alias("label")).agg(
        F.count_if((F.col("actual") == 1) & (F.col("predicted") == 1)).cast("bigint").alias("tp"),
        F.count_if((F.col("actual") == 0) & (F.col("predicted") == 1)).cast("bigint").alias("fp"),
        F.count_if((F.col("actual") == 1) & (F.col("predicted") == 0)).cast("bigint").alias("fn"),
    )
    f1 = _safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    per = per.withColumn("f1", f1)
    sums = per.agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"), F.avg("f1").alias("macro_f1")
    )
    macro = sums.select(F.lit("macro").alias("label"), "tp", "fp", "fn", F.coalesce("macro_f1", F.lit(0.0)).alias("f1"))
    micro = sums.select(F.lit("micro").alias("label"), "tp", "fp", "fn", f1.alias("f1"))
    return reduce(DataFrame.unionByName, [per, macro, micro]).select(
        "label", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"), F.col("fn").cast("bigint"), "f1"
    )


def per_class(pred: DataFrame) -> DataFrame:
    """(class, precision, recall, f1, support) for every class present as label or prediction."""
    lab = pred.groupBy(F.col("label").alias("cls")).agg(F.count(F.lit(1)).alias("support"))
    prd = pred.groupBy(F.col("prediction").alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    hit = pred.filter(F.col("label") == F.col("prediction")).groupBy(F.col("label").alias("cls")).agg(
        F.count(F.lit(1)).alias("tp")
    )
    x = lab.join(prd, "cls", "full").join(hit, "cls", "left").fillna(0, ["support", "predicted", "tp"])
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("support"))
    x = x.select("cls", p.alias("precision"), r.alias("recall"), F.col("support").cast("bigint"), F.col("tp").cast("bigint"))
    return x.withColumn(
        "f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def _summary(pc: DataFrame) -> DataFrame:
    """One row: accuracy, macro and support-weighted means, total support (class tp sum to the hits)."""
    return pc.agg(
        _safe_div(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.sum("support").cast("bigint").alias("support"),
        *[F.avg(m).alias(f"m_{m}") for m in ("precision", "recall", "f1")],
        *[_safe_div(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(f"w_{m}") for m in ("precision", "recall", "f1")],
    )


def weighted_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    s = _summary(per_class(pred))
    return s.select(
        "accuracy", F.col("w_precision").alias("precision"), F.col("w_recall").alias("recall"), F.col("w_f1").alias("f1")
    )


def classification_report(pred: DataFrame) -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' and 'weighted avg'."""
    pc = per_class(pred)
    rows = pc.select(F.col("cls").cast("string").alias("row_label"), "precision", "recall", "f1", "support")
    s = _summary(pc)
    accuracy = s.select(
        F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"), "support",
    )
    macro = s.select(
        F.lit("macro avg").alias("row_label"), F.col("m_precision").alias("precision"),
        F.col("m_recall").alias("recall"), F.col("m_f1").alias("f1"), "support",
    )
    weighted = s.select(
        F.lit("weighted avg").alias("row_label"), F.col("w_precision").alias("precision"),
        F.col("w_recall").alias("recall"), F.col("w_f1").alias("f1"), "support",
    )
    return reduce(DataFrame.unionByName, [rows, accuracy, macro, weighted])


def model_comparison(pred: DataFrame) -> DataFrame:
    """From (model, label, prediction, score): one row of accuracy, precision, recall, f1 and auc per model."""
    models = [r[0] for r in pred.select("model").distinct().orderBy("model").collect()]  # a handful of names
    counts = pred.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    )
    binary = _binary_from_counts(counts, "model")
    aucs = reduce(
        DataFrame.unionByName,
        [roc_auc(pred.filter(F.col("model") == m)).select(F.lit(m).alias("model"), "auc") for m in models],
    )
    return binary.join(aucs, "model").select("model", "accuracy", "precision", "recall", "f1", "auc")
