"""Classifiers on the sparse feature vectors (pyspark.ml).

Each fit is a series of distributed aggregations over the cached training
rows.  MLlib averages the loss over (weighted) rows, so an L2 penalty written
as C on the summed loss becomes ``regParam = 1 / (C * n)``.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.hashing import seeded_hash
from filmfold.ml.forest import Forest
from filmfold.ml.multilabel import fit_classes
from filmfold.session import fresh_folder, work_root

C = 1.0
MAX_ITER = 500
# Stopping tolerances of the usual single-machine solvers: 1e-4 (logistic), 1e-3 (SVM).
LOGISTIC_TOL = 1e-4
SVM_TOL = 1e-3
SETTLED = 1e-6  # of the loss: a genre's fit ends when its next step promises less
TREES = 200
DEPTH = 10
SEED = 42
PLATT_FOLDS = 3
TREE_ROWS = 4_000  # in a partition that trees grow on


class _WithoutSummary:
    """An estimator whose models are read back from their saved form, which leaves out the training summary.

    The summary of a two-class model holds the session.  Tasks get the model whole, and a session that has ever observed a
    metric can't be sent to them.
    """

    def _fit(self, rows: DataFrame) -> Model:
        folder = fresh_folder(work_root(rows.sparkSession), "fitted")
        model = super()._fit(rows)
        model.save(folder)
        return type(model).load(folder)


class _Logistic(_WithoutSummary, LogisticRegression):
    pass


class _Svm(_WithoutSummary, LinearSVC):
    pass


def logistic(n_train: int, weight_col: str | None = "weight", label_col: str = "label") -> LogisticRegression:
    lr = _Logistic(
        featuresCol="features", labelCol=label_col, maxIter=MAX_ITER, regParam=1.0 / (C * max(n_train, 1)),
        elasticNetParam=0.0, standardization=False, family="binomial", tol=LOGISTIC_TOL,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def forest(trees: int = TREES, depth: int = DEPTH) -> Forest:
    return Forest(trees, depth, SEED)


def spread_for_trees(train: DataFrame, n_train: int) -> DataFrame:
    """The rows in smaller partitions: each pass of a forest takes long on many rows, where those of linear models are short."""
    parts = -(-n_train // TREE_ROWS)
    return train.repartition(parts, "id").sortWithinPartitions("id") if parts > 1 else train


def svm(n_train: int, weight_col: str = "weight") -> LinearSVC:
    return _Svm(
        featuresCol="features", labelCol="label", regParam=1.0 / (C * max(n_train, 1)), standardization=False,
        weightCol=weight_col, maxIter=MAX_ITER, tol=SVM_TOL,
    )


def fitted(estimator: Estimator, rows: DataFrame) -> Model:
    return estimator.fit(rows)


def positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def svm_margin() -> Column:
    return vector_to_array(F.col("rawPrediction"))[1]


def platt_scaling(train: DataFrame, n_train: int) -> tuple[float, float]:
    """(A, B) of p = 1 / (1 + exp(A f + B)), fitted on out-of-fold SVM margins of the training rows.

    Each training row's margin comes from an SVM fitted on the other folds, so
    the calibration never sees a margin of a row the SVM was fitted on.
    """
    fold = (seeded_hash(F.col("id"), SEED + 1) % PLATT_FOLDS).cast("int")
    tagged = train.withColumn("_fold", fold)
    parts = []
    for k in range(PLATT_FOLDS):
        fit_rows = tagged.filter(F.col("_fold") != k)
        held = tagged.filter(F.col("_fold") == k)
        model = fitted(svm(n_train), fit_rows)
        parts.append(model.transform(held).select("label", svm_margin().alias("margin")))
    margins = parts[0]
    for p in parts[1:]:
        margins = margins.unionByName(p)
    assembled = VectorAssembler(inputCols=["margin"], outputCol="features").transform(margins)
    cal = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100, standardization=False).fit(assembled)
    w = float(cal.coefficients[0])
    b = float(cal.intercept)
    return -w, -b


def platt_probability(margin: Column, a: float, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))


def fit_per_class(train: DataFrame, classes: list[str], n_train: int) -> list:
    """One balanced logistic regression per class; a class with one label value gets that constant."""
    counts = train.agg(*[F.sum(F.col("labels")[i]).alias(f"c{i}") for i in range(len(classes))]).first() if classes else []

    constants, weights = {}, {}
    for i in range(len(classes)):
        pos = int(counts[f"c{i}"] or 0)
        if pos in (0, n_train):
            constants[i] = int(pos > 0)
        else:
            weights[i] = n_train / (2.0 * (n_train - pos)), n_train / (2.0 * pos)
    found = fit_classes(train, weights, 1.0 / C, SETTLED, MAX_ITER) if weights else {}
    return [("constant", constants[i]) if i in constants else ("model", _logistic_model(found[i])) for i in range(len(classes))]


def _logistic_model(coefficients: np.ndarray) -> LogisticRegressionModel:
    """A two-class model with these coefficients, the last of which is the intercept."""
    vector = _py2java(SparkContext._active_spark_context, Vectors.dense(coefficients[:-1].astype(float)))
    name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java = JavaWrapper._new_java_obj(name, f"logreg_{uuid.uuid4().hex[:12]}", vector, float(coefficients[-1]))
    return LogisticRegressionModel(java)
