import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors

from filmfold.ml import multilabel, train


def test_classes_fitted_together_each_reach_their_own_optimum(spark, monkeypatch):
    monkeypatch.setattr(multilabel, "GROUP_ROWS", 100)  # several tasks, so that gradients are added up
    draw = np.random.default_rng(7)
    x = draw.normal(size=(300, 5)) * (draw.random((300, 5)) < 0.5)
    x[0] = 0  # a row without any feature
    labels = np.stack([x[:, 0] + draw.normal(size=300) > 0, x[:, 1] + draw.normal(size=300) > 1, x[:, 2] > 9], axis=1).astype(int)
    sparse = lambda row: Vectors.sparse(5, [(i, float(v)) for i, v in enumerate(row) if v])
    rows = spark.createDataFrame([(sparse(a), b.tolist()) for a, b in zip(x, labels, strict=True)], ["features", "labels"])
    weights = {0: (1.0, 1.0), 1: (0.5, 3.0)}  # the third class isn't asked for
    found = multilabel.fit_classes(rows, weights, 1.0, 1e-8, 100)
    assert set(found) == {0, 1}
    for k, (outside, inside) in weights.items():
        slopes, intercept = found[k][:-1].astype(float), float(found[k][-1])
        off = np.where(labels[:, k] == 1, inside, outside) * (1 / (1 + np.exp(-x @ slopes - intercept)) - labels[:, k])
        # At the optimum the loss has no slope in any direction.
        assert np.abs(x.T @ off + slopes).max() < 0.02 and abs(off.sum()) < 0.02


def test_models_of_classes_fitted_together_can_be_saved(spark, tmp_path):
    rows = spark.createDataFrame([(Vectors.dense([i % 2, i / 20]), [i % 2, 1 - i % 2]) for i in range(20)], ["features", "labels"])
    for i, (kind, model) in enumerate(train.fit_per_class(rows, ["odd", "even"], 20)):
        model.save(str(tmp_path / f"class-{i}"))
        told = LogisticRegressionModel.load(str(tmp_path / f"class-{i}")).transform(rows)
        assert kind == "model" and told.filter(f"prediction = labels[{i}]").count() == 20
