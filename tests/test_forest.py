import math
import random

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from filmfold.ml.forest import Forest, ForestModel


def labelled(spark, rows):
    return spark.createDataFrame([(i, v, float(y)) for i, (v, y) in enumerate(rows)], ["id", "features", "label"])


def test_few_of_very_many_features(spark):
    size = 200_000_000  # a number for each of them in each row would be 48 GB
    rows = labelled(spark, [(Vectors.sparse(size, {i: 1.0, size - 1: 0.5}), i % 3 == 0) for i in range(60)])
    model = Forest(trees=30, depth=4, seed=1).fit(rows)
    shares = model.transform(rows).select(vector_to_array("probability")).collect()
    assert len(shares) == 60 and all(math.isclose(sum(s[0]), 1) and abs(s[0][1] - 1 / 3) < 0.1 for s in shares)


def test_the_same_forest_however_rows_are_spread(spark, tmp_path):
    random.seed(5)
    made = [{j: random.choice([-2.0, 0.5, 1.0, 3.0]) for j in random.sample(range(12), 4)} for _ in range(300)]
    rows = labelled(spark, [(Vectors.sparse(12, m), (m.get(3, 0) > 0) + (m.get(7, 0) < 0)) for m in made])
    one, many = (Forest(trees=10, depth=5, seed=2).fit(rows.repartition(n)) for n in (1, 7))
    one.save(str(tmp_path / "forest"))
    again = ForestModel.load(str(tmp_path / "forest"))
    told = [{r["id"]: (r["probability"], r["prediction"]) for r in m.transform(rows).collect()} for m in (one, many, again)]
    assert told[0] == told[1] == told[2] and {p for _, p in told[0].values()} == {0.0, 1.0, 2.0}


def test_the_first_split_is_the_purest(spark):
    random.seed(7)
    values = [random.choice([-3.0, -1.0, 0.0, 0.25, 2.0, 5.0]) for _ in range(200)]
    labels = [int(v > 0 or random.random() < 0.2) for v in values]
    rows = labelled(spark, [(Vectors.dense([v]), y) for v, y in zip(values, labels, strict=True)])
    model = Forest(trees=8, depth=1, seed=3).fit(rows)
    told = {r["features"][0]: r["prediction"] for r in model.transform(rows).collect()}
    assert told == {v: float(v > 0) for v in set(values)}
    assert (model.feature[:, 0] == 0).all() and np.array_equal(model.counts[:, 0], model.counts[:, 1] + model.counts[:, 2])
