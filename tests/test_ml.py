import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from filmfold.ml import features as MF
from filmfold.ml import labels as ML
from filmfold.ml import metrics as MM
from filmfold.ml import train as MT
from filmfold.ml.transform import FeatureTransform
from filmfold.operators.features import TIER_LABELS


def test_standardize(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 1), (2, 2.0, 2.0, 2), (3, 3.0, 3.0, 3)], "id bigint, runtime double, popularity double, release_year bigint")
    out = {r["id"]: r["runtime_z"] for r in MF.standardize_numerics(df).collect()}
    assert math.isclose(out[1], -1.224745, abs_tol=1e-6) and out[2] == 0.0 and math.isclose(out[3], 1.224745, abs_tol=1e-6)


def test_engagement_threshold(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 12)] + [(99, None)], "id bigint, vote_count double")
    out = {r["id"]: r for r in ML.engagement_label(df).collect()}
    assert out[1]["threshold"] == 8.0
    assert [i for i, r in out.items() if r["label"] == 1] == [9, 10, 11] and out[99]["label"] == 0


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "id bigint, label int")
    w = {r["label"]: r["weight"] for r in ML.balanced_weights(df, "label", k=2).collect()}
    assert math.isclose(w[0], 0.6666666, abs_tol=1e-6) and w[1] == 2.0


def test_binary_metrics_and_auc(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.4), (0, 0, 0.1)], "label int, prediction int, score double")
    cm = {(r["label"], r["prediction"]): r["n"] for r in MM.confusion_matrix(df).collect()}
    assert cm == {(1, 1): 1, (1, 0): 1, (0, 0): 2, (0, 1): 0}
    m = MM.binary_metrics(df).first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 1.0, 0.5) and math.isclose(m["f1"], 2 / 3)
    a = MM.roc_auc(df).first()
    assert (a["n_pos"], a["n_neg"], a["auc"]) == (2, 2, 0.875)


def test_auc_brute_force(spark):
    import random

    random.seed(3)
    rows = [(random.randint(0, 1), 0, float(random.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, prediction int, score double")
    pos = [s for l, _, s in rows if l == 1]
    neg = [s for l, _, s in rows if l == 0]
    u = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert math.isclose(MM.roc_auc(df).first()["auc"], u / (len(pos) * len(neg)), rel_tol=1e-12)


def test_weighted_and_report(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (2, 1)], "label int, prediction int")
    w = MM.weighted_metrics(df).first()
    assert w["accuracy"] == 0.5
    # class 0: p 1, r .5, f1 2/3, support 2; class 1: p 1/3, r 1; class 2: 0 -> weighted
    assert math.isclose(w["precision"], (2 * 1.0 + 1 * (1 / 3) + 0) / 4)
    rep = {r["row_label"]: r for r in MM.classification_report(df).collect()}
    assert set(rep) == {"0", "1", "2", "accuracy", "macro avg", "weighted avg"}
    assert rep["accuracy"]["f1"] == 0.5 and rep["accuracy"]["support"] == 4 and rep["accuracy"]["precision"] is None


def test_tfidf_norm_and_idf(spark):
    docs = spark.createDataFrame([(1, "Le chat le CHIEN"), (2, "chat x"), (3, "")], "id bigint, search_text string")
    out = MF.tfidf_vectors(docs).collect()
    by = {}
    for r in out:
        by.setdefault(r["id"], {})[r["term"]] = r["weight"]
    assert set(by) == {1, 2} and set(by[1]) == {"le", "chat", "chien"} and set(by[2]) == {"chat"}
    assert math.isclose(sum(w * w for w in by[1].values()), 1.0)
    idf_le = math.log(4 / 2) + 1
    idf_chat = math.log(4 / 3) + 1
    assert math.isclose(by[1]["le"] / by[1]["chat"], 2 * idf_le / idf_chat)


def test_split_is_stable(spark):
    df = spark.range(1000).select("id")
    a = {r["id"]: r["is_test"] for r in MF.train_test_split(df).collect()}
    b = {r["id"]: r["is_test"] for r in MF.train_test_split(df.repartition(7)).collect()}
    assert a == b and 150 < sum(a.values()) < 250


def test_features_stand_at_their_terms_and_after_them(spark):
    schema = "id bigint, search_text string, runtime double, popularity double, release_year bigint"
    movies = spark.createDataFrame([(1, "war space", 80.0, 1.0, None), (2, "war", 120.0, 1.0, None)], schema)
    found = {(r["id"], r["feature_index"]): r["value"] for r in MF.model_features(movies).collect()}
    # "war" is in both texts and comes first; popularity and year do not vary, so their scores are 0 and left out.
    assert set(found) == {(1, 0), (1, 1), (1, 2), (2, 0), (2, 2)}
    assert found[2, 0] == 1.0 and (found[1, 2], found[2, 2]) == (-1.0, 1.0)
    assert math.isclose(found[1, 1] / found[1, 0], math.log(3 / 2) + 1)


def test_genre_classes_of_each_movie(spark):
    movies = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    genres = spark.createDataFrame([(1, "b"), (1, "é"), (1, "b"), (2, "Z"), (2, None), (9, "x")], "movie_id bigint, genre_name string")
    found = {r["id"]: (r["classes"], r["labels"]) for r in ML.genre_multi_hot(movies, genres).collect()}
    names = ["Z", "b", "x", "é"]
    assert found == {1: (names, [0, 1, 0, 1]), 2: (names, [1, 0, 0, 0]), 3: (names, [0, 0, 0, 0])}
    assert [r["labels"] for r in ML.genre_multi_hot(movies, genres.limit(0)).collect()] == [[], [], []]


def test_tier_labels_and_shares_of_labels(spark):
    movies = spark.createDataFrame(list(enumerate(TIER_LABELS)), "id bigint, revenue_tier string")
    tiers = ML.revenue_tier_label(movies)
    assert {r["revenue_tier"]: r["label"] for r in tiers.collect()} == {t: i for i, t in enumerate(TIER_LABELS)}
    engagement = spark.createDataFrame([(1,), (0,), (0,), (0,)], "label int")
    found = {(r["task"], r["label"]): (r["n"], r["share"]) for r in ML.label_distribution(engagement, tiers).collect()}
    assert found == {("engagement", 0): (3, 0.75), ("engagement", 1): (1, 0.25)} | {("revenue_tier", i): (1, 0.2) for i in range(5)}


def test_f1_over_several_genres(spark):
    told = [(1, "a", 1, 1), (2, "a", 1, 0), (3, "a", 0, 1), (1, "b", 1, 1), (2, "b", 0, 0), (1, "c", 0, 0)]
    found = {r["label"]: tuple(r)[1:] for r in MM.multilabel_f1(spark.createDataFrame(told, "id int, genre string, actual int, predicted int")).collect()}
    assert found["a"] == (1, 1, 1, 0.5) and found["b"] == (1, 0, 0, 1.0) and found["c"] == (0, 0, 0, 0.0)
    assert found["macro"] == (2, 1, 1, 0.5) and found["micro"][:3] == (2, 1, 1)
    assert math.isclose(found["micro"][3], 4 / 6)


def test_models_side_by_side(spark):
    told = [("x", 1, 1, 0.9), ("x", 0, 0, 0.1), ("x", 0, 1, 0.6), ("y", 1, 0, 0.2), ("y", 0, 0, 0.3)]
    found = {r["model"]: r for r in MM.model_comparison(spark.createDataFrame(told, "model string, label int, prediction int, score double")).collect()}
    x, y = found["x"], found["y"]
    assert (x["precision"], x["recall"], x["auc"]) == (0.5, 1.0, 1.0)
    assert math.isclose(x["accuracy"], 2 / 3) and math.isclose(x["f1"], 2 / 3)
    assert tuple(y)[1:] == (0.5, 0.0, 0.0, 0.0, 0.0)


def test_classifiers_find_the_term_that_decides(spark):
    # Made up: movies whose text has "war" are the engaging ones, three in ten.
    texts = [(i, "war space" if i % 10 < 3 else "love space", 90.0, 1.0, 2000, int(i % 10 < 3)) for i in range(60)]
    movies = spark.createDataFrame(texts, "id bigint, search_text string, runtime double, popularity double, release_year bigint, label int")
    rows = FeatureTransform.fit(movies).transform(movies).withColumn("label", F.col("label").cast("double"))
    train = ML.balanced_weights(rows, "label", k=2).cache()
    for model in (MT.logistic(60), MT.svm(60), MT.forest(trees=20, depth=3)):
        assert model.fit(train).transform(train).filter("prediction != label").count() == 0
    a, b = MT.platt_scaling(train, 60)
    low, high = spark.range(1).select(*[MT.platt_probability(F.lit(m), a, b) for m in (-1.0, 1.0)]).first()
    assert low < 0.5 < high

    hot = rows.withColumn("labels", F.array(F.col("label").cast("int"), F.lit(1), F.lit(0)))
    first, always, never = MT.fit_per_class(hot, ["War", "Film", "None"], 60)
    assert first[0] == "model" and (always, never) == (("constant", 1), ("constant", 0))


@pytest.fixture
def observed_rows(spark):
    """Training rows in a session that has observed a metric."""
    told = Observation()
    spark.range(3).observe(told, F.count(F.lit(1)).alias("n")).collect()
    assert told.get == {"n": 3}
    rows = [(i, Vectors.dense([i % 2, i / 20]), float(i % 2), 1.0) for i in range(20)]
    return spark.createDataFrame(rows, ["id", "features", "label", "weight"]).coalesce(1).cache()


def test_logistic_model_applies_after_an_observed_metric(observed_rows):
    model = MT.fitted(MT.logistic(20), observed_rows)
    assert model.transform(observed_rows).filter("prediction = label").count() == 20


def test_svm_applies_after_an_observed_metric(observed_rows):
    model = MT.fitted(MT.svm(20), observed_rows)
    assert model.transform(observed_rows).filter("prediction = label").count() == 20


def test_margins_are_calibrated_after_an_observed_metric(observed_rows):
    a, b = MT.platt_scaling(observed_rows, 20)
    low, high = observed_rows.sparkSession.range(1).select(*[MT.platt_probability(F.lit(m), a, b) for m in (-1.0, 1.0)]).first()
    assert low < 0.5 < high


def test_forest_applies_after_an_observed_metric(observed_rows):
    model = MT.fitted(MT.forest(trees=5, depth=2), observed_rows)
    assert model.transform(observed_rows).filter("prediction = label").count() == 20


def test_genre_models_apply_after_an_observed_metric(observed_rows):
    ((kind, model),) = MT.fit_per_class(observed_rows.withColumn("labels", F.array(F.col("label").cast("int"))), ["War"], 20)
    assert kind == "model" and model.transform(observed_rows).filter("prediction = label").count() == 20


def test_trees_of_many_rows_grow_in_parallel(spark):
    rows = spark.range(0, 2 * MT.TREE_ROWS + 1, 1, 1)
    spread = MT.spread_for_trees(rows, rows.count())
    assert spread.rdd.getNumPartitions() == 3 and spread.count() == rows.count() == spread.distinct().count()
    assert MT.spread_for_trees(rows, MT.TREE_ROWS).rdd.getNumPartitions() == 1
