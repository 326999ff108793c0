"""Score movies with saved models: load transforms and classifiers from a store and apply them, fitting nothing."""

from __future__ import annotations

from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.ml import train as MT
from filmfold.ml.forest import ForestModel
from filmfold.ml.transform import FeatureTransform
from filmfold.operators.features import TIER_LABELS
from filmfold.plans.catalogue import Catalogue
from filmfold.plans.learn import ENGAGEMENT, GENRE, REVENUE_TIER, Learning, predicted_genres, scored
from filmfold.plans.store import LayerStore

SCORES = "scores"


def engagement_scores(movies: DataFrame, folder: str) -> DataFrame:
    """``id`` and each saved engagement model's probability of high engagement."""
    spark = movies.sparkSession
    rows = FeatureTransform.load(spark, f"{folder}/features").transform(movies).select("id", "features")
    rows = scored(rows, LogisticRegressionModel.load(f"{folder}/logreg"), "_logreg")
    rows = ForestModel.load(f"{folder}/forest").transform(rows, "_probability_forest", "_class_forest")
    rows = scored(rows, LinearSVCModel.load(f"{folder}/svm"), "_svm")
    a, b = spark.read.parquet(f"{folder}/platt").first()
    high = lambda column: vector_to_array(F.col(column))[1]
    return rows.select(
        "id",
        high("_probability_logreg").alias("logreg_score"),
        high("_probability_forest").alias("forest_score"),
        MT.platt_probability(high("_raw_svm"), a, b).alias("svm_score"),
    )


def genre_predictions(movies: DataFrame, folder: str) -> DataFrame:
    """``id`` and the names of the genres that the saved models predict, in byte order."""
    spark = movies.sparkSession
    classes = spark.read.parquet(f"{folder}/classes").orderBy("index").collect()  # a row for each genre name
    load = lambda c: LogisticRegressionModel.load(f"{folder}/class_{c['index']:03d}")
    models = [(c["kind"], load(c) if c["kind"] == "model" else c["constant"]) for c in classes]
    rows = FeatureTransform.load(spark, f"{folder}/features").transform(movies, "text_no_genres")
    told = predicted_genres(rows, [c["genre"] for c in classes], models)
    chosen = F.filter(F.arrays_zip("classes", "predicted"), lambda g: g["predicted"] == 1)
    return told.select("id", F.transform(chosen, lambda g: g["classes"]).alias("predicted_genres"))


def tier_predictions(movies: DataFrame, folder: str) -> DataFrame:
    """``id`` and the revenue tier that the saved forest predicts."""
    rows = FeatureTransform.load(movies.sparkSession, f"{folder}/features").transform(movies).select("id", "features")
    rows = ForestModel.load(f"{folder}/forest").transform(rows)
    return rows.select("id", _named(F.col("prediction")).alias("predicted_tier"))


def _named(tier: Column) -> Column:
    return F.array(*[F.lit(name) for name in TIER_LABELS])[tier.cast("int")]


def score_catalogue(catalogue: Catalogue, store: LayerStore) -> DataFrame:
    """Score every gold movie with the store's models and write the scores; kinds of models it lacks are trained and saved first."""
    learning = Learning(catalogue, store)
    train = {ENGAGEMENT: learning.save_engagement, GENRE: learning.save_genre, REVENUE_TIER: learning.save_revenue_tier}
    saved = {kind: store.current(kind) or fit() for kind, fit in train.items()}
    movies = learning.inputs
    scores = (
        movies.select("id", "is_test")
        .join(engagement_scores(movies, saved[ENGAGEMENT]), "id")
        .join(genre_predictions(movies, saved[GENRE]), "id")
        .join(tier_predictions(movies, saved[REVENUE_TIER]), "id")
    )
    store.publish(SCORES, {"movies": scores})
    return store.read(SCORES, "movies")
