"""Model jobs over the gold catalogue: engagement, genres and revenue tier.

The labelled frame (id, text, numerics, labels, split flag) is built once per
job and materialised; the feature transform is fitted on training rows only
and applied to all rows, and every fit reads the cached featurised rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.ml import features as MF
from filmfold.ml import labels as ML
from filmfold.ml import metrics as MM
from filmfold.ml import train as MT
from filmfold.ml.transform import FeatureTransform
from filmfold.functions.quantiles import column_quantiles
from filmfold.operators.features import with_entity_text
from filmfold.plans.catalogue import Catalogue
from filmfold.plans.store import LayerStore
from filmfold.session import fresh_folder, materialize, work_root

ENGAGEMENT = "models-engagement"
GENRE = "models-genre"
REVENUE_TIER = "models-revenue-tier"
ROWS_PER_PARTITION = 100_000


class Learning:
    """Labelled and featurised frames of one catalogue, built once and shared by the model jobs."""

    def __init__(self, catalogue: Catalogue, store: LayerStore | None = None) -> None:
        self.cat = catalogue
        self.spark = catalogue.spark
        self.store = store or LayerStore(self.spark, fresh_folder(work_root(self.spark), "models"))

    # -------------------------------------------------------------- rows
    @cached_property
    def inputs(self) -> DataFrame:
        """Per movie its split flag and all that a model reads of it."""
        named = with_entity_text(self.cat.gold_movies, self.cat.children["genres"], self.cat.children["keywords"])
        without = MF.text_without_genres("keywords_text").alias("text_no_genres")
        return materialize(named.select("id", MF.is_test(), "search_text", without, *MF.NUMERIC_FEATURES))

    @cached_property
    def labelled(self) -> DataFrame:
        gold = self.cat.gold_movies
        eng = ML.engagement_label(gold.select("id", "vote_count", "revenue_tier")).select("id", F.col("label").alias("engagement"))
        tier = gold.select("id", ML.tier_ordinal("revenue_tier").alias("tier"))
        hot = ML.genre_multi_hot(gold, self.cat.children["genres"], self.classes).select("id", "labels")
        return materialize(self.inputs.join(eng, "id").join(tier, "id").join(hot, "id"))

    @cached_property
    def classes(self) -> list[str]:
        return ML.genre_classes(self.cat.children["genres"])

    @property
    def train_rows(self) -> DataFrame:
        return self.labelled.filter(~F.col("is_test"))

    @property
    def test_rows(self) -> DataFrame:
        return self.labelled.filter(F.col("is_test"))

    def featurised(self, text_col: str = "search_text") -> tuple[FeatureTransform, DataFrame]:
        """(fitted transform, labelled rows with features), with the transform fitted on training rows."""
        if text_col not in self._featurised:
            model = FeatureTransform.fit(self.train_rows, text_col)
            rows = model.transform(self.labelled, text_col).drop("search_text", "text_no_genres")
            # Iterative fits run one job per iteration: size partitions to the rows, not the cluster.
            parts = max(1, -(-self.labelled.count() // ROWS_PER_PARTITION))
            self._featurised[text_col] = model, materialize(rows.repartition(parts, "id").sortWithinPartitions("id"))
        return self._featurised[text_col]

    @cached_property
    def _featurised(self) -> dict[str, tuple[FeatureTransform, DataFrame]]:
        return {}

    # -------------------------------------------------------------- engagement
    @cached_property
    def _engagement_train(self) -> tuple[DataFrame, int]:
        _, frame = self.featurised()
        train = frame.filter(~F.col("is_test")).withColumn("label", F.col("engagement").cast("double"))
        weighted = materialize(ML.balanced_weights(train, "label", k=2))
        return weighted, weighted.count()

    def _engagement_test(self) -> DataFrame:
        _, frame = self.featurised()
        return frame.filter(F.col("is_test")).withColumn("label", F.col("engagement").cast("double"))

    @cached_property
    def logreg(self):
        train, n = self._engagement_train
        return MT.fitted(MT.logistic(n), train)

    @cached_property
    def forest(self):
        train, n = self._engagement_train
        return MT.forest().fit(MT.spread_for_trees(train, n))

    @cached_property
    def svm(self):
        train, n = self._engagement_train
        return MT.fitted(MT.svm(n), train)

    @cached_property
    def platt(self) -> tuple[float, float]:
        train, n = self._engagement_train
        return MT.platt_scaling(train, n)

    def engagement_logreg(self) -> DataFrame:
        p = self.logreg.transform(self._engagement_test())
        prob = MT.positive_probability()
        return p.select("id", prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))

    def engagement_forest(self) -> DataFrame:
        p = self.forest.transform(self._engagement_test())
        prob = MT.positive_probability()
        return p.select("id", prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))

    def engagement_svm(self) -> DataFrame:
        p = self.svm.transform(self._engagement_test())
        m = MT.svm_margin()
        return p.select("id", m.alias("margin"), (m > 0).cast("int").alias("prediction"))

    def svm_probability(self) -> DataFrame:
        a, b = self.platt
        return self.engagement_svm().select("id", "margin", MT.platt_probability(F.col("margin"), a, b).alias("probability"))

    def engagement_predictions(self) -> DataFrame:
        lr = self.engagement_logreg().select("id", F.lit("logreg").alias("model"), "prediction", F.col("probability").alias("score"))
        rf = self.engagement_forest().select("id", F.lit("forest").alias("model"), "prediction", F.col("probability").alias("score"))
        sv = self.svm_probability().join(self.engagement_svm().select("id", "prediction"), "id").select(
            "id", F.lit("svm").alias("model"), "prediction", F.col("probability").alias("score")
        )
        return lr.unionByName(rf).unionByName(sv)

    # -------------------------------------------------------------- genres
    @cached_property
    def genre_models(self) -> list:
        _, frame = self.featurised("text_no_genres")
        train = materialize(frame.filter(~F.col("is_test")))
        return MT.fit_per_class(train, self.classes, train.count())

    def genre_classifier(self) -> DataFrame:
        _, frame = self.featurised("text_no_genres")
        return predicted_genres(frame.filter(F.col("is_test")), self.classes, self.genre_models)

    def genre_long(self) -> DataFrame:
        pred = self.genre_classifier()
        actual = self.test_rows.select("id", "labels")
        both = pred.join(actual, "id")
        z = F.arrays_zip(F.col("classes"), F.col("labels"), F.col("predicted"))
        return both.select("id", F.explode(z).alias("z")).select(
            "id", F.col("z.classes").alias("genre"), F.col("z.labels").alias("actual"), F.col("z.predicted").alias("predicted")
        )

    # -------------------------------------------------------------- revenue tier
    @cached_property
    def tier_forest(self):
        _, frame = self.featurised()
        train = frame.filter(~F.col("is_test")).withColumn("label", F.col("tier").cast("double"))
        return MT.forest().fit(MT.spread_for_trees(train, train.count()))

    def revenue_tier_classifier(self) -> DataFrame:
        _, frame = self.featurised()
        p = self.tier_forest.transform(frame.filter(F.col("is_test")))
        return p.select("id", F.col("prediction").cast("int").alias("prediction"))

    def revenue_tier_predictions(self) -> DataFrame:
        return self.revenue_tier_classifier().join(self.test_rows.select("id", F.col("tier").alias("label")), "id").select(
            "id", "label", "prediction"
        )

    # -------------------------------------------------------------- saving
    def save_engagement(self) -> str:
        out = self.store.new_folder(ENGAGEMENT)
        feat, _ = self.featurised()
        feat.save(f"{out}/features")
        self.logreg.save(f"{out}/logreg")
        self.forest.save(f"{out}/forest")
        self.svm.save(f"{out}/svm")
        pred = self.engagement_predictions().join(self.test_rows.select("id", F.col("engagement").alias("label")), "id")
        tables = {f"confusion_{m}": MM.confusion_matrix(pred.filter(F.col("model") == m)) for m in ("logreg", "forest", "svm")}
        tables["platt"] = self.spark.createDataFrame([self.platt], "a double, b double")
        self.store.write_tables(out, {"model_comparison": MM.model_comparison(pred), **tables})
        self.store.commit(ENGAGEMENT, out)
        return out

    def save_genre(self) -> str:
        out = self.store.new_folder(GENRE)
        feat, _ = self.featurised("text_no_genres")
        feat.save(f"{out}/features")
        rows = []
        for i, (name, (kind, m)) in enumerate(zip(self.classes, self.genre_models, strict=True)):
            if kind == "model":
                m.save(f"{out}/class_{i:03d}")
            rows.append((i, name, kind, m if kind == "constant" else None))
        classes = self.spark.createDataFrame(rows, "index int, genre string, kind string, constant int")
        self.store.write_tables(out, {"classes": classes, "multilabel_f1": MM.multilabel_f1(self.genre_long())})
        self.store.commit(GENRE, out)
        return out

    def save_revenue_tier(self) -> str:
        out = self.store.new_folder(REVENUE_TIER)
        feat, _ = self.featurised()
        feat.save(f"{out}/features")
        self.tier_forest.save(f"{out}/forest")
        pred = self.revenue_tier_predictions()
        gold = self.cat.gold_movies
        tables = {
            "confusion": MM.confusion_matrix(pred, classes=list(range(5))),
            "weighted_metrics": MM.weighted_metrics(pred),
            "classification_report": MM.classification_report(pred),
            "label_distribution": ML.label_distribution(ML.engagement_label(gold), ML.revenue_tier_label(gold)),
        }
        self.store.write_tables(out, tables)
        self.store.commit(REVENUE_TIER, out)
        return out


def predicted_genres(rows: DataFrame, classes: list[str], models: list) -> DataFrame:
    """``id, classes, predicted``: for each class whether its own model takes the movie for a member."""
    out, cols = rows.select("id", "features"), []
    # Each model adds its own output column to the same frame: one linear plan, no joins.
    for i, (kind, m) in enumerate(models):
        if kind == "constant":
            cols.append(F.lit(m).cast("int"))
            continue
        out = scored(out, m, f"_{i}").drop(f"_raw_{i}", f"_class_{i}")
        cols.append((vector_to_array(F.col(f"_probability_{i}"))[1] > 0.5).cast("int"))
    names = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    return out.select("id", names.alias("classes"), (F.array(*cols) if cols else F.array().cast("array<int>")).alias("predicted"))


def scored(rows: DataFrame, model, suffix: str) -> DataFrame:
    """``rows`` with a classifier's output in columns of its own: ``_raw``, ``_class`` and, if it has one, ``_probability``."""
    scorer = model.copy().setRawPredictionCol(f"_raw{suffix}").setPredictionCol(f"_class{suffix}")
    if scorer.hasParam("probabilityCol"):
        scorer.setProbabilityCol(f"_probability{suffix}")
    return scorer.transform(rows)


# ------------------------------------------------------------------ rule-based predictions


def rule_predictions(cat: Catalogue) -> DataFrame:
    """Test rows with the engagement label and three rule-based scores and predictions."""
    gold = cat.gold_movies
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("popularity", "vote_average", "runtime")}
    median = column_quantiles(gold, {c: filled[c] for c in ("popularity", "runtime")}, [0.5])
    mean_rating = gold.agg(F.avg(filled["vote_average"])).first()[0]
    eng = ML.engagement_label(gold).select("id", "label")
    split = MF.train_test_split(gold)
    rows = gold.join(eng, "id").join(split, "id").filter(F.col("is_test"))
    parts = []
    for model, col, thr in (
        ("popularity", "popularity", median["popularity"][0]),
        ("rating", "vote_average", mean_rating),
        ("runtime", "runtime", median["runtime"][0]),
    ):
        score = filled[col]
        parts.append(
            rows.select(
                "id", F.lit(model).alias("model"), "label",
                (score > F.lit(thr)).cast("int").alias("prediction"), score.alias("score"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rule_genre_predictions(cat: Catalogue) -> DataFrame:
    """(id, genre, actual, predicted) on test rows: predict the first genre row's class and 'Drame'."""
    gold = cat.gold_movies
    genres = cat.children["genres"]
    classes = ML.genre_classes(genres)
    hot = ML.genre_multi_hot(gold, genres, classes)
    split = MF.train_test_split(gold)
    first = genres.filter((F.col("pos") == 1) & F.col("genre_name").isNotNull()).select(
        F.col("movie_id").alias("id"), F.col("genre_name").alias("_first")
    )
    rows = hot.join(split, "id").filter(F.col("is_test")).join(first, "id", "left")
    z = F.arrays_zip(F.col("classes"), F.col("labels"))
    ex = rows.select("id", "_first", F.explode(z).alias("z"))
    predicted = ((F.col("z.classes") == F.col("_first")) | (F.col("z.classes") == F.lit("Drame")))
    return ex.select(
        "id", F.col("z.classes").alias("genre"), F.col("z.labels").alias("actual"),
        F.coalesce(predicted, F.lit(False)).cast("int").alias("predicted"),
    )


def rule_tier_predictions(cat: Catalogue) -> DataFrame:
    """(id, label, prediction) on test rows: revenue tier ordinal against the budget tier ordinal."""
    gold = cat.gold_movies
    split = MF.train_test_split(gold)
    rows = gold.join(split, "id").filter(F.col("is_test"))
    return rows.select("id", ML.tier_ordinal("revenue_tier").alias("label"), ML.tier_ordinal("budget_tier").alias("prediction"))
