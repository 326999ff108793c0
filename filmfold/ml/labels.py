"""Training targets and class weights derived from the gold catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.quantiles import column_quantiles
from filmfold.operators.features import TIER_LABELS

ENGAGEMENT_QUANTILE = 0.7


def engagement_label(movies: DataFrame, approx: bool = False) -> DataFrame:
    """(id, vote_count, threshold, label): 1 when vote_count is strictly above its 70th percentile."""
    (threshold,) = column_quantiles(movies, {"votes": "vote_count"}, [ENGAGEMENT_QUANTILE], approx)["votes"]
    t = F.lit(threshold).cast("double")
    label = F.when(F.col("vote_count") > t, 1).otherwise(0).cast("int")
    return movies.select("id", "vote_count", t.alias("threshold"), label.alias("label"))


def genre_classes(genres: DataFrame) -> list[str]:
    """Distinct non-null genre names in byte order: the label space (as many as there are names)."""
    rows = genres.filter(F.col("genre_name").isNotNull()).select("genre_name").distinct().orderBy("genre_name").collect()
    return [r[0] for r in rows]


def genre_multi_hot(movies: DataFrame, genres: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """(id, classes, labels): per movie, 1 for each class it has a genre row for."""
    classes = genre_classes(genres) if classes is None else classes
    names = genres.filter(F.col("genre_name").isNotNull()).groupBy("movie_id").agg(
        F.collect_set("genre_name").alias("_names")
    )
    cls = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<string>")
    out = movies.select("id").join(names, movies["id"] == names["movie_id"], "left")
    have = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    return out.select(
        "id",
        cls.alias("classes"),
        F.transform(cls, lambda c: F.array_contains(have, c).cast("int")).alias("labels"),
    )


def revenue_tier_label(movies: DataFrame) -> DataFrame:
    """(id, revenue_tier, label): the tier's position in the tier order, from 0."""
    order = F.array(*[F.lit(x) for x in TIER_LABELS])
    return movies.select(
        "id", "revenue_tier", (F.array_position(order, F.col("revenue_tier")) - 1).cast("int").alias("label")
    )


def tier_ordinal(c: str) -> F.Column:
    order = F.array(*[F.lit(x) for x in TIER_LABELS])
    return (F.array_position(order, F.col(c)) - 1).cast("int")


def label_distribution(engagement: DataFrame, revenue_tier: DataFrame) -> DataFrame:
    """(task, label, n, share) for both targets over all movies."""

    def one(task: str, labels: DataFrame) -> DataFrame:
        total = labels.count()
        return labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(task).alias("task"), F.col("label").cast("int"), F.col("n").cast("bigint"),
            (F.col("n") / F.lit(total)).alias("share"),
        )

    return one("engagement", engagement.select("label")).unionByName(one("revenue_tier", revenue_tier.select("label")))


def balanced_weights(labelled: DataFrame, label_col: str = "label", k: int | None = None) -> DataFrame:
    """Adds ``weight`` = n / (k * n_class) over the given rows (k = number of classes present by default)."""
    counts = labelled.groupBy(label_col).agg(F.count(F.lit(1)).alias("_nc"))
    n = labelled.count()
    k = k or counts.count()
    # One row per class: a bounded broadcast.
    return labelled.join(F.broadcast(counts), label_col).withColumn(
        "weight", (F.lit(float(n)) / (F.lit(float(k)) * F.col("_nc"))).cast("double")
    ).drop("_nc")
