"""Jobs that build and write the silver, gold and served layers.

``build_silver`` validates before anything is written; ``build_gold`` and
``serve_catalogue`` read the committed layer below them; ``full_refresh``
runs the three in turn.  Each job returns its main table read back from what
it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmfold.operators import clean, features, nested, raw, serving, stats
from filmfold.plans.catalogue import Catalogue
from filmfold.plans.store import LayerStore
from filmfold.session import fresh_folder, work_root

SILVER = "silver"
GOLD = "gold"
SERVED = "served"
ANSWERS = "served-answers"
CHILD_TABLES = [c.table for c in nested.CHILDREN]


def new_store(spark: SparkSession) -> LayerStore:
    """A store of its own for one job run, below the session's shared work folder."""
    return LayerStore(spark, fresh_folder(work_root(spark), "store"))


def build_silver(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Validate the landed documents and write the movies table, the six child tables and the reports."""
    store = store or new_store(spark)
    cat = Catalogue(spark, folder)
    cat.validate()  # fails before anything is written
    tables = {"movies": cat.silver_movies, **cat.children}
    reports = {
        "quarantine": cat.quarantine,
        "schema_drift": raw.schema_drift(cat.records),
        "id_integrity": clean.id_integrity(cat.records),
    }
    out = store.publish(SILVER, {**tables, **reports})
    return spark.read.parquet(f"{out}/movies")


def silver_catalogue(spark: SparkSession, folder: str, store: LayerStore) -> Catalogue:
    """A catalogue whose silver tables are the committed silver layer."""
    cat = Catalogue(spark, folder)
    cat.__dict__["silver_movies"] = store.read(SILVER, "movies")
    cat.__dict__["children"] = {t: store.read(SILVER, t) for t in CHILD_TABLES}
    return cat


def build_gold(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Cap, derive and profile on the committed silver layer; write the seven gold tables and reports."""
    store = store or new_store(spark)
    if store.current(SILVER) is None:
        build_silver(spark, folder, store)
    cat = silver_catalogue(spark, folder, store)
    tables = cat.gold_tables()
    reports = {"cap_bounds": cat.cap_report, "profile": features.profile_tables(tables)}
    out = store.publish(GOLD, {**tables, **reports})
    return spark.read.parquet(f"{out}/movies_enriched")


def gold_catalogue(spark: SparkSession, folder: str, store: LayerStore) -> Catalogue:
    cat = Catalogue(spark, folder)
    cat.__dict__["gold_movies"] = store.read(GOLD, "movies_enriched")
    cat.__dict__["children"] = {t: store.read(GOLD, t) for t in CHILD_TABLES}
    return cat


def write_documents(store: LayerStore, docs: DataFrame, append: bool = False) -> tuple[DataFrame, int]:
    """Write documents, replacing the served ones or adding to them; all that are served now, and how many were written."""
    told = Observation()
    counted = docs.observe(told, F.count(F.lit(1)).alias("n"))  # counted while they are written
    if append:
        store.append(SERVED, "documents", counted)
    else:
        store.publish(SERVED, {"documents": counted})
    return store.read(SERVED, "documents"), told.get["n"]


def serve_catalogue(
    spark: SparkSession, folder: str, store: LayerStore | None = None, append: bool = False
) -> DataFrame:
    """Nest the committed gold layer into documents, write them (replacing, or appending) and the answers."""
    store = store or new_store(spark)
    if store.current(GOLD) is None:
        build_gold(spark, folder, store)
    served, n_written = write_documents(store, gold_catalogue(spark, folder, store).documents, append)
    counts = spark.createDataFrame([(n_written,)], "n_documents bigint")
    store.publish(ANSWERS, {**serving.answer_all(served), "written": counts})
    return served


def full_refresh(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Raw documents through silver and gold to the served documents and their five answers."""
    store = store or new_store(spark)
    build_silver(spark, folder, store)
    build_gold(spark, folder, store)
    return serve_catalogue(spark, folder, store)


def explore_catalogue(spark: SparkSession, folder: str, store: LayerStore | None = None) -> DataFrame:
    """Write every exploratory table of the gold layer; returns one row per table with its row count."""
    store = store or new_store(spark)
    cat = Catalogue(spark, folder)
    gold = cat.gold_movies
    genres = cat.children["genres"]
    tables = {
        "histogram": stats.histogram(gold),
        "kde_curve": stats.kde_curve(gold),
        "central_tendency": stats.central_tendency(gold),
        "genre_counts": stats.genre_counts(genres),
        "releases_per_year": stats.releases_per_year(gold),
        "releases_per_decade": stats.releases_per_decade(gold),
        "rating_by_runtime": stats.rating_by_runtime(gold),
        "revenue_by_budget_tier": stats.revenue_by_budget_tier(gold),
        "rating_by_top_genres": stats.rating_by_top_genres(gold, genres),
        "roi_by_budget_tier": stats.roi_by_budget_tier(gold),
        "budget_revenue_points": stats.budget_revenue_points(gold),
        "vote_points": stats.vote_points(gold),
        "correlation_matrix": stats.correlation_matrix(gold),
        "seeded_sample": stats.seeded_sample(gold),
    }
    out = store.publish("explore", tables)
    parts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in tables
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
