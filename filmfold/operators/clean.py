"""Silver movies: coerced scalars, id integrity, keep-last de-duplication and collections.

The keep-last choice is an aggregation, ``max_by(record, path)`` per id, not a
window: a title that holds a large share of all documents is combined map-side,
so no task ever holds all its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.operators.records import SCALAR_FIELDS, distinct_paths, objects

DERIVED_FIELDS = ["has_budget", "has_revenue", "release_year", "release_month"]
COLLECTION_FIELDS = ["collection_id", "collection_name"]
# Column order of the silver movies table.
MOVIE_COLUMNS = SCALAR_FIELDS + DERIVED_FIELDS + COLLECTION_FIELDS
MOVIES_SCHEMA = (
    "id bigint, imdb_id string, title string, original_title string, original_language string, "
    "overview string, tagline string, status string, homepage string, poster_path string, "
    "backdrop_path string, release_date date, budget double, revenue double, runtime double, "
    "popularity double, vote_average double, vote_count double, adult boolean, video boolean, "
    "has_budget boolean, has_revenue boolean, release_year bigint, release_month bigint, "
    "collection_id bigint, collection_name string"
)


def clean_scalars(records: DataFrame) -> DataFrame:
    """One row per valid record (distinct path) with a usable id: path and the coerced scalars."""
    valid = distinct_paths(objects(records)).filter(F.col("id").isNotNull())
    return valid.select("path", *SCALAR_FIELDS, *DERIVED_FIELDS)


def id_integrity(records: DataFrame) -> DataFrame:
    """Counts of valid records, null ids, distinct ids and surplus records repeating an id."""
    valid = distinct_paths(objects(records))
    per_id = valid.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_id"),
        F.count("id").cast("bigint").alias("n_ids"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_surplus"),
    )


def dedup_keep_last(records: DataFrame) -> DataFrame:
    """Per id, the path of its last valid record in byte order of path, and its number of versions."""
    valid = distinct_paths(objects(records)).filter(F.col("id").isNotNull())
    return valid.groupBy("id").agg(
        F.max("path").alias("path"), F.count(F.lit(1)).alias("n_versions")
    )


def flatten_collection(records: DataFrame) -> DataFrame:
    """Per id, the collection of its last record that carries a collection object."""
    valid = objects(records).filter(F.col("id").isNotNull() & F.col("has_collection"))
    last = valid.groupBy("id").agg(
        F.max_by(F.struct(*COLLECTION_FIELDS), F.col("path")).alias("c")
    )
    return last.select("id", "c.collection_id", "c.collection_name")


def silver_movies(records: DataFrame) -> DataFrame:
    """The silver movies table: one row per id, from its last valid record, with its collection.

    Copies of a landed row are harmless here (the maximum of a path is the same),
    so the records need no de-duplication before this aggregation.
    """
    valid = objects(records).filter(F.col("id").isNotNull())
    coll_order = F.when(F.col("has_collection"), F.col("path"))
    per_id = valid.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in SCALAR_FIELDS + DERIVED_FIELDS if c != "id"]), F.col("path")).alias("m"),
        F.max_by(F.struct(*COLLECTION_FIELDS), coll_order).alias("c"),
    )
    return per_id.select(
        "id",
        *[F.col(f"m.{c}").alias(c) for c in SCALAR_FIELDS + DERIVED_FIELDS if c != "id"],
        F.col("c.collection_id").alias("collection_id"),
        F.col("c.collection_name").alias("collection_name"),
    )
