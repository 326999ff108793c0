"""Child tables unnested from the records, and their nesting back into documents.

Unnesting runs over every version of a movie.  The first candidate per
(movie, key) in (path, array index) order is kept with an aggregation
(``min`` of the order struct) that combines map-side; only then is ``pos``
numbered per movie, over at most one row per distinct key of that movie.

Nesting folds all six child tables in one shuffle: they are unioned into one
long frame and collected per movie with conditional ``collect_list``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.operators.records import objects


@dataclass(frozen=True)
class ChildSpec:
    table: str  # child table name
    array: str  # array column of parse_records
    key: str  # key column name in the child table
    name: str | None  # name column, if any
    key_type: str  # bigint or string
    distinct_on_name: bool  # keywords: distinct on all columns, not first per key


CHILDREN = [
    ChildSpec("genres", "genres", "genre_id", "genre_name", "bigint", False),
    ChildSpec("production_companies", "production_companies", "company_id", "company_name", "bigint", False),
    ChildSpec("production_countries", "production_countries", "country_code", "country_name", "string", False),
    ChildSpec("spoken_languages", "spoken_languages", "language_code", "language_name", "string", False),
    ChildSpec("keywords", "keywords", "keyword_id", "keyword_name", "bigint", True),
    ChildSpec("origin_country", "origin_country", "country_code", None, "string", True),
]
CHILD_BY_TABLE = {c.table: c for c in CHILDREN}


def _candidates(records: DataFrame, spec: ChildSpec) -> DataFrame:
    rows = objects(records).filter(F.col("id").isNotNull())
    exploded = rows.select(F.col("id").alias("movie_id"), "path", F.explode(spec.array).alias("e"))
    name = [F.col("e.name").alias(spec.name)] if spec.name else []
    key_field = "e.code" if spec.table == "origin_country" else "e.key"
    return exploded.select(
        "movie_id",
        F.struct(F.col("path"), F.col("e.idx")).alias("o"),
        F.col(key_field).alias(spec.key),
        *name,
    )


def _numbered(kept: DataFrame, spec: ChildSpec) -> DataFrame:
    # One row per distinct key of a movie remains, so this window is small per movie.
    w = Window.partitionBy("movie_id").orderBy("o")
    cols = ["movie_id", spec.key] + ([spec.name] if spec.name else [])
    return kept.select(*cols, F.row_number().over(w).cast("int").alias("pos"))


def explode_child(records: DataFrame, spec: ChildSpec) -> DataFrame:
    """The child table of ``spec`` over all versions of every movie, with 1-based ``pos``."""
    cands = _candidates(records, spec)
    if spec.distinct_on_name:
        keys = ["movie_id", spec.key] + ([spec.name] if spec.name else [])
        kept = cands.groupBy(*keys).agg(F.min("o").alias("o"))
    else:
        kept = cands.groupBy("movie_id", spec.key).agg(
            F.min("o").alias("o"), F.min_by(F.col(spec.name), F.col("o")).alias(spec.name)
        )
    return _numbered(kept, spec)


def explode_all(records: DataFrame) -> dict[str, DataFrame]:
    return {c.table: explode_child(records, c) for c in CHILDREN}


def conform_names(child: DataFrame, spec: ChildSpec) -> DataFrame:
    """``key, name, n_movies, n_names`` of a child table: each key with the name that most movies give it.

    Equal counts go to the first name in byte order.  A key without any name keeps a null one.  Names are counted per movie
    first, so a key that very many movies share combines before each shuffle.
    """
    per_movie = (
        child.filter(F.col(spec.key).isNotNull())
        .groupBy(F.col(spec.key).cast("string").alias("key"), "movie_id")
        .agg(F.collect_set(spec.name).alias("names"))
    )
    named = per_movie.select("key", F.posexplode_outer("names").alias("i", "name"))
    first = F.when(F.coalesce("i", F.lit(0)) == 0, 1).otherwise(0)
    counted = named.groupBy("key", "name").agg(F.count(F.lit(1)).alias("n"), F.sum(first).alias("movies"))
    return counted.groupBy("key").agg(
        F.min_by("name", F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name"))).alias("name"),
        F.sum("movies").alias("n_movies"),
        F.count("name").alias("n_names"),
    )


# Nested document arrays: document column -> (child table, struct fields).
EMBEDDED = [
    ("genres", "genres"),
    ("production_companies", "production_companies"),
    ("production_countries", "production_countries"),
    ("spoken_languages", "spoken_languages"),
    ("keywords", "keywords"),
]


def _long(child: DataFrame, spec: ChildSpec) -> DataFrame:
    key_id = F.col(spec.key) if spec.key_type == "bigint" else F.lit(None).cast("bigint")
    key_code = F.col(spec.key) if spec.key_type == "string" else F.lit(None).cast("string")
    name = F.col(spec.name) if spec.name else F.lit(None).cast("string")
    return child.select(
        "movie_id", F.lit(spec.table).alias("kind"), "pos",
        key_id.alias("key_id"), key_code.alias("key_code"), name.alias("name"),
    )


def _array_of(spec: ChildSpec) -> Column:
    key = "key_id" if spec.key_type == "bigint" else "key_code"
    picked = F.when(F.col("kind") == spec.table, F.struct("pos", F.col(key).alias("k"), "name"))
    ordered = F.array_sort(F.collect_list(picked))
    if spec.name is None:
        return F.transform(ordered, lambda x: x["k"])
    return F.transform(ordered, lambda x: F.struct(x["k"].alias(spec.key), x["name"].alias(spec.name)))


def nest_children(children: dict[str, DataFrame]) -> DataFrame:
    """Per movie, its six child tables as ordered arrays; one shuffle on movie_id for all of them."""
    long = reduce(DataFrame.unionByName, [_long(children[c.table], c) for c in CHILDREN])
    aggs = [_array_of(CHILD_BY_TABLE[t]).alias(col) for col, t in EMBEDDED]
    aggs.append(_array_of(CHILD_BY_TABLE["origin_country"]).alias("origin_countries"))
    return long.groupBy("movie_id").agg(*aggs)


def embed(movies: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Each movie with its child entities as arrays of structs in pos order; none gives an empty array."""
    nested = nest_children(children)
    out = movies.join(nested, movies["id"] == nested["movie_id"], "left").drop("movie_id")
    array_cols = [col for col, _ in EMBEDDED] + ["origin_countries"]
    empty = {
        col: F.coalesce(F.col(col), F.array().cast(nested.schema[col].dataType)) for col in array_cols
    }
    return out.select(*movies.columns, *[empty[c].alias(c) for c in array_cols])


def unnest(documents: DataFrame, column: str, spec: ChildSpec) -> DataFrame:
    """The child rows held in one document array, with pos numbered from 1 (the inverse of ``embed``)."""
    exploded = documents.select(F.col("id").alias("movie_id"), F.posexplode(column).alias("i", "e"))
    if spec.name is None:
        fields = [F.col("e").alias(spec.key)]
    else:
        fields = [F.col(f"e.{spec.key}").alias(spec.key), F.col(f"e.{spec.name}").alias(spec.name)]
    return exploded.select("movie_id", *fields, (F.col("i") + 1).cast("int").alias("pos"))
