"""Parse landed documents once into typed record rows.

``parse_records`` turns each ``movie_files`` row into one typed row: how the body
classifies (object, not_object, invalid, empty), which keys it has, its twenty
coerced scalars, its collection object and its six nested arrays as typed arrays
of structs.  Every silver report and table reads this frame, so the JSON text is
parsed once per job.  The work is a map-only projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions import jsonvalue as J

# The twenty scalar fields kept in the movies table, in table order.
SCALAR_FIELDS = [
    "id", "imdb_id", "title", "original_title", "original_language", "overview", "tagline",
    "status", "homepage", "poster_path", "backdrop_path", "release_date", "budget", "revenue",
    "runtime", "popularity", "vote_average", "vote_count", "adult", "video",
]
TEXT_FIELDS = ["title", "original_title", "overview", "tagline"]
PLAIN_STRING_FIELDS = ["imdb_id", "original_language", "status", "homepage", "poster_path", "backdrop_path"]
MEASURES = ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
FLAGS = ["adult", "video"]

# Top-level keys a landed record is expected to carry.
EXPECTED_TOP_KEYS = SCALAR_FIELDS + [
    "belongs_to_collection", "genres", "production_companies", "production_countries",
    "spoken_languages", "origin_country", "keywords",
]
# Keys expected inside array elements, as (reported name, array path, key).
EXPECTED_ELEMENT_KEYS = [
    ("genres.id", "$.genres", "id"),
    ("genres.name", "$.genres", "name"),
    ("production_companies.id", "$.production_companies", "id"),
    ("production_companies.name", "$.production_companies", "name"),
    ("production_countries.iso_3166_1", "$.production_countries", "iso_3166_1"),
    ("production_countries.name", "$.production_countries", "name"),
    ("spoken_languages.iso_639_1", "$.spoken_languages", "iso_639_1"),
    ("spoken_languages.name", "$.spoken_languages", "name"),
    ("keywords.keywords.id", "$.keywords.keywords", "id"),
    ("keywords.keywords.name", "$.keywords.keywords", "name"),
]

# Nested arrays: output array column -> (JSON path, key field, key kind, name field or None).
NESTED = {
    "genres": ("$.genres", "id", "id", "name"),
    "production_companies": ("$.production_companies", "id", "id", "name"),
    "production_countries": ("$.production_countries", "iso_3166_1", "code", "name"),
    "spoken_languages": ("$.spoken_languages", "iso_639_1", "code", "name"),
    "keywords": ("$.keywords.keywords", "id", "id", "name"),
}

# U+0000-U+001F except tab, line feed and carriage return.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def strip_control(c: Column) -> Column:
    return F.regexp_replace(c, F.lit(CONTROL_CHARS), F.lit(""))


def _blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _element_array(v: Column, path: str, key: str, key_kind: str, name: str | None) -> Column:
    """Object elements of the array at ``path`` as structs (idx, key, name); other elements are dropped."""

    def one(e: Column, i: Column) -> Column:
        key_value = J.as_id(e, f"$.{key}") if key_kind == "id" else _blank_to_null(J.as_string(e, f"$.{key}"))
        fields = [i.alias("idx"), key_value.alias("key")]
        if name:
            fields.append(_blank_to_null(J.as_string(e, f"$.{name}")).alias("name"))
        return F.when(J.is_object(e), F.struct(*fields))

    return F.filter(F.transform(J.as_array(v, path), one), lambda x: x.isNotNull())


def _origin_array(v: Column) -> Column:
    """origin_country elements as structs (idx, code): strings as they are, anything else null."""

    def one(e: Column, i: Column) -> Column:
        return F.struct(i.alias("idx"), _blank_to_null(J.as_string(e)).alias("code"))

    return F.transform(J.as_array(v, "$.origin_country"), one)


def coerced_scalars(v: Column) -> list[Column]:
    """The twenty scalars of a record, coerced, plus has_budget, has_revenue, release_year and release_month."""
    cols: dict[str, Column] = {"id": J.as_id(v, "$.id")}
    for f in PLAIN_STRING_FIELDS:
        cols[f] = J.as_string(v, f"$.{f}")
    for f in TEXT_FIELDS:
        cols[f] = strip_control(J.as_string(v, f"$.{f}"))
    cols["release_date"] = J.as_date(v, "$.release_date")
    raw = {m: J.as_measure(v, f"$.{m}") for m in MEASURES}
    for m in MEASURES:
        cols[m] = F.nullif(raw[m], F.lit(0.0)) if m in ("budget", "revenue") else raw[m]
    for f in FLAGS:
        cols[f] = J.as_flag(v, f"$.{f}")
    out = [cols[f].alias(f) for f in SCALAR_FIELDS]
    out += [
        F.coalesce(raw["budget"] > 0, F.lit(False)).alias("has_budget"),
        F.coalesce(raw["revenue"] > 0, F.lit(False)).alias("has_revenue"),
        F.year(cols["release_date"]).cast("bigint").alias("release_year"),
        F.month(cols["release_date"]).cast("bigint").alias("release_month"),
    ]
    return out


def element_flag(name: str) -> str:
    """Column of parse_records telling whether some element has the expected key ``name``."""
    return "has_" + name.replace(".", "__")


def _has_element_key(key: str):
    def check(e: Column) -> Column:
        return J.is_object(e) & J.has_key(e, f"$.{key}")

    return check


def parse_records(movie_files: DataFrame) -> DataFrame:
    """One typed row per landed row: classification, key presence, coerced fields and nested arrays.

    An object with a repeated key is valid and keeps the key's last value, which the session is set to allow.
    """
    movie_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base = movie_files.select("path", "run_id", "landed_at", "size", "body", J.parse(F.col("body")).alias("_v"))
    kind = J.body_kind(F.col("body"), F.col("_v"))
    base = base.select("path", "run_id", "landed_at", "size", "_v", kind.alias("kind"))
    v = F.when(F.col("kind") == J.KIND_OBJECT, F.col("_v"))
    element_flags = [
        F.coalesce(F.exists(J.as_array(v, p), _has_element_key(k)), F.lit(False)).alias(element_flag(name))
        for name, p, k in EXPECTED_ELEMENT_KEYS
    ]
    nested = [_element_array(v, p, k, kk, n).alias(col) for col, (p, k, kk, n) in NESTED.items()]
    return base.select(
        "path",
        "run_id",
        "landed_at",
        "size",
        "kind",
        F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")).alias("top_keys"),
        *element_flags,
        F.when(J.json_type(v, "$.title") == "STRING", F.try_variant_get(v, "$.title", "string")).alias("raw_title"),
        J.as_array(v, "$.keywords.keywords").isNotNull().alias("has_keywords"),
        *coerced_scalars(v),
        J.is_object(v, "$.belongs_to_collection").alias("has_collection"),
        J.as_id(v, "$.belongs_to_collection.id").alias("collection_id"),
        _blank_to_null(J.as_string(v, "$.belongs_to_collection.name")).alias("collection_name"),
        *nested,
        _origin_array(v).alias("origin_country"),
    )


def distinct_paths(records: DataFrame) -> DataFrame:
    """Rows repeating a path are copies: keep one per path."""
    return records.dropDuplicates(["path"])


def objects(records: DataFrame) -> DataFrame:
    """Records whose body is exactly one JSON object."""
    return records.filter(F.col("kind") == J.KIND_OBJECT)
