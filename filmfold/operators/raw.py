"""Reports over the landed documents: source order, quarantine, required keys, drift and titles.

All of them read ``parse_records`` output.  Landed rows repeating a path are
copies, so every path-keyed report keeps one row per path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions import jsonvalue as J
from filmfold.functions.ordering import with_global_rank
from filmfold.operators.records import (
    EXPECTED_ELEMENT_KEYS,
    EXPECTED_TOP_KEYS,
    distinct_paths,
    element_flag,
    objects,
)

REQUIRED_KEYS = ["id", "title"]


class NoDocumentsError(ValueError):
    """Raised when a landing table holds no document at all."""


class MissingRequiredKeysError(ValueError):
    """Raised when a valid record lacks a required key; the silver build stops."""


def read_raw(records: DataFrame) -> DataFrame:
    """One row per distinct path: path, source_order (byte order of path), size and valid."""
    if records.isEmpty():
        raise NoDocumentsError("the landing table holds no document")
    files = distinct_paths(records).select("path", "size", (F.col("kind") == J.KIND_OBJECT).alias("valid"))
    ranked = with_global_rank(files, [F.col("path")], name="source_order")
    return ranked.select("path", "source_order", "size", "valid")


def corrupt_records(records: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct path whose body is not exactly one JSON object, with the reason."""
    return (
        distinct_paths(records.filter(F.col("kind") != J.KIND_OBJECT))
        .select("path", "run_id", "size", F.col("kind").alias("reason"))
    )


def require_fields(records: DataFrame) -> DataFrame:
    """Valid records lacking the key id or title (a null value is present): path and the missing keys."""
    valid = distinct_paths(objects(records))
    missing = F.filter(
        F.array(*[F.when(~F.array_contains("top_keys", k), F.lit(k)) for k in REQUIRED_KEYS]),
        lambda x: x.isNotNull(),
    )
    return valid.select("path", missing.alias("missing")).filter(F.size("missing") > 0)


def validity_counts(records: DataFrame) -> tuple[int, int]:
    """(valid records, valid records lacking a required key), in one pass; copies counted as landed."""
    valid = F.col("kind") == J.KIND_OBJECT
    lacking = reduce(lambda a, b: a | b, [~F.array_contains("top_keys", k) for k in REQUIRED_KEYS])
    row = records.agg(F.count_if(valid).alias("v"), F.count_if(valid & lacking).alias("l")).first()
    return int(row["v"]), int(row["l"])


def check_required_fields(records: DataFrame, shown: int = 5) -> None:
    """Stop the build when a valid record lacks a required key, naming the count and the first paths."""
    offenders = require_fields(records)
    first = [r["path"] for r in offenders.orderBy("path").limit(shown).collect()]
    if first:
        n = offenders.count()
        raise MissingRequiredKeysError(f"{n} valid records lack id or title, first: {first}")


def schema_drift(records: DataFrame) -> DataFrame:
    """Expected fields and nested keys that no record has, and unexpected top-level keys that appear."""
    valid = distinct_paths(objects(records))
    top = (
        valid.select(F.explode("top_keys").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    element = valid.agg(
        *[F.count_if(F.col(element_flag(name))).alias(element_flag(name)) for name, _, _ in EXPECTED_ELEMENT_KEYS]
    )
    element_long = element.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("field"), F.col(element_flag(name)).alias("n_records"))
                    for name, _, _ in EXPECTED_ELEMENT_KEYS
                ]
            )
        ).alias("e")
    ).select("e.field", "e.n_records")
    spark = records.sparkSession
    expected = spark.createDataFrame(
        [(k,) for k in EXPECTED_TOP_KEYS], "field string"
    )
    expected_top = expected.join(top, "field", "left").select(
        "field", F.lit(True).alias("expected"), F.coalesce("n_records", F.lit(0)).alias("n_records")
    )
    # The expected-key list is fixed (27 names): a bounded broadcast.
    other_top = top.join(F.broadcast(expected), "field", "left_anti").select(
        "field", F.lit(False).alias("expected"), "n_records"
    )
    element_rows = element_long.select("field", F.lit(True).alias("expected"), F.col("n_records").cast("bigint"))
    out = reduce(DataFrame.unionByName, [expected_top, other_top, element_rows])
    return out.select(
        "field", "expected", F.col("n_records").cast("bigint").alias("n_records"), (F.col("n_records") == 0).alias("missing")
    )


def accept_titled(records: DataFrame) -> DataFrame:
    """Valid records whose title is a JSON string of at least one character, kept exactly as landed."""
    valid = distinct_paths(objects(records))
    return valid.filter(F.length("raw_title") > 0).select(
        "path", F.col("id").alias("movie_id"), F.col("raw_title").alias("title")
    )
