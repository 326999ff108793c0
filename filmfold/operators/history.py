"""How movies changed over their landings, and what cleaning lost on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions import jsonvalue as J
from filmfold.functions.ordering import with_global_rank, with_running_sum
from filmfold.operators.records import SCALAR_FIELDS, coerced_scalars, distinct_paths, objects

TRACKED = ["title", "status", "release_date", "runtime", "budget", "revenue"]


def movie_history(records: DataFrame) -> DataFrame:
    """Per movie, one row for each stretch of records, in byte order of path, that agree on the tracked fields.

    Each record meets the one before it by its place in the whole order, and running counts of changes number the
    stretches, so the records of a title landed very often are spread over many tasks.
    """
    landings = (
        distinct_paths(objects(records))
        .filter(F.col("id").isNotNull())
        .select("id", "path", "landed_at", F.struct(*TRACKED).alias("now"))
    )
    placed = with_global_rank(landings, ["id", "path"], "place")
    earlier = placed.select("id", (F.col("place") + 1).alias("place"), F.col("now").alias("before"))
    same = F.col("before").isNotNull() & F.col("now").eqNullSafe(F.col("before"))
    changes = placed.join(earlier, ["id", "place"], "left").select(
        "id", "path", "landed_at", "now", F.when(same, 0).otherwise(1).alias("starts")
    )
    counted = with_running_sum(changes, ["id", "path"], {"started": "starts"})
    versions = counted.groupBy("id", (F.col("started") + F.col("starts")).alias("number")).agg(
        F.min_by("now", "path").alias("now"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    ends = counted.groupBy("id").agg(
        F.min(F.col("started") + F.col("starts")).alias("first"), F.max(F.col("started") + F.col("starts")).alias("last")
    )
    return versions.join(ends, "id").select(
        "id",
        (F.col("number") - F.col("first") + 1).cast("int").alias("version"),
        "now.*",
        "first_path",
        "last_path",
        "n_records",
        "first_landed_at",
        "last_landed_at",
        (F.col("number") == F.col("last")).alias("is_current"),
    )


def cleaning_losses(movie_files: DataFrame) -> DataFrame:
    """Per run and scalar field: valid records, and those where it is absent, null, or has a value that cleaning cannot read.

    Amounts count before 0 becomes unknown, so 0 is not lost.
    """
    movie_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.col("v")
    parsed = movie_files.select("path", "run_id", "body", J.parse(F.col("body")).alias("v"))
    valid = parsed.filter(J.body_kind(F.col("body"), v) == J.KIND_OBJECT)
    cleaned = dict(zip(SCALAR_FIELDS, coerced_scalars(v)))
    cleaned |= {name: J.as_measure(v, f"$.{name}") for name in ("budget", "revenue")}

    def fate(name: str):
        return (
            F.when(~J.has_key(v, f"$.{name}"), "absent")
            .when(J.json_type(v, f"$.{name}") == "VOID", "null")
            .when(cleaned[name].isNull(), "lost")
            .otherwise("kept")
        )

    fates = valid.select(
        "path", "run_id", F.array(*[F.struct(F.lit(f).alias("field"), fate(f).alias("fate")) for f in SCALAR_FIELDS]).alias("fates")
    )
    each = distinct_paths(fates).select("run_id", F.inline("fates"))
    return each.groupBy("run_id", "field").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(F.col("fate") == name).alias(f"n_{name}") for name in ("absent", "null", "lost")],
    )
