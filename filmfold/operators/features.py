"""Gold features on the silver movies.

Global statistics (fences, the vote threshold, the mean rating, tier edges)
are one-row aggregates.  Each is computed once, by a distributed aggregation
whose partial buffers combine map-side, and its handful of values is applied
to every row as literals: no join, no broadcast of data and no
single-partition window.

Quantiles are exact by default (linear interpolation at p(n-1), from running
counts); ``approx=True`` switches to ``percentile_approx``, which is cheaper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.quantiles import column_quantiles
from filmfold.operators.records import MEASURES

CAP_FACTOR = 1.5

# Runtime classes, right-closed: (lower exclusive, upper inclusive, label).
RUNTIME_BUCKETS = [
    (0, 60, "<60"),
    (60, 90, "60-90"),
    (90, 120, "90-120"),
    (120, 150, "120-150"),
    (150, 180, "150-180"),
    (180, 999, ">180"),
]
# Quantile tier labels, lowest first.
TIER_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]
TIER_QUANTILES = [0.2, 0.4, 0.6, 0.8]
WEIGHTED_RATING_QUANTILE = 0.8


# ---------------------------------------------------------------- capping

def cap_bounds(movies: DataFrame, measures: list[str] = MEASURES, factor: float = CAP_FACTOR, approx: bool = False) -> DataFrame:
    """One row per measure: q1, q3, lower and upper fences and whether capping applies (iqr > 0)."""
    qs = column_quantiles(movies, {m: m for m in measures}, [0.25, 0.75], approx)
    rows = movies.sparkSession.createDataFrame([(m, *qs[m]) for m in measures], "measure string, q1 double, q3 double")
    iqr = F.col("q3") - F.col("q1")
    return rows.select(
        "measure",
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        (F.col("q1") - factor * iqr).cast("double").alias("lower"),
        (F.col("q3") + factor * iqr).cast("double").alias("upper"),
        F.coalesce(iqr > 0, F.lit(False)).alias("applied"),
    )


def _capped(c: Column, lower: Column, upper: Column, applied: Column) -> Column:
    # Not least/greatest: they would turn a null into a fence.
    return F.when(applied & (c < lower), lower).when(applied & (c > upper), upper).otherwise(c)


def cap_outliers(
    movies: DataFrame, measures: list[str] = MEASURES, factor: float = CAP_FACTOR, approx: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Winsorise the measures at the interquartile fences; returns (capped movies, bounds report)."""
    bounds = cap_bounds(movies, measures, factor, approx)
    fence = {r["measure"]: r for r in bounds.collect()}  # one row per measure

    def lit(x) -> Column:
        return F.lit(x).cast("double")

    def outside(m: str) -> Column:
        r = fence[m]
        if not r["applied"]:
            return F.lit(False)
        return (F.col(m) < lit(r["lower"])) | (F.col(m) > lit(r["upper"]))

    capped_cols = {
        m: _capped(F.col(m), lit(fence[m]["lower"]), lit(fence[m]["upper"]), F.lit(bool(fence[m]["applied"]))).alias(m)
        for m in measures
    }
    capped = movies.select(*[capped_cols.get(c, F.col(c)) for c in movies.columns])
    moved = movies.agg(*[F.count_if(outside(m)).alias(m) for m in measures])
    counts = moved.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("n_capped")) for m in measures])).alias("c")
    ).select("c.*")
    report_rows = [
        (m, fence[m]["q1"], fence[m]["q3"], fence[m]["lower"], fence[m]["upper"], bool(fence[m]["applied"]))
        for m in measures
    ]
    spark = movies.sparkSession
    fixed = spark.createDataFrame(
        report_rows, "measure string, q1 double, q3 double, lower double, upper double, applied boolean"
    )
    # Both sides hold one row per measure: a bounded broadcast.
    report = fixed.join(F.broadcast(counts), "measure").select(
        "measure", "q1", "q3", "lower", "upper", "applied", F.col("n_capped").cast("bigint")
    )
    return capped, report


# ---------------------------------------------------------------- derived columns

def with_language_name(movies: DataFrame, language_codes: DataFrame) -> DataFrame:
    """Add original_language_name: the english_name of the exactly equal code, else the code itself."""
    # The lookup is a fixed list of 68 codes that does not grow: broadcast it.
    codes = F.broadcast(language_codes.select(F.col("code").alias("_code"), F.col("english_name").alias("_name")))
    joined = movies.join(codes, movies["original_language"] == codes["_code"], "left")
    return joined.withColumn("original_language_name", F.coalesce("_name", "original_language")).drop("_code", "_name")


def money_columns() -> list[Column]:
    profit = F.col("revenue") - F.col("budget")
    return [
        profit.alias("profit"),
        F.when(F.col("budget") != 0, F.try_divide(profit, F.col("budget"))).alias("roi"),
        (F.floor(F.col("release_year") / 10) * 10).cast("bigint").alias("decade"),
    ]


def runtime_bucket_column(c: Column | str = "runtime") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in RUNTIME_BUCKETS:
        cond = (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def weighted_rating_stats(movies: DataFrame, approx: bool = False) -> DataFrame:
    """One row: m, the 80th percentile of vote_count, and c, the mean vote_average."""
    (m,) = column_quantiles(movies, {"votes": "vote_count"}, [WEIGHTED_RATING_QUANTILE], approx)["votes"]
    return movies.agg(F.lit(m).cast("double").alias("m"), F.avg("vote_average").alias("c"))


def weighted_rating_column(m: Column, c: Column) -> Column:
    v, r = F.col("vote_count"), F.col("vote_average")
    total = v + m
    return F.when(total != 0, v / total * r + m / total * c)


def tier_edges(movies: DataFrame, approx: bool = False) -> dict[str, list[float | None]]:
    """Budget and revenue tier edges (20/40/60/80th percentiles, unknown read as 0)."""
    return column_quantiles(movies, {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("budget", "revenue")}, TIER_QUANTILES, approx)


def tier_index(c: Column, edges: Column) -> Column:
    """Number of edges strictly below the value (unknown read as 0): 0 to 4."""
    v = F.coalesce(c, F.lit(0.0))
    return reduce(lambda a, b: a + b, [F.when(v > edges[i], 1).otherwise(0) for i in range(len(TIER_QUANTILES))])


def tier_label(index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in TIER_LABELS]), index + 1)


# ---------------------------------------------------------------- text

WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def entity_text(genres: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per movie: genre names and keyword names, each joined by spaces in pos order (nulls skipped)."""

    def joined(child: DataFrame, name: str, out: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct("pos", F.col(name).alias("n"))))
        return child.groupBy("movie_id").agg(F.array_join(F.transform(ordered, lambda x: x["n"]), " ").alias(out))

    g = joined(genres, "genre_name", "genres_text")
    k = joined(keywords, "keyword_name", "keywords_text")
    return g.join(k, "movie_id", "full")


def with_entity_text(movies: DataFrame, genres: DataFrame, keywords: DataFrame) -> DataFrame:
    texts = entity_text(genres, keywords)
    out = movies.join(texts, movies["id"] == texts["movie_id"], "left").drop("movie_id")
    return out.withColumn("genres_text", F.coalesce("genres_text", F.lit(""))).withColumn(
        "keywords_text", F.coalesce("keywords_text", F.lit(""))
    )


def search_text_column() -> Column:
    joined = F.concat_ws(" ", "overview", "tagline", "genres_text", "keywords_text")
    return F.trim(F.regexp_replace(joined, WHITESPACE_RUN, " "))


# ---------------------------------------------------------------- gold table

GOLD_EXTRA = [
    "original_language_name", "profit", "roi", "decade", "runtime_bucket",
    "weighted_rating", "budget_tier", "revenue_tier", "search_text",
]


def enrich(
    movies: DataFrame,
    genres: DataFrame,
    keywords: DataFrame,
    language_codes: DataFrame,
    cap: bool = True,
    approx: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Gold movies (silver columns, capped, plus nine derived columns) and the capping report."""
    if cap:
        capped, report = cap_outliers(movies, approx=approx)
    else:
        capped, report = movies, cap_bounds(movies, approx=approx).withColumn("n_capped", F.lit(0).cast("bigint"))
    amounts = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("budget", "revenue")}
    probs = sorted({*TIER_QUANTILES, WEIGHTED_RATING_QUANTILE})
    found = column_quantiles(capped, {"votes": "vote_count", **amounts}, probs, approx)
    wr = {
        "m": F.lit(found["votes"][probs.index(WEIGHTED_RATING_QUANTILE)]).cast("double"),
        "c": F.lit(capped.agg(F.avg("vote_average")).first()[0]).cast("double"),
    }
    edges = {c: F.array(*[F.lit(found[c][probs.index(p)]).cast("double") for p in TIER_QUANTILES]) for c in amounts}
    named = with_language_name(capped, language_codes)
    texts = with_entity_text(named, genres, keywords)
    gold = texts.select(
        *movies.columns,
        "original_language_name",
        *money_columns(),
        runtime_bucket_column("runtime").alias("runtime_bucket"),
        weighted_rating_column(wr["m"], wr["c"]).alias("weighted_rating"),
        tier_label(tier_index(F.col("budget"), edges["budget"])).alias("budget_tier"),
        tier_label(tier_index(F.col("revenue"), edges["revenue"])).alias("revenue_tier"),
        search_text_column().alias("search_text"),
    )
    return gold, report


# ---------------------------------------------------------------- profiles

def profile(table_name: str, df: DataFrame, id_col: str, approx: bool = False) -> DataFrame:
    """Per column: rows, columns, distinct ids, null percentage and distinct non-null values.

    With ``approx`` the distinct counts come from HLL sketches, which are exact
    for small counts and within the sketch's error for large ones.
    """
    counted = _sketched(df) if approx else _counted(df)
    return _profile_rows(table_name, df, id_col, counted)


def _sketched(df: DataFrame) -> DataFrame:
    """One row: ``_rows``, and per column ``_nn_i`` non-null and ``_nd_i`` estimated distinct values."""

    def sketch(c: str) -> Column:
        text = F.col(c) if dict(df.dtypes)[c] in ("string", "bigint", "int") else F.col(c).cast("string")
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text, 16)), F.lit(0))

    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
        *[sketch(c).alias(f"_nd_{i}") for i, c in enumerate(df.columns)],
    )


def _counted(df: DataFrame) -> DataFrame:
    """The same row as ``_sketched`` with exact counts.

    Each value becomes a short pair of its column's number and a digest, and equal pairs combine before the only shuffle of
    values, so rows with long texts are read once and never copied.
    """

    def digest(c: str) -> Column:
        kind = dict(df.dtypes)[c]
        if kind == "string":
            return F.md5(F.col(c))
        return (F.col(c) + 0.0 if kind == "double" else F.col(c)).cast("string")  # -0.0 equals 0.0

    pair = lambda i, key: F.struct(F.lit(i).alias("i"), key.alias("key"))
    every = F.array(pair(-1, F.lit("")), *[pair(i, digest(c)) for i, c in enumerate(df.columns)])
    values = df.select(F.inline(F.filter(every, lambda p: p["key"].isNotNull())))
    counts = values.groupBy("i", "key").agg(F.count(F.lit(1)).alias("n")).groupBy("i").agg(
        F.sum("n").alias("present"), F.count(F.lit(1)).alias("distinct")
    )
    told = counts.agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("present", "distinct")))).alias("of"))  # one entry a column
    number = lambda i, field: F.coalesce(F.try_element_at("of", F.lit(i))[field], F.lit(0))
    return told.select(
        number(-1, "present").alias("_rows"),
        *[number(i, "present").alias(f"_nn_{i}") for i in range(len(df.columns))],
        *[number(i, "distinct").alias(f"_nd_{i}") for i in range(len(df.columns))],
    )


def _profile_rows(table_name: str, df: DataFrame, id_col: str, counted: DataFrame) -> DataFrame:
    cols = df.columns
    agg = counted.withColumn("_ids", F.col(f"_nd_{cols.index(id_col)}"))
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nn_{i}").alias("nn"),
                F.col(f"_nd_{i}").cast("bigint").alias("n_distinct"),
            )
            for i, c in enumerate(cols)
        ]
    )
    rows = agg.select("_rows", "_ids", F.explode(per_col).alias("p"))
    return rows.select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        F.col("_ids").cast("bigint").alias("n_distinct_ids"),
        F.when(F.col("_rows") == 0, F.lit(0.0))
        .otherwise(100.0 * (F.col("_rows") - F.col("p.nn")) / F.col("_rows"))
        .alias("null_pct"),
        F.col("p.n_distinct").alias("n_distinct"),
    )


def profile_tables(tables: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    """Profiles of the gold movies (keyed by id) and the child tables (keyed by movie_id)."""
    parts = [
        profile(name, df, "id" if name == "movies_enriched" else "movie_id", approx) for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
