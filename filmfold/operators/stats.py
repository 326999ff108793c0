"""Exploratory statistics over the gold catalogue: the tables behind the charts.

Box statistics aggregate per group first (count and exact quartiles), then
join that per-group row back with a broadcast: the groups are a fixed label set
(runtime classes, tiers, the eight top genres), so the broadcast side is bounded
whatever the data size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.hashing import seeded_hash
from filmfold.functions.quantiles import column_quantiles, grouped_quantiles

DISTRIBUTION_COLUMNS = ["vote_average", "popularity", "runtime"]
HISTOGRAM_BINS = 30
KDE_POINTS = 200
CORRELATION_COLUMNS = [
    "budget", "revenue", "runtime", "popularity", "vote_average", "vote_count",
    "profit", "roi", "weighted_rating", "release_year",
]
SAMPLE_SIZE = 500
TOP_GENRES = 8
WHISKER = 1.5


def _long_values(movies: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, v) for every non-null value of the columns."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
    return movies.select(F.explode(arr).alias("x")).select("x.*").filter(F.col("v").isNotNull())


def histogram(movies: DataFrame, columns: list[str] = DISTRIBUTION_COLUMNS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over min..max per column; the last bin holds the maximum; empty bins kept."""
    values = _long_values(movies, columns)
    ranges = values.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    nbins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    width = (F.col("hi") - F.col("lo")) / bins
    # Fixed number of columns: a bounded broadcast.
    tagged = values.join(F.broadcast(ranges), "column_name")
    guess = F.floor((F.col("v") - F.col("lo")) / width).cast("int")

    def lower_of(b: Column) -> Column:
        return F.col("lo") + b * width

    fixed = (
        F.when(F.col("v") < lower_of(F.col("_b")), F.col("_b") - 1)
        .when(F.col("v") >= lower_of(F.col("_b") + 1), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = (
        tagged.withColumn("_b", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(guess))
        .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))))
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(
        "column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), nbins - 1)).alias("bin")
    ).select(
        "column_name",
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .when(F.col("bin") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width)
        .alias("upper"),
    )
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", F.col("bin").cast("int"), "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def kde_curve(
    movies: DataFrame, columns: list[str] = DISTRIBUTION_COLUMNS, points: int = KDE_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Gaussian kernel density on a fixed grid, bandwidth s n^(-1/5), scaled to histogram counts.

    Values are first reduced to (value, count); each distinct value then adds its
    kernel to the fixed grid, so the work grows linearly with the data.
    """
    values = _long_values(movies, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    weights = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("w"))
    # One row per column: a bounded broadcast.
    tagged = weights.join(F.broadcast(stats), "column_name")
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = tagged.select(
        "column_name", "v", "w", "n", "h", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).withColumn("x", F.col("lo") + F.col("point") * step)
    u = (F.col("x") - F.col("v")) / F.col("h")
    contrib = F.col("w") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    summed = grid.groupBy("column_name", "point").agg(
        F.sum(contrib).alias("k"), F.first("x").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
    )
    density = F.col("k") / (F.col("n") * F.col("h"))
    return summed.select(
        "column_name",
        F.col("point").cast("int"),
        "x",
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled"),
    )


def central_tendency(movies: DataFrame, approx: bool = False) -> DataFrame:
    """Mean rating, median popularity and median runtime (nulls skipped)."""
    median = column_quantiles(movies, {c: c for c in ("popularity", "runtime")}, [0.5], approx)
    return movies.agg(
        F.avg("vote_average").alias("mean_vote_average"),
        *[F.lit(q[0]).cast("double").alias(f"median_{c}") for c, q in median.items()],
    )


def genre_counts(genres: DataFrame) -> DataFrame:
    return (
        genres.filter(F.col("genre_name").isNotNull())
        .groupBy("genre_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def releases_per_year(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("release_year").isNotNull()).groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies")
    )


def releases_per_decade(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("decade").isNotNull()).groupBy("decade").agg(F.count(F.lit(1)).alias("n_movies"))


BOX_COLUMNS = ["group_label", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def box_stats(rows: DataFrame, group: Column | str, value: Column | str) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers at the furthest values within 1.5 IQR, outliers."""
    g = F.col(group) if isinstance(group, str) else group
    v = F.col(value) if isinstance(value, str) else value
    data = rows.select(g.alias("group_label"), v.cast("double").alias("v")).filter(
        F.col("group_label").isNotNull() & F.col("v").isNotNull()
    )
    per_group = grouped_quantiles(data, [0.25, 0.5, 0.75], "group_label").select(
        "group_label", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = per_group.select(
        "group_label", (F.col("q1") - WHISKER * iqr).alias("_lo"), (F.col("q3") + WHISKER * iqr).alias("_hi")
    )
    # One row per group of a fixed label set: a bounded broadcast.
    tagged = data.join(F.broadcast(fences), "group_label")
    whiskers = tagged.groupBy("group_label").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("n_outliers"),
    )
    out = per_group.join(whiskers, "group_label")
    return out.select(*BOX_COLUMNS).withColumn("n", F.col("n").cast("bigint")).withColumn(
        "n_outliers", F.col("n_outliers").cast("bigint")
    )


def rating_by_runtime(movies: DataFrame) -> DataFrame:
    return box_stats(movies, "runtime_bucket", "vote_average")


def revenue_by_budget_tier(movies: DataFrame) -> DataFrame:
    return box_stats(movies, "budget_tier", "revenue")


def roi_by_budget_tier(movies: DataFrame) -> DataFrame:
    return box_stats(movies, "budget_tier", "roi")


def rating_by_top_genres(movies: DataFrame, genres: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Box statistics of rating for the k genre names with the most joined rows."""
    joined = genres.join(movies.select("id", "vote_average"), genres["movie_id"] == movies["id"], "inner")
    named = joined.filter(F.col("genre_name").isNotNull())
    top = (
        named.groupBy("genre_name").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("genre_name")).limit(k).select("genre_name")
    )
    # At most k names: a bounded broadcast.
    kept = named.join(F.broadcast(top), "genre_name", "left_semi")
    return box_stats(kept, "genre_name", "vote_average")


def budget_revenue_points(movies: DataFrame) -> DataFrame:
    return movies.filter((F.col("budget") > 0) & (F.col("revenue") > 0)).select(
        "id", "budget", "revenue", "vote_average", (F.col("revenue") > F.col("budget")).alias("profitable")
    )


def vote_points(movies: DataFrame) -> DataFrame:
    mean = movies.agg(F.avg("vote_average")).scalar()
    return movies.filter(F.col("vote_count").isNotNull()).select(
        "id", "vote_count", "popularity", "vote_average", mean.alias("mean_vote_average")
    )


def correlation_matrix(movies: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, in long format; null when undefined."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    data = movies.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [
            F.regr_count(F.col(a), F.col(b)).alias(f"n{i}"),
            F.regr_sxy(F.col(a), F.col(b)).alias(f"sxy{i}"),
            F.regr_sxx(F.col(a), F.col(b)).alias(f"sxx{i}"),
            F.regr_syy(F.col(a), F.col(b)).alias(f"syy{i}"),
        ]
    one = data.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when((F.col(f"n{i}") >= 2) & (denom > 0), F.col(f"sxy{i}") / denom)
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").alias("n"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"n{i}").alias("n"), r.alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.col_a", "e.col_b", F.col("e.n").cast("bigint").alias("n"), F.col("e.r").cast("double").alias("r")
    )


def seeded_sample(movies: DataFrame, columns: list[str] = CORRELATION_COLUMNS, size: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """The ``size`` complete rows with the smallest (seeded hash of id, id): independent of partitioning."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return (
        movies.filter(complete)
        .select("id", *columns, seeded_hash(F.col("id"), seed).alias("_h"))
        .orderBy("_h", "id")
        .limit(size)
        .select("id", *columns)
    )
