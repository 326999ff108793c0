import math

from filmfold.operators import features
from filmfold.operators.records import MEASURES

SCHEMA = ", ".join(f"{m} double" for m in MEASURES)


def frame(spark, col, values):
    rows = [tuple(v if m == col else None for m in MEASURES) for v in values]
    return spark.createDataFrame(rows, SCHEMA)


def test_cap_fences(spark):
    capped, report = features.cap_outliers(frame(spark, "budget", [1.0, 2.0, 3.0, 10.0, None]))
    r = {x["measure"]: x for x in report.collect()}["budget"]
    assert (r["q1"], r["q3"], r["lower"], r["upper"], r["applied"], r["n_capped"]) == (1.75, 4.75, -2.75, 9.25, True, 1)
    assert sorted((x["budget"] for x in capped.collect()), key=lambda v: (v is None, v)) == [1.0, 2.0, 3.0, 9.25, None]


def test_cap_zero_iqr_leaves_values(spark):
    capped, report = features.cap_outliers(frame(spark, "runtime", [5.0, 5.0, 5.0, 5.0, 100.0]))
    r = {x["measure"]: x for x in report.collect()}
    assert r["runtime"]["applied"] is False and r["runtime"]["n_capped"] == 0
    assert r["revenue"]["q1"] is None and r["revenue"]["applied"] is False
    assert sorted(x["runtime"] for x in capped.collect()) == [5.0, 5.0, 5.0, 5.0, 100.0]


def test_runtime_buckets(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 60, 61, 180, 181, 999, 1000]], "runtime double")
    got = [r[0] for r in df.select(features.runtime_bucket_column("runtime")).collect()]
    assert got == [None, "<60", "60-90", "150-180", ">180", ">180", None]


def test_tiers(spark):
    for values, expected in [
        ([None, 10.0, 20.0, 30.0, 40.0, 50.0], [0, 0, 1, 2, 3, 4]),
        ([0.0, 0.0, 0.0, 0.0, 10.0, 20.0], [0, 0, 0, 0, 3, 4]),
    ]:
        df = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "i int, budget double, revenue double")
        edges = features.tier_edges(df)["budget"]
        idx = df.select("i", features.tier_index(features.F.col("budget"), features.F.array(*[features.F.lit(x) for x in edges])).alias("t"))
        assert [r["t"] for r in idx.orderBy("i").collect()] == expected


def test_weighted_rating(spark):
    votes = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0]
    ratings = [5.0, 6.0, 7.0, 8.0, 9.0, 7.0]
    df = spark.createDataFrame(list(zip(range(6), votes, ratings)), "i int, vote_count double, vote_average double")
    s = features.weighted_rating_stats(df).first()
    assert math.isclose(s["m"], 50.0) and math.isclose(s["c"], 7.0)
    out = df.select("i", features.weighted_rating_column(features.F.lit(s["m"]), features.F.lit(s["c"])).alias("w")).orderBy("i").collect()
    assert math.isclose(out[0]["w"], 6.666666666666667, rel_tol=1e-9) and math.isclose(out[4]["w"], 8.0)


def test_language_name(spark):
    movies = spark.createDataFrame([(1, "fr"), (2, "xx"), (3, "FR"), (4, None), (5, " en")], "id bigint, original_language string")
    codes = spark.createDataFrame([("fr", "French"), ("en", "English")], "code string, english_name string")
    got = {r["id"]: r["original_language_name"] for r in features.with_language_name(movies, codes).collect()}
    assert got == {1: "French", 2: "xx", 3: "FR", 4: None, 5: " en"}


def test_search_text_and_money(spark):
    movies = spark.createDataFrame(
        [(1, "Un gardien  veille.", "", 1000.0, 7000.0, 1999), (2, None, None, 0.0, 5.0, None)],
        "id bigint, overview string, tagline string, budget double, revenue double, release_year bigint",
    )
    genres = spark.createDataFrame([(1, "Drame", 1), (1, "Aventure", 2), (1, None, 3)], "movie_id bigint, genre_name string, pos int")
    keywords = spark.createDataFrame([(1, "mer", 1)], "movie_id bigint, keyword_name string, pos int")
    out = features.with_entity_text(movies, genres, keywords).select(
        "id", features.search_text_column().alias("s"), *features.money_columns()
    )
    got = {r["id"]: r for r in out.collect()}
    assert got[1]["s"] == "Un gardien veille. Drame Aventure mer"
    assert (got[1]["profit"], got[1]["roi"], got[1]["decade"]) == (6000.0, 6.0, 1990)
    assert got[2]["s"] == "" and got[2]["roi"] is None and got[2]["decade"] is None


def test_exact_profile(spark):
    rows = [(1, "a", 0.0, True), (1, "b", -0.0, True), (2, "a", float("nan"), None), (None, None, float("nan"), None), (3, "", 1.5, False)]
    df = spark.createDataFrame(rows, "id bigint, name string, rating double, adult boolean")
    told = {r["column_name"]: tuple(r)[2:] for r in features.profile("movies", df, "id").collect()}
    assert told == {
        "id": (5, 4, 3, 20.0, 3),
        "name": (5, 4, 3, 20.0, 3),
        "rating": (5, 4, 3, 0.0, 3),
        "adult": (5, 4, 3, 40.0, 2),
    }
    empty = features.profile("movies", df.limit(0), "id").collect()
    assert [tuple(r)[1:] for r in empty] == [(c, 0, 4, 0, 0.0, 0) for c in df.columns]
