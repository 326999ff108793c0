import math

from filmfold.operators import serving, stats


def test_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (4.0, 7.0)], "a double, b double")
    out = {(r["col_a"], r["col_b"]): r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert len(out) == 4
    assert math.isclose(out[("a", "b")]["r"], 0.848555, abs_tol=1e-6) and out[("a", "b")]["n"] == 3
    assert out[("b", "a")]["r"] == out[("a", "b")]["r"]
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    assert {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(const, ["a", "b"]).collect()}[("a", "b")] is None


def test_histogram_counts_add_up(spark):
    values = [0.0, 0.1, 0.5, 1.0, 1.0, 2.9, 3.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    h = stats.histogram(df, ["x"]).orderBy("bin").collect()
    assert len(h) == 30 and sum(r["n"] for r in h) == 7
    assert h[-1]["upper"] == 3.0 and h[-1]["n"] == 1 and h[0]["lower"] == 0.0
    one = stats.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"]).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in one] == [(0, 2.0, 2.0, 2)]


def test_box_stats_brute_force(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 100]] + [("b", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["group_label"]: r for r in stats.box_stats(df, "g", "v").collect()}
    a = out["a"]
    assert (a["n"], a["q1"], a["median"], a["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (a["whisker_low"], a["whisker_high"], a["n_outliers"]) == (1.0, 4.0, 1)
    assert out["b"]["n_outliers"] == 0 and out["b"]["whisker_low"] == 5.0


def test_kde_matches_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 4.0, 7.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    out = {r["point"]: r for r in stats.kde_curve(df, ["x"]).collect()}
    n = len(xs)
    mean = sum(xs) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    h = s * n ** (-0.2)
    g = 1.0 + 17 * (7.0 - 1.0) / 199
    dens = sum(math.exp(-0.5 * ((g - x) / h) ** 2) / math.sqrt(2 * math.pi) for x in xs) / (n * h)
    assert len(out) == 200 and math.isclose(out[17]["density"], dens, rel_tol=1e-9)
    assert math.isclose(out[17]["scaled"], dens * n * 6.0 / 30, rel_tol=1e-9)


def test_serving_examples(spark):
    docs = spark.createDataFrame(
        [(1, "a", 1990, 100.0, 10.0, 50.0, 5.0), (2, "b", 1990, None, 10.0, None, 5.01), (3, "c", None, 5.0, 1.0, 4.0, None)],
        "id bigint, title string, decade bigint, revenue double, budget double, profit double, roi double",
    )
    dec = serving.revenue_by_decade(docs).collect()
    assert [(r["decade"], r["n_movies"], r["avg_revenue"]) for r in dec] == [(1990, 2, 100.0)]
    hr = serving.high_roi(docs).collect()
    assert [(r["rank"], r["id"]) for r in hr] == [(1, 2)]
    top = serving.top_by_revenue(docs).collect()
    assert [r["id"] for r in top] == [1, 3, 2]
