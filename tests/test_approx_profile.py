from filmfold.operators.features import profile


def test_sketched_distinct_counts_are_exact_when_small(spark):
    df = spark.range(4000).selectExpr("id", *[f"id % {n} AS c{n}" for n in (1, 2, 50, 99, 200)], "CAST(null AS string) AS nothing")
    got = {r["column_name"]: r["n_distinct"] for r in profile("t", df, "id", approx=True).collect()}
    assert {k: v for k, v in got.items() if k != "id"} == {"c1": 1, "c2": 2, "c50": 50, "c99": 99, "c200": 200, "nothing": 0}
    assert abs(got["id"] - 4000) < 200
