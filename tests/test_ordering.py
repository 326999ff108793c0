import random

from pyspark.sql import functions as F

from filmfold.functions.ordering import with_global_rank, with_running_sum


def test_global_rank_is_consecutive(spark):
    random.seed(7)
    words = list({"".join(random.choice("abcdéz") for _ in range(random.randint(1, 6))) for _ in range(500)})
    df = spark.createDataFrame([(w, random.randint(1, 5)) for w in words], "term string, df int")
    ranked = with_global_rank(df, [F.desc("df"), F.asc("term")], partitions=4).collect()
    expected = sorted(((-r["df"], r["term"].encode()) for r in ranked))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(words) + 1))
    assert [(-r["df"], r["term"].encode()) for r in got] == expected


def test_running_sum(spark):
    vals = [(i, i % 3) for i in range(50)]
    df = spark.createDataFrame(vals, "s int, v int")
    out = {r["s"]: r["before"] for r in with_running_sum(df, [F.col("s")], {"before": "v"}, partitions=3).collect()}
    acc = 0
    for s, v in vals:
        assert out[s] == acc
        acc += v
