import math
import random

from pyspark.sql import functions as F

from filmfold.functions.quantiles import column_quantiles, grouped_quantiles

PROBS = [0.0, 0.25, 0.5, 0.7, 1.0]


def by_hand(values, p):
    ordered = sorted(values)
    at = p * (len(ordered) - 1)
    low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
    return low + (at - math.floor(at)) * (high - low)


def test_quantiles_per_group(spark):
    draw = random.Random(3)
    groups = {
        "ties": [draw.choice([-2.5, 0.0, 1.0, 7.0]) for _ in range(301)],
        "spread": [draw.uniform(-1e6, 1e9) for _ in range(250)],
        "single": [4.0],
        "pair": [1.0, 2.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("ties", None), ("empty", None)]
    draw.shuffle(rows)
    got = {r["name"]: r for r in grouped_quantiles(spark.createDataFrame(rows, "name string, v double"), PROBS).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        assert got[name]["n"] == len(values)
        assert all(math.isclose(q, by_hand(values, p)) for q, p in zip(got[name]["q"], PROBS))


def test_quantiles_of_columns(spark):
    df = spark.createDataFrame([(i, None if i % 3 else float(i), None) for i in range(40)], "a int, b double, c double")
    got = column_quantiles(df, {"a": "a", "b": "b", "filled": F.coalesce("b", F.lit(0.0)), "c": "c"}, [0.5, 0.8])
    kept = [float(i) for i in range(0, 40, 3)]
    assert got["a"] == [19.5, by_hand(range(40), 0.8)]
    assert got["b"] == [by_hand(kept, 0.5), by_hand(kept, 0.8)]
    assert got["filled"] == [0.0, by_hand(kept + [0.0] * 26, 0.8)]
    assert got["c"] == [None, None]
    assert column_quantiles(df.limit(0), {"a": "a"}, [0.5]) == {"a": [None]}
