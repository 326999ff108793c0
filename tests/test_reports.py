import pytest
from landed_records import landed, movie

from filmfold.operators import features, raw
from filmfold.operators.records import parse_records


def test_read_raw_order_and_empty(spark):
    docs = [
        ("landing/run=0000002/movie_1.json", movie(1)),
        ("landing/run=0000001/movie_10.json", movie(10)),
        ("landing/run=0000001/movie_10.json", movie(10)),  # a copy of the same landed row
        ("landing/run=0000001/movie_2.json", "[1]"),
    ]
    rows = {r["path"]: r for r in raw.read_raw(parse_records(landed(spark, docs))).collect()}
    assert [rows[p]["source_order"] for p in sorted(rows)] == [1, 2, 3]
    assert rows["landing/run=0000001/movie_2.json"]["valid"] is False
    with pytest.raises(raw.NoDocumentsError):
        raw.read_raw(parse_records(landed(spark, docs).limit(0)))


def test_quarantine_reasons(spark):
    # Made-up landed bodies, corrupted on purpose for the test.
    docs = [
        ("landing/run=0000001/movie_1.json", ""),
        ("landing/run=0000001/movie_2.json", '{"id": 2'),
        ("landing/run=0000001/movie_3.json", '[{"id": 3}]'),
        ("landing/run=0000001/movie_4.json", '{"id": 4} trailing'),
        ("landing/run=0000001/movie_5.json", movie(5)),
    ]
    got = {r["path"][-6:]: r["reason"] for r in raw.corrupt_records(parse_records(landed(spark, docs))).collect()}
    assert got == {"1.json": "empty", "2.json": "invalid", "3.json": "not_object", "4.json": "invalid"}


def test_schema_drift(spark):
    docs = [
        ("landing/run=0000001/movie_1.json", movie(1, extra=1, genres=[{"id": 1}], title=None)),
        ("landing/run=0000001/movie_2.json", movie(2, genres=[{"name": "x"}, "junk"])),
    ]
    out = {r["field"]: r for r in raw.schema_drift(parse_records(landed(spark, docs))).collect()}
    assert out["extra"]["expected"] is False and out["extra"]["n_records"] == 1
    assert out["title"]["n_records"] == 2 and out["title"]["missing"] is False
    assert out["genres.id"]["n_records"] == 1 and out["genres.name"]["n_records"] == 1
    assert out["keywords.keywords.id"]["missing"] is True and out["overview"]["n_records"] == 0


def test_sketched_profile_is_exact_for_small_columns(spark):
    df = spark.createDataFrame([(i, f"v{i % 97}", None) for i in range(5000)], "id bigint, s string, z string")
    exact = {r["column_name"]: r for r in features.profile("t", df, "id").collect()}
    approx = {r["column_name"]: r for r in features.profile("t", df, "id", approx=True).collect()}
    assert approx["s"]["n_distinct"] == exact["s"]["n_distinct"] == 97
    assert approx["z"]["n_distinct"] == 0 and approx["z"]["null_pct"] == 100.0
    assert abs(approx["id"]["n_distinct"] - 5000) <= 250 and approx["id"]["n_rows"] == 5000
