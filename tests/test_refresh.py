import datetime as dt

from filmfold.operators import ingest


def test_missing_titles_come_first_then_those_furthest_behind(spark):
    start = dt.datetime(2024, 5, 1)
    runs = spark.createDataFrame([(1, 1, 50), (2, 1, 30)], "run_id bigint, target int, min_votes int")
    entry = lambda movie, votes, adult=False: (movie, votes, adult)
    pages = [
        (1, 1, 9, start, [entry(5, 90), entry(7, 80), entry(9, 400), entry(12, 49), entry(13, 99, True)]),
        (1, 1, 9, start, [entry(5, 90), entry(7, 80), entry(9, 400), entry(12, 49), entry(13, 99, True)]),
        (2, 1, 9, start + dt.timedelta(1), [entry(5, 100), entry(9, 60), entry(11, 40), entry(9, 55), entry(None, 70)]),
    ]
    results = "array<struct<id bigint, vote_count bigint, adult boolean>>"
    listing = spark.createDataFrame(pages, f"run_id bigint, page int, total_pages int, fetched_at timestamp_ntz, results {results}")
    movies = spark.createDataFrame([(5, 90.0), (9, 20.0), (11, 40.0), (14, 1.0)], "id bigint, vote_count double")
    rows = ingest.refresh_queue(runs, listing, movies).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(7, 1, 80, None, None), (9, 2, 60, 20.0, 40.0), (5, 3, 100, 90.0, 10.0)]
