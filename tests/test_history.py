import datetime as dt

from landed_records import landed, movie

from filmfold.operators import history, ingest, nested, serving
from filmfold.operators.records import parse_records


def test_versions_follow_changes_and_returns(spark):
    titles = ["A", "A", None, "A"]
    docs = [(f"landing/run=000000{i + 1}/movie_1.json", movie(1, title=t)) for i, t in enumerate(titles)]
    docs += [docs[0], ("landing/run=0000001/movie_2.json", movie(2))]  # a copy of a row, and another movie
    rows = history.movie_history(parse_records(landed(spark, docs))).orderBy("id", "version").collect()
    got = [(r["id"], r["version"], r["title"], r["n_records"], r["is_current"]) for r in rows]
    assert got == [(1, 1, "A", 2, False), (1, 2, None, 1, False), (1, 3, "A", 1, True), (2, 1, "Film 2", 1, True)]
    assert rows[0]["last_path"] == "landing/run=0000002/movie_1.json"


def test_losses_tell_absent_null_and_unreadable_apart(spark):
    values = [{"budget": 0}, {"budget": "abc"}, {"budget": "12.5"}, {"budget": None}, {}]
    docs = [(f"landing/run=0000001/movie_{i}.json", movie(i, tagline="", **v)) for i, v in enumerate(values)]
    rows = {r["field"]: tuple(r)[2:] for r in history.cleaning_losses(landed(spark, [*docs, docs[1]])).collect()}
    assert len(rows) == 20
    assert rows["budget"] == (5, 1, 1, 1)
    assert rows["tagline"] == (5, 0, 0, 0) and rows["video"] == (5, 5, 0, 0)


def test_names_that_most_movies_give(spark):
    genres = spark.createDataFrame(
        [(1, 7, "Drame"), (2, 7, "Drame"), (3, 7, "Drama"), (4, 7, None), (4, 8, None), (4, None, "x")],
        "movie_id bigint, genre_id bigint, genre_name string",
    )
    got = nested.conform_names(genres, nested.CHILD_BY_TABLE["genres"]).collect()
    assert sorted(map(tuple, got)) == [("7", "Drame", 4, 2), ("8", None, 1, 0)]
    words = spark.createDataFrame(
        [(1, 5, "b"), (1, 5, "a"), (2, 5, "b"), (3, 5, "a")], "movie_id bigint, keyword_id bigint, keyword_name string"
    )
    got = nested.conform_names(words, nested.CHILD_BY_TABLE["keywords"]).collect()
    assert list(map(tuple, got)) == [("5", "a", 3, 2)]


def test_collections_group_by_id_only(spark):
    movies = spark.createDataFrame(
        [(3, "c", 9, "Saga", 6.0, 50.0), (1, "a", 9, "Saga", None, 100.0), (2, None, 9, "saga", 8.0, None), (4, "d", None, None, 1.0, 1.0),
         (5, "e", 8, None, None, None)],
        "id bigint, title string, collection_id bigint, collection_name string, vote_average double, revenue double",
    )
    got = {r["collection_id"]: r for r in serving.collection_summary(movies).collect()}
    assert set(got) == {8, 9}
    assert tuple(got[9])[1:] == ("Saga", 3, [(1, "a"), (2, None), (3, "c")], 7.0, 150.0)
    assert tuple(got[8])[1:] == (None, 1, [(5, "e")], None, None)


def test_places_since_the_last_listing(spark):
    day = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame(
        [(1, day, "p"), (2, day + dt.timedelta(1), "v"), (3, day + dt.timedelta(2), "p")],
        "run_id bigint, started_at timestamp_ntz, sort_by string",
    )
    page = lambda run, ids: (run, 1, 1, day, [(i,) for i in ids])
    listing = spark.createDataFrame(
        [page(1, [5, 8, 5, 0, None, 9]), page(2, [9]), page(3, [9, 5]), page(4, [5])],
        "run_id bigint, page int, total_pages int, fetched_at timestamp_ntz, results array<struct<id:bigint>>",
    )
    got = {(r[0], r[1]): tuple(r)[2:] for r in ingest.chart_movement(runs, listing).collect()}
    assert got == {
        (1, 5): (1, None, None, None), (1, 8): (2, None, None, None), (1, 9): (3, None, None, None),
        (2, 9): (1, None, None, None), (3, 9): (1, 1, 3, 2), (3, 5): (2, 1, 1, -1),
    }
