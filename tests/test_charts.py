"""The tables behind the charts, each over a few rows with the odd ones among them."""

from filmfold.functions.hashing import seeded_hash
from filmfold.operators import stats


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_central_tendency_skips_unknown_values(spark):
    schema = "vote_average double, popularity double, runtime double"
    movies = spark.createDataFrame([(6.0, 1.0, 90.0), (8.0, 2.0, None), (None, 10.0, 100.0), (None, 20.0, None)], schema)
    assert rows(stats.central_tendency(movies), "median_runtime") == [(7.0, 6.0, 95.0)]
    assert rows(stats.central_tendency(movies.limit(0)), "median_runtime") == [(None, None, None)]


def test_counts_per_genre_year_and_decade(spark):
    genres = spark.createDataFrame([(1, "Drame"), (2, "Drame"), (2, "drame"), (3, None)], "movie_id bigint, genre_name string")
    assert rows(stats.genre_counts(genres), "genre_name") == [("Drame", 2), ("drame", 1)]
    movies = spark.createDataFrame([(1999, 1990), (1999, 1990), (1990, 1990), (2000, 2000), (None, None)], "release_year bigint, decade bigint")
    assert rows(stats.releases_per_year(movies), "release_year") == [(1990, 1), (1999, 2), (2000, 1)]
    assert rows(stats.releases_per_decade(movies), "decade") == [(1990, 3), (2000, 1)]


def test_ratings_of_the_most_frequent_genres(spark):
    movies = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, None)], "id bigint, vote_average double")
    # Unrated movies count towards a genre's place but not its figures; "c" ties with "b" and comes after it.
    pairs = [(1, "a"), (2, "a"), (3, "a"), (1, "b"), (3, "b"), (1, "c"), (2, "c"), (2, "d"), (9, "d"), (9, "d"), (9, "d"), (1, None)]
    genres = spark.createDataFrame(pairs, "movie_id bigint, genre_name string")
    found = stats.rating_by_top_genres(movies, genres, k=2).select("group_label", "n", "median")
    assert rows(found, "group_label") == [("a", 2, 6.0), ("b", 1, 5.0)]


def test_points_of_money_and_votes(spark):
    money = spark.createDataFrame(
        [(1, 10.0, 11.0, 5.0), (2, 10.0, 10.0, None), (3, 0.0, 5.0, 6.0), (4, None, 5.0, 6.0), (5, 5.0, None, 6.0)],
        "id bigint, budget double, revenue double, vote_average double",
    )
    assert rows(stats.budget_revenue_points(money), "id") == [(1, 10.0, 11.0, 5.0, True), (2, 10.0, 10.0, None, False)]
    votes = spark.createDataFrame(
        [(1, 10.0, 1.0, 4.0), (2, None, 1.0, 8.0), (3, 0.0, None, None)], "id bigint, vote_count double, popularity double, vote_average double"
    )
    # The mean is that of all rated movies, with a vote count or without.
    assert rows(stats.vote_points(votes), "id") == [(1, 10.0, 1.0, 4.0, 6.0), (3, 0.0, None, None, 6.0)]


def test_sample_holds_the_smallest_hashes_of_complete_rows(spark):
    movies = spark.range(200).selectExpr("id", "if(id % 3 = 0, null, double(id)) as a", "double(id) as b")
    hashes = {r["id"]: r["h"] for r in movies.select("id", seeded_hash(movies["id"], 7).alias("h")).collect()}
    wanted = sorted((i for i in range(200) if i % 3), key=lambda i: (hashes[i], i))[:20]
    for parts in (1, 9):
        sample = stats.seeded_sample(movies.repartition(parts), ["a", "b"], size=20, seed=7)
        assert rows(sample, "id") == [(i, float(i), float(i)) for i in sorted(wanted)]
    assert stats.seeded_sample(movies, ["a"], size=500).count() == 133
