from landed_records import landed, movie

from filmfold.operators import nested
from filmfold.operators.records import parse_records


def children(spark, docs):
    recs = parse_records(landed(spark, docs))
    return {k: rows(v) for k, v in nested.explode_all(recs).items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [str(x) for x in t])


def test_first_per_key_and_distinct(spark):
    docs = [
        ("landing/run=0000001/movie_1.json", movie(
            1,
            genres=[{"id": 1, "name": "A"}, {"id": 1, "name": "B"}, "junk", {"id": 2, "name": ""}],
            keywords={"keywords": [{"id": 1, "name": "A"}, {"id": 1, "name": "B"}, {"id": 1, "name": "A"}]},
            origin_country=["FR", "", None, 3, "FR"],
        )),
        ("landing/run=0000001/movie_2.json", movie(2, genres=None, keywords=[{"id": 1}])),
        ("landing/run=0000001/movie_3.json", movie(3, keywords="none")),
    ]
    c = children(spark, docs)
    assert c["genres"] == [(1, 1, "A", 1), (1, 2, None, 2)]
    assert c["keywords"] == [(1, 1, "A", 1), (1, 1, "B", 2)]
    assert c["origin_country"] == [(1, "FR", 1), (1, None, 2)]


def test_versions_are_unioned_in_path_order(spark):
    docs = [
        ("landing/run=0000002/movie_5.json", movie(5, genres=[{"id": 3, "name": "C"}, {"id": 1, "name": "late"}])),
        ("landing/run=0000001/movie_5.json", movie(5, genres=[{"id": 1, "name": "early"}])),
    ]
    c = children(spark, docs)
    assert c["genres"] == [(5, 1, "early", 1), (5, 3, "C", 2)]


def test_embed_then_unnest_is_identity(spark, tiny):
    from filmfold import jobs
    from filmfold.plans.catalogue import Catalogue

    cat = Catalogue(spark, tiny)
    docs = cat.documents
    back = jobs.unnested_children(spark, tiny)
    for table, child in cat.children.items():
        a = rows(child)
        b = rows(back[table].select(*child.columns))
        assert a == b, table
    empty = docs.filter("size(genres) = 0").count()
    assert docs.filter("genres is null").count() == 0 and empty >= 0
