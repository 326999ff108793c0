"""The written layers, from landed documents to served ones."""

import pytest
from landed_records import landed, movie

from filmfold import jobs
from filmfold.operators.raw import NoDocumentsError
from filmfold.plans import layers
from filmfold.plans.store import LayerStore


@pytest.fixture
def folder(spark, tiny, tmp_path):
    """Three movies, the second landed twice."""
    path = str(tmp_path / "landing")
    drama, war = {"id": 1, "name": "Drame"}, {"id": 2, "name": "Guerre"}
    studio = [{"id": 5, "name": "Studio"}]
    docs = [
        ("run=1/movie_1.json", movie(1, genres=[drama, war], budget=10, revenue=100, release_date="1999-05-01", production_companies=studio)),
        ("run=1/movie_2.json", movie(2, genres=[war], title="Old")),
        ("run=2/movie_2.json", movie(2, genres=[drama], release_date="2001-01-01", revenue=50, production_companies=studio)),
        ("run=2/movie_3.json", movie(3)),
    ]
    landed(spark, docs).write.parquet(f"{path}/movie_files.parquet")
    spark.read.parquet(f"{tiny}/language_codes.parquet").write.parquet(f"{path}/language_codes.parquet")
    return path


def test_documents_are_replaced_or_added(spark, folder, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    docs = {r["id"]: r for r in jobs.serve_catalogue(spark, folder, store).collect()}
    assert sorted(docs) == [1, 2, 3] and docs[2]["title"] == "Film 2"
    assert [g["genre_name"] for g in docs[2]["genres"]] == ["Guerre", "Drame"]  # in the order in which they first landed
    assert docs[3]["genres"] == docs[3]["origin_countries"] == []
    answers = lambda name: [tuple(r) for r in store.read(layers.ANSWERS, name).collect()]
    assert answers("written") == [(3,)]
    assert answers("top_companies") == [(1, "Studio", 2)]
    assert {r[0]: r[1] for r in answers("genre_summary")} == {"Drame": 2, "Guerre": 2}

    assert jobs.serve_catalogue(spark, folder, store, append=True).count() == 6
    assert answers("written") == [(3,)] and answers("top_companies") == [(1, "Studio", 4)]
    assert jobs.serve_catalogue(spark, folder, store).count() == 3


def test_written_layers_and_a_failed_build(spark, folder, tmp_path):
    store = LayerStore(spark, str(tmp_path / "store"))
    gold = layers.build_gold(spark, folder, store)
    assert {r["id"]: r["decade"] for r in gold.collect()} == {1: 1990, 2: 2000, 3: None}
    profile = {(r["table_name"], r["column_name"]): r for r in store.read(layers.GOLD, "profile").collect()}
    assert profile["genres", "genre_id"]["n_distinct"] == 2
    assert store.read(layers.SILVER, "genres").count() == 4 and store.read(layers.SILVER, "quarantine").count() == 0

    before = store.current(layers.SILVER)
    bad = str(tmp_path / "bad")
    landed(spark, [("run=1/movie_1.json", "{")]).write.parquet(f"{bad}/movie_files.parquet")  # made up, broken on purpose
    with pytest.raises(NoDocumentsError):
        layers.build_silver(spark, bad, store)
    assert store.current(layers.SILVER) == before
