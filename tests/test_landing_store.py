import datetime as dt

import pytest
import json

from landed_records import landed, movie

from filmfold.plans import landing
from filmfold.plans.store import LayerStore


def held(store):
    return {r["movie_id"]: (r["path"], json.loads(r["record"])) for r in landing.landed_records(store).collect()}


def test_landing_keeps_last_record_and_repeats_change_nothing(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    old, new = movie(1, tagline=None, extra={"a": [1, None]}), movie(1, overview="two\nlines é")
    landing.land(landed(spark, [("run=1/movie_1.json", old), ("run=1/movie_2.json", movie(2))]), store)
    assert held(store) == {1: ("run=1/movie_1.json", old), 2: ("run=1/movie_2.json", movie(2))}
    # Made-up broken, untitled and id-less documents replace nothing.
    again = [
        ("run=2/movie_1.json", new),
        ("run=2/movie_2.json", '{"id": 2, "title": "Fi'),
        ("run=3/movie_2.json", movie(2, title="")),
        ("run=3/movie_3.json", movie(None)),
    ]
    expected = {1: ("run=2/movie_1.json", new), 2: ("run=1/movie_2.json", movie(2))}
    for _ in range(2):
        landing.land(landed(spark, again), store)
        assert held(store) == expected
        assert store.read(landing.RAW, "records").count() == 3
    assert all("\n" not in r["record"] for r in landing.landed_records(store).collect())


def run_with_listing(spark, ids, force=False):
    """Run 5, which was interrupted, and its only listing page."""
    start = dt.datetime(2024, 5, 1)
    runs = spark.createDataFrame(
        [(5, start, None, len(ids), 50, force), (1, start - dt.timedelta(1), start, 1, 50, False)],
        "run_id bigint, started_at timestamp_ntz, stopped_at timestamp_ntz, target int, min_votes int, force boolean",
    )
    listing = spark.createDataFrame(
        [(5, 1, 1, start, [(i, 1.0, 99, False) for i in ids])],
        "run_id bigint, page int, total_pages int, fetched_at timestamp_ntz, "
        "results array<struct<id bigint, popularity double, vote_count bigint, adult boolean>>",
    )
    return runs, listing


@pytest.mark.parametrize("force", [False, True])
def test_resuming_remembers_what_was_landed(spark, tmp_path, force):
    store = LayerStore(spark, str(tmp_path))
    runs, listing = run_with_listing(spark, [1, 2, 3], force)
    files = landed(spark, [("run=1/movie_1.json", movie(1))])
    landing.land(files, store)
    pending = lambda fetched=None: sorted(r["movie_id"] for r in landing.resume_run(runs, listing, files, store, fetched).collect())
    first = [1, 2, 3] if force else [2, 3]  # a forced run fetches again what earlier ones landed
    assert pending() == first
    left = [i for i in first if i != 2]
    assert pending(landed(spark, [("run=5/movie_2.json", movie(2))])) == left
    assert pending() == left
    assert pending(landed(spark, [(f"run=5/movie_{i}.json", movie(i)) for i in left])) == []
    assert pending() == []


def test_interrupted_run_ends_when_all_is_landed(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    start = dt.datetime(2024, 5, 1)
    runs = spark.createDataFrame(
        [(1, start, None, 2, 50, False)],
        "run_id bigint, started_at timestamp_ntz, stopped_at timestamp_ntz, target int, min_votes int, force boolean",
    )
    entries = [(i, 1.0, 99, False) for i in (1, 2)]
    listing = spark.createDataFrame(
        [(1, 1, 1, start, entries)],
        "run_id bigint, page int, total_pages int, fetched_at timestamp_ntz, "
        "results array<struct<id bigint, popularity double, vote_count bigint, adult boolean>>",
    )
    attempts = spark.createDataFrame([(1, 1)], "run_id bigint, movie_id bigint")
    files = landed(spark, [("run=1/movie_1.json", movie(1))])
    for _ in range(2):
        out = landing.ingest_runs(runs, listing, attempts, files, store)
        assert {r["movie_id"]: r["status"] for r in out.collect()} == {1: "saved", 2: "pending"}
        assert store.read(landing.RAW, "records").count() == 1
    counts = {r["status"]: r["n"] for r in store.read(landing.MANIFEST, "counts").collect()}
    assert counts == {"saved": 1, "failed": 0, "skipped": 0, "pending": 1}

    assert [r["movie_id"] for r in landing.resume_run(runs, listing, files, store).collect()] == [2]
    fetched = landed(spark, [("run=1/movie_2.json", movie(2))])
    assert landing.resume_run(runs, listing, files, store, fetched).isEmpty()
    assert set(held(store)) == {1, 2}
    assert [r["run_id"] for r in store.read(landing.ENDED, "runs").collect()] == [1]
    assert landing.resume_run(runs, listing, files, store).isEmpty()
