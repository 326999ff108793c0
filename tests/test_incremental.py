import os
import random
import tempfile

import pyarrow.parquet as pq
from landed_records import landed, movie

from filmfold.operators import stats
from filmfold.plans import incremental
from filmfold.plans.catalogue import Catalogue
from filmfold.plans.incremental import SilverState, upsert_silver_movies
from filmfold.plans.store import LayerStore
from filmfold.sources import landing
from filmfold.streaming.landing import run_silver_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [str(x) for x in t])


def test_stream_equals_batch_after_restarts(spark, tiny):
    table = pq.read_table(landing.table_path(tiny, "movie_files"))
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    chunks = [order[i::4] for i in range(4)]
    src = tempfile.mkdtemp(prefix="filmfold-stream-src-")
    work = tempfile.mkdtemp(prefix="filmfold-stream-work-")
    store = LayerStore(spark, work)
    ckpt = os.path.join(work, "_stream")
    # First two chunks arrive, the stream stops; then the rest, and one chunk again.
    for k in (0, 1):
        pq.write_table(table.take(chunks[k]), os.path.join(src, f"movie_files_{k}.parquet"))
    run_silver_stream(spark, src, store, ckpt, files_per_batch=1)
    for k in (2, 3):
        pq.write_table(table.take(chunks[k]), os.path.join(src, f"movie_files_{k}.parquet"))
    pq.write_table(table.take(chunks[1]), os.path.join(src, "movie_files_9.parquet"))
    state = run_silver_stream(spark, src, store, ckpt, files_per_batch=1)

    batch = Catalogue(spark, tiny)
    assert _rows(state.movies()) == _rows(batch.silver_movies)
    assert _rows(state.quarantine()) == _rows(batch.quarantine)
    assert _rows(state.genre_counts()) == _rows(stats.genre_counts(batch.children["genres"]))
    for table_name, child in batch.children.items():
        assert _rows(state.child(table_name).select(*child.columns)) == _rows(child), table_name


def test_upsert_equals_batch_and_is_idempotent(spark, tiny):
    files = landing.movie_files(spark, tiny)
    store = LayerStore(spark, tempfile.mkdtemp(prefix="filmfold-upsert-"))
    movies = upsert_silver_movies(spark, files, store)
    batch = Catalogue(spark, tiny).silver_movies
    assert _rows(movies) == _rows(batch)
    state = SilverState(spark, store)
    state.merge(files)
    assert _rows(state.movies()) == _rows(batch)


def test_a_merge_rewrites_only_what_its_batch_touches(spark, tmp_path):
    genre = lambda i, name: {"genres": [{"id": i, "name": name}]}
    store = LayerStore(spark, str(tmp_path))
    state = SilverState(spark, store, buckets=8)
    assert state.movies().count() == state.quarantine().count() == state.genre_counts().count() == 0
    state.merge(landed(spark, [(f"run=2/movie_{i}.json", movie(i, **genre(1, "Drame"))) for i in range(40)]))
    before = state.versions()
    assert {b for _, b in before} == set(range(8)) and len(set(before.values())) == 1

    # An earlier record of movie 3 names the genre otherwise, and a made-up broken file lands twice.
    late = [("run=1/movie_3.json", movie(3, **genre(1, "Drama"))), ("run=1/movie_9.json", "{"), ("run=1/movie_9.json", "{")]
    for _ in range(2):
        state = SilverState(spark, store)  # keeps the eight buckets
        state.merge(landed(spark, late))
        after = state.versions()
        assert sum(after["movies", b] != before["movies", b] for b in range(8)) == 1
        assert {r["genre_name"]: r["n_rows"] for r in state.genre_counts().collect()} == {"Drame": 39, "Drama": 1}
        assert [r["path"] for r in state.quarantine().collect()] == ["run=1/movie_9.json"]
        assert state.movies().count() == 40


def test_merges_store_only_their_own_rows_until_parts_are_folded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "PARTS", 2)
    state = SilverState(spark, LayerStore(spark, str(tmp_path)), buckets=1)
    parts, rows = [], []
    for run in range(1, 5):
        genres = {"genres": [{"id": run, "name": f"genre {run}"}]}
        state.merge(landed(spark, [(f"run={run}/movie_{i}.json", movie(i, **genres)) for i in (0, run)]))
        folders = state.versions()["movies", 0]
        parts.append(len(folders))
        rows.append(spark.read.parquet(f"{folders[-1][0]}/movies").count())
    # The third merge folds what is stored; the others write the two movies of their batch.
    assert parts == [1, 2, 1, 2] and rows == [2, 2, 4, 2]
    assert {r["id"] for r in SilverState(spark, state.store).movies().collect()} == {0, 1, 2, 3, 4}
    genres = state.child("genres").filter("movie_id = 0").orderBy("pos").collect()
    assert [r["genre_id"] for r in genres] == [1, 2, 3, 4]
    assert {r["genre_name"]: r["n_rows"] for r in state.genre_counts().collect()} == {f"genre {run}": 2 for run in range(1, 5)}


def test_runs_merged_together_leave_the_state_after_each(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    genre = lambda run: {"genres": [{"id": run, "name": f"genre {run}"}]}
    files = [(f"run={run:02}/movie_{i}.json", movie(i, **genre(run))) for run in range(1, 31) for i in (0, run)]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("merge-runs", "merges of thirty runs")
    try:
        state = SilverState(spark, store, buckets=2)
        state.merge_runs(landed(spark, files))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("merge-runs")) < 60  # not some for each run
    assert all(len(parts) == 1 for parts in state.versions().values())

    log = spark.read.parquet(f"{store.root}/_commits").filter("layer = 'silver-state'").orderBy("committed_at").collect()
    assert len(log) == 30 and store.current("silver-state") == log[-1]["folder"]
    for run in (7, 30):
        at = LayerStore(spark, str(tmp_path / f"as-of-{run}"))
        at.commit("silver-state", log[run - 1]["folder"])
        then = SilverState(spark, at)
        assert {r["id"] for r in then.movies().collect()} == set(range(run + 1))
        genres = then.child("genres").filter("movie_id = 0").orderBy("pos").collect()
        assert [r["genre_id"] for r in genres] == list(range(1, run + 1))
        assert then.genre_counts().count() == run
