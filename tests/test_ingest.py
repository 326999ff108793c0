import datetime as dt
import math
import os

import duckdb
import pytest

from filmfold import jobs
from filmfold.operators import ingest
from filmfold.operators.landing_sql import LANDING_QUERIES, statement

TABLES = ["ingest_runs", "title_listing", "fetch_attempts", "movie_files"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: [str(x) for x in t])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", LANDING_QUERIES)
def test_landing_queries_match_sql(spark, data_dir, folder, name):
    src = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    expected = _rows(con.execute(statement(name)).fetchall())
    got = _rows(getattr(jobs, name)(spark, src).collect())
    assert got == expected


def test_manifest_adds_up(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    m = jobs.ingest_manifest(spark, src).collect()
    per_run = {}
    for r in m:
        per_run.setdefault(r["run_id"], [0, r["selected"]])[0] += r["n"]
    assert all(total == sel for total, sel in per_run.values())


def test_details_come_from_a_runs_own_last_file(spark):
    start = [dt.datetime(2024, 1, d) for d in (1, 2)]
    runs = spark.createDataFrame(
        [(1, start[0], 3, 0, False), (2, start[1], 3, 0, False)], "run_id bigint, started_at timestamp_ntz, target int, min_votes int, force boolean"
    )
    listed = [(i, False, 5, 1.0) for i in (7, 8, 9)]
    listing = spark.createDataFrame(
        [(r, 1, listed, 1, start[r - 1]) for r in (1, 2)],
        "run_id bigint, page int, results array<struct<id:bigint,adult:boolean,vote_count:bigint,popularity:double>>, "
        "total_pages int, fetched_at timestamp_ntz",
    )
    # Made up: the first run lands 7 twice, the last time broken, and 8; the second lands 8 again, which it need not, and 9.
    files = spark.createDataFrame(
        [
            (1, "run=1/a/movie_7.json", "object", "Early", True),
            (1, "run=1/b/movie_7.json", "invalid", None, False),
            (1, "run=1/a/movie_8.json", "object", "Eight", False),
            (1, "run=1/a/movie_8.json", "object", "Eight", False),
            (2, "run=2/a/movie_8.json", "object", "Again", True),
            (2, "run=2/a/movie_9.json", "object", None, True),
        ],
        "run_id bigint, path string, kind string, raw_title string, has_keywords boolean",
    )
    found = ingest.attach_details(runs, listing, files, files)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 8, "run=1/a/movie_8.json", "Eight", False), (2, 9, "run=2/a/movie_9.json", None, True)
    ]
