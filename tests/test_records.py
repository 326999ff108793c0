from landed_records import landed, movie

from filmfold.operators import clean, raw
from filmfold.operators.records import parse_records


def kinds(spark, bodies):
    files = landed(spark, [(f"landing/run=0000001/movie_{i}.json", b) for i, b in enumerate(bodies)])
    rows = parse_records(files).select("path", "kind").collect()
    by_path = {r["path"]: r["kind"] for r in rows}
    return [by_path[f"landing/run=0000001/movie_{i}.json"] for i in range(len(bodies))]


def test_body_kinds(spark):
    # Made-up bodies: valid, junk-trailed, truncated, wrapped in an array, empty and blank.
    bodies = [
        '{"id": 1, "title": "A"}',
        '{"id": 1} junk',
        '{"id": 1}{"id": 2}',
        '{"id":4',
        '[{"id":2}]',
        "",
        "   \n",
        '  {"id": 3, "t": "a } { [ ] \\" tricky"}  \n',
        '{"id": 1}}',
    ]
    assert kinds(spark, bodies) == [
        "object", "invalid", "invalid", "invalid", "not_object", "empty", "empty", "object", "invalid",
    ]


def test_coercions(spark):
    docs = [
        movie(1, budget="12.5", revenue="abc", runtime="NaN", popularity=" 42 ", vote_count="1e6", vote_average="",
              adult="Yes", video="0", release_date="1999-03-31"),
        movie("7", budget=0, revenue=-5, runtime=0, popularity="Infinity", adult=1, video=True, release_date="2020-02-30"),
        movie(7.5, title=None, release_date=""),
        movie(" 42 ", title="a\u0000b\tc\u001f", overview=123),
    ]
    files = landed(spark, [(f"landing/run=0000001/movie_{i}.json", d) for i, d in enumerate(docs)])
    rows = {r["path"][-6:]: r for r in parse_records(files).collect()}
    a, b, c, d = rows["0.json"], rows["1.json"], rows["2.json"], rows["3.json"]
    assert (a["id"], a["budget"], a["revenue"], a["runtime"], a["popularity"], a["vote_count"], a["vote_average"]) == (
        1, 12.5, None, None, 42.0, 1e6, None,
    )
    assert (a["adult"], a["video"], a["release_year"], a["release_month"]) == (True, False, 1999, 3)
    assert (b["id"], b["budget"], b["revenue"], b["runtime"], b["popularity"]) == (7, None, -5.0, 0.0, None)
    assert (b["has_budget"], b["has_revenue"], b["adult"], b["video"], b["release_date"]) == (False, False, None, True, None)
    assert c["id"] is None and c["title"] is None and c["release_date"] is None
    assert d["id"] == 42 and d["title"] == "ab\tc" and d["overview"] is None


def test_keep_last_and_collection(spark):
    docs = [
        ("landing/run=0000001/movie_10.json", movie(7, title="ten", belongs_to_collection={"id": 9, "name": "Saga"})),
        ("landing/run=0000001/movie_2.json", movie(7, title="two", belongs_to_collection=None)),
    ]
    recs = parse_records(landed(spark, docs))
    m = clean.silver_movies(recs).collect()
    assert len(m) == 1 and m[0]["title"] == "two"
    assert (m[0]["collection_id"], m[0]["collection_name"]) == (9, "Saga")
    keep = clean.dedup_keep_last(recs).collect()[0]
    assert keep["path"].endswith("movie_2.json") and keep["n_versions"] == 2


def test_require_fields_and_integrity(spark):
    docs = [
        ("landing/run=0000001/movie_1.json", {"id": 1}),
        ("landing/run=0000001/movie_2.json", {"id": 1, "title": None}),
        ("landing/run=0000001/movie_3.json", {"title": "x"}),
        ("landing/run=0000001/movie_4.json", {"id": None, "title": "y"}),
    ]
    recs = parse_records(landed(spark, docs))
    missing = {r["path"][-6:]: r["missing"] for r in raw.require_fields(recs).collect()}
    assert missing == {"1.json": ["title"], "3.json": ["id"]}
    ii = clean.id_integrity(recs).collect()[0]
    assert (ii["n_records"], ii["n_null_id"], ii["n_ids"], ii["n_surplus"]) == (4, 2, 1, 2)


def test_accept_titled(spark):
    docs = [(f"landing/run=0000001/movie_{i}.json", movie(i, title=t)) for i, t in enumerate(["", None, " ", "ok", 5])]
    recs = parse_records(landed(spark, docs))
    titles = sorted(r["title"] for r in raw.accept_titled(recs).collect())
    assert titles == [" ", "ok"]


def test_a_repeated_key_keeps_its_last_value(spark):
    # A made-up landed body with one key twice.
    docs = landed(spark, [("landing/run=0000001/movie_1.json", '{"id": 1, "title": "First", "title": "Last"}')])
    row = parse_records(docs).first()
    assert (row["kind"], row["title"]) == ("object", "Last")
