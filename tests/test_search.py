import random
import re

import pytest

from filmfold import jobs
from filmfold.operators import search


def every_movie(rows, queries, k):
    """The same search by scoring all movies for each query."""
    vectors = {}
    for movie, term, weight in rows:
        vectors.setdefault(movie, {})[term] = weight
    out = set()
    for query in {q for q in queries if q is not None}:
        terms = sorted({t for t in re.findall(r"\w{2,}", query.lower())})
        scores = [(-round(sum(v.get(t, 0) for t in terms), 6), m) for m, v in vectors.items() if any(t in v for t in terms)]
        out |= {(query, m, rank, -s) for rank, (s, m) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [1, 5])
def test_same_movies_as_scoring_all(spark, k):
    draw = random.Random(k)
    # Round weights make many ties; "the" is in every movie and has low weights, "solo" in one.
    rows = [(m, "the", draw.randint(1, 4) / 64) for m in range(300)] + [(7, "solo", 0.5)]
    rows += [(m, f"t{t}", draw.randint(1, 32) / 64) for m in range(300) for t in {int(draw.paretovariate(0.5)) for _ in range(6)}]
    queries = ["the", "The t1", "t1 THE", "solo the", "solo", "t1 t2 t3", "t2-t2", "t5 the t1 t9", "unheard of", "", "x !", None, "the"]
    vectors = spark.createDataFrame(rows, "id bigint, term string, weight double")
    got = search.search(vectors, spark.createDataFrame([(q,) for q in queries], "name string"), k).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == every_movie(rows, queries, k)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "id bigint, term string, weight double")
    names = spark.createDataFrame([("war",)], "name string")
    assert search.search(none, names).count() == 0
    assert search.search(spark.createDataFrame([(1, "war", 1.0)], none.schema), names.limit(0)).count() == 0


def test_keywords_of_a_catalogue(spark, tiny):
    vectors = [tuple(r) for r in jobs.tfidf_vectors(spark, tiny).collect()]
    names = [r["keyword_name"] for r in jobs.explode_keywords(spark, tiny).collect()]
    got = {(r["query"], r["id"]): (r["rank"], r["score"]) for r in jobs.search_catalogue(spark, tiny).collect()}
    wanted = {(q, m): (rank, s) for q, m, rank, s in every_movie(vectors, names, 10)}
    assert wanted
    of = lambda found: sorted((q, rank, s) for (q, _), (rank, s) in found.items())  # sums in another order may round otherwise
    assert [x[:2] for x in of(got)] == [x[:2] for x in of(wanted)]
    assert [x[2] for x in of(got)] == pytest.approx([x[2] for x in of(wanted)], abs=2e-6)
