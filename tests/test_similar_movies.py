import os
import random
from collections import defaultdict
from urllib.parse import urlparse

import pytest

from filmfold.ml import features as MF
from filmfold.operators import similar
from filmfold.plans.catalogue import Catalogue


def all_pairs(rows, k):
    vectors = defaultdict(dict)
    for movie, term, weight in rows:
        vectors[movie][term] = weight
    out = {}
    for a, x in vectors.items():
        scores = [(-round(sum(w * y.get(t, 0) for t, w in x.items()), 9), b) for b, y in vectors.items() if b != a]
        out |= {(a, b): (rank, -s) for rank, (s, b) in enumerate(sorted(p for p in scores if p[0] < 0)[:k], 1)}
    return out


def check(got, rows, k):
    wanted = all_pairs(rows, k)
    found = {(r["id"], r["similar_id"]): r["similarity"] for r in got.collect()}
    of = lambda pairs: sorted((a, round(s, 6)) for (a, _), s in pairs)  # equal scores may stand in for each other
    assert of(found.items()) == of((p, s) for p, (_, s) in wanted.items())
    return found, wanted


@pytest.mark.parametrize("rare", [2, 64])
def test_same_neighbours_as_all_pairs(spark, rare):
    draw = random.Random(rare)
    rows = []
    for movie in range(120):
        terms = {"the"} | {f"t{int(draw.paretovariate(0.6))}" for _ in range(draw.randint(0, 12))}
        weights = {t: draw.random() * (0.1 if t == "the" else 1) + 0.01 for t in terms}
        length = sum(w * w for w in weights.values()) ** 0.5
        rows += [(movie, t, w / length) for t, w in weights.items()]
    rows += [(500, "alone", 1.0), (600, "twin", 1.0), (601, "twin", 1.0)]
    got = similar.similar(spark.createDataFrame(rows, "id bigint, term string, weight double"), 5, rare)
    found, _ = check(got, rows, 5)
    assert found[600, 601] == 1 and not [p for p in found if 500 in p]


def test_movies_of_a_catalogue(spark, tiny):
    vectors = MF.tfidf_vectors(Catalogue(spark, tiny).gold_movies)
    found, wanted = check(similar.similar(vectors), [tuple(r) for r in vectors.collect()], 10)
    assert len(found) == len(wanted) > 0


def test_pairs_that_share_common_words_are_not_stored(spark):
    def stored():
        files = [os.path.join(at, f) for at, _, names in os.walk(urlparse(spark.sparkContext.getCheckpointDir()).path) for f in names]
        return sum(os.path.getsize(f) for f in files)

    draw = random.Random(1)
    rows = [(movie, term, 0.3 + draw.random() / 10) for movie in range(2000) for term in ("the", "of", "and")]
    before = stored()
    got = similar.similar(spark.createDataFrame(rows, "id bigint, term string, weight double"), 3)
    assert got.count() == 6000
    assert stored() - before < 5_000_000  # four million pairs take more
