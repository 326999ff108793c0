import math
import re

import pytest

from filmfold import jobs
from filmfold.ml import train
from filmfold.ml.transform import FeatureTransform
from filmfold.operators.features import TIER_LABELS
from filmfold.plans.catalogue import Catalogue
from filmfold.plans.learn import Learning
from filmfold.plans.store import LayerStore

MOVIES = "id bigint, search_text string, runtime double, popularity double, release_year bigint"


def plain_vectors(fit, movies):
    """Index and value of all non-zero features, in plain Python."""
    words = lambda text: re.findall(r"\w{2,}", (text or "").lower())
    df = {}
    for m in fit:
        for w in set(words(m[1])):
            df[w] = df.get(w, 0) + 1
    order = sorted(df, key=lambda w: (-df[w], w.encode()))
    idf = {w: math.log((1 + len(fit)) / (1 + df[w])) + 1 for w in df}
    out = {}
    for m in movies:
        weights = {w: words(m[1]).count(w) * idf[w] for w in set(words(m[1])) & set(df)}
        length = math.sqrt(sum(x * x for x in weights.values()))
        out[m[0]] = {order.index(w): x / length for w, x in weights.items()}
        for i in range(3):
            values = [f[2 + i] or 0 for f in fit]
            mean = sum(values) / len(values)
            deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)) or 1
            out[m[0]][len(df) + i] = ((m[2 + i] or 0) - mean) / deviation
    return out


def test_vectors_of_known_terms_and_after_loading(spark, tmp_path):
    fit = [(1, "Space war, SPACE opera", 90.0, 1.0, 1999), (2, "War é1 xx", 100.0, None, 2001), (3, None, None, 3.0, None)]
    more = [*fit, (4, "space unknown", 90.0, 1.0, 1999), (5, "only unknown terms", 95.0, 2.0, 2000), (6, "", None, None, None)]
    model = FeatureTransform.fit(spark.createDataFrame(fit, MOVIES))
    model.save(str(tmp_path / "features"))
    wanted = plain_vectors(fit, more)
    movies = spark.createDataFrame(more, MOVIES)
    first, again = (
        {r["id"]: r["features"] for r in m.transform(movies).collect()}
        for m in (model, FeatureTransform.load(spark, str(tmp_path / "features")))
    )
    assert first == again and set(first) == set(wanted)
    for movie, vector in first.items():
        assert vector.size == 5 + 3
        got = dict(zip(vector.indices.tolist(), vector.values.tolist(), strict=True))
        assert list(got) == sorted(got)
        for i in range(vector.size):
            assert math.isclose(got.get(i, 0.0), wanted[movie].get(i, 0.0), abs_tol=1e-12), (movie, i)


@pytest.fixture(scope="module")
def quick_fits():
    """Small models, as these tests compare them with themselves."""
    grow, steps = train.forest, train.MAX_ITER
    train.forest, train.MAX_ITER = lambda: grow(trees=5, depth=3), 5
    yield
    train.forest, train.MAX_ITER = grow, steps


def test_saved_models_repeat_what_the_training_jobs_told(spark, tiny, tmp_path, quick_fits):
    store = LayerStore(spark, str(tmp_path / "store"))
    learning = Learning(Catalogue(spark, tiny), store)
    learning.save_engagement()
    learning.save_genre()
    learning.save_revenue_tier()
    models = {kind: store.current(kind) for kind in ("models-engagement", "models-genre", "models-revenue-tier")}

    scores = {r["id"]: r for r in jobs.score_catalogue(spark, tiny, store).collect()}
    assert models == {kind: store.current(kind) for kind in models}  # nothing was trained again
    gold = {r["id"]: r["is_test"] for r in learning.inputs.collect()}
    assert {i: r["is_test"] for i, r in scores.items()} == gold
    told = learning.engagement_predictions().collect()
    test = {i for i, held in gold.items() if held}
    for model in ("logreg", "forest", "svm"):
        rows = [r for r in told if r["model"] == model]
        assert {r["id"] for r in rows} == test and len(rows) == len(test)
        for r in rows:
            assert r["score"] == scores[r["id"]][f"{model}_score"] and 0 <= r["score"] <= 1
            assert model == "svm" or r["prediction"] == int(r["score"] > 0.5)
    genres = {i: [] for i in test}
    for r in learning.genre_long().filter("predicted = 1").collect():
        genres[r["id"]].append(r["genre"])
    assert {i: sorted(names, key=str.encode) for i, names in genres.items()} == {i: scores[i]["predicted_genres"] for i in test}
    tiers = {r["id"]: TIER_LABELS[r["prediction"]] for r in learning.revenue_tier_predictions().collect()}
    assert tiers == {i: scores[i]["predicted_tier"] for i in test}
