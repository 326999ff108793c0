import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from llm.conftest import texts

from filmfold.llm import neural_lm, queries, weak_labels


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def check_scores(rows, docs):
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in docs}
    c = Counter(t for i, x in docs.items() if not held_out[i] for t in tokens(x))
    n, v = sum(c.values()), len(c)
    for r in rows:
        own = tokens(docs[r["doc_id"]])
        base = sum(math.log10((c[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"]) == (held_out[r["doc_id"]], len(own), sum(c[t] > 0 for t in own))
        assert r["train_tokens"] == n
        assert abs(r["base_score"] - base) < 1e-6 * (1 - base)
        assert r["score"] < 0


def test_text_scores(spark, empty_folder, data_dir, corpus):
    docs = {d["doc_id"]: d["text"] for d in corpus}
    rows = queries.score_language_model(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(docs)
    check_scores(rows, docs)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert queries.score_language_model(spark, empty_folder).count() == 0


def test_rare_words_are_counted_in_a_join(spark, odd_docs, monkeypatch):
    read = neural_lm.read_vocabulary
    monkeypatch.setattr(neural_lm, "read_vocabulary", lambda counts: read(counts, 50))
    from pyspark.sql import functions as F

    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    distinct = odd_docs.dropDuplicates(["doc_id"])
    check_scores(neural_lm.score_texts(distinct, ~held).collect(), dict(enumerate(texts())))


def test_words_have_their_own_context_and_normalised_probabilities(spark):
    # Made-up pairs of words: each first word has its own second one, and all first and all second words end alike.
    import random

    draw = random.Random(3)
    lines = [" ".join(f"a{k}xx b{k}yy" for k in draw.choices(range(100), k=50)) for _ in range(600)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id int, text string").repartition(2)
    v = neural_lm.read_vocabulary(neural_lm.word_counts(docs, "text"))
    assert len(v.words) == 201
    rows = neural_lm.train(docs, "text", v, passes=10)
    every = np.arange(len(v.share))
    p = 10 ** neural_lm.log_probabilities(v, rows, every * 0 + 3, every * 0 + 7, every)
    assert abs(p.sum() - 1) < 1e-4
    asked = spark.createDataFrame([(1, "a5xx b5yy a6xx b6yy"), (2, "a5xx b6yy a6xx b5yy")], "doc_id int, text string")
    from pyspark.sql import functions as F

    scores = {r["doc_id"]: r["score"] for r in neural_lm.score_texts(docs.filter("doc_id > 2").union(asked), F.col("doc_id") > 2, passes=10).collect()}
    assert scores[1] > scores[2] + 1


def test_classifier_agrees_with_labels_it_never_saw(spark, data_dir, odd_folder, empty_folder):
    rows = queries.classify_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").filter("quality is not null")
    share = {r[0]: r[1] for r in rows.join(labels, "doc_id").selectExpr("quality", "double(kept) k").groupBy("quality").avg("k").collect()}
    assert share[1] > 0.97
    assert share[0] < 0.35
    kept = {r["doc_id"]: r["score"] for r in queries.classify_quality(spark, odd_folder).collect()}
    assert set(kept) == set(range(len(texts())))
    assert kept[0] == kept[1] == kept[2] == 0
    assert queries.classify_quality(spark, empty_folder).count() == 0


def test_estimated_accuracies():
    draw = np.random.default_rng(1)
    good = draw.random(5000) < 0.8
    right = np.array([0.95, 0.9, 0.9, 0.85, 0.8, 0.75, 0.7, 0.7])
    agree = draw.random((5000, 8)) < right
    votes = np.where(agree == good[:, None], weak_labels.GOOD, weak_labels.BAD)
    votes[draw.random(votes.shape) < 0.2] = weak_labels.NO_VOTE
    patterns, n = np.unique(votes @ 3 ** np.arange(8), return_counts=True)
    model = weak_labels.fit_labels(patterns, n)
    assert np.abs(model.accuracy - right).max() < 0.06
    assert ((model.good[votes @ 3 ** np.arange(8)] > 0.5) == good).mean() > 0.95


def test_votes_on_made_up_junk():
    cast = list(weak_labels.votes_of(pa.array(["word " * 40, "### *** ab " * 9, "SHOUTING LOUDLY NOW! " * 9, None])))
    bad = [{weak_labels.LABELLERS[i] for i in np.flatnonzero(v == weak_labels.BAD)} for v in cast]
    assert "stutter" in bad[0] and "symbols" in bad[1] and {"capitals", "exclamations"} <= bad[2] and not bad[3]
