import hashlib
import os
import re
from collections import Counter

import numpy as np
from llm.conftest import texts

from filmfold.llm import pieces, quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality_row(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts_match_plain_counts(spark, odd_folder, empty_folder, data_dir, corpus):
    by_id = dict(enumerate(texts()))
    for r in queries.judge_quality(spark, odd_folder).collect():
        assert tuple(r)[1:7] == quality_row(by_id[r["doc_id"]]), by_id[r["doc_id"]]
        assert not (r["base_failed"] and r["kept"])
    by_id = {d["doc_id"]: d["text"] for d in corpus}
    rows = queries.judge_quality(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(by_id)
    for r in rows:
        assert tuple(r)[1:7] == quality_row(by_id[r["doc_id"]]), r
    assert queries.judge_quality(spark, empty_folder).count() == 0


def test_quality_rules_keep_good_texts_and_drop_bad_ones(spark, data_dir):
    rows = queries.judge_quality(spark, f"{data_dir}/sf0.1").join(
        spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").filter("quality is not null"), "doc_id"
    )
    share = {r[0]: r[1] for r in rows.selectExpr("quality", "double(kept) k").groupBy("quality").avg("k").collect()}
    assert share[1] > 0.97
    assert share[0] < 0.3


def test_languages_of_held_out_texts(spark, data_dir, odd_folder, empty_folder):
    rows = queries.identify_language(spark, f"{data_dir}/sf0.1")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "lang")
    told = rows.filter("held_out").join(docs.filter("lang is not null"), "doc_id")
    assert told.filter("lang = lang_pred").count() > 0.97 * told.count()
    assert rows.filter("score < 0 or score > 1").count() == 0
    by_id = dict(enumerate(texts()))
    for r in queries.identify_language(spark, odd_folder).collect():
        letters = any(c.isalpha() for c in by_id[r["doc_id"]] or "")
        assert (r["lang_pred"] in ("en", "de")) == letters, by_id[r["doc_id"]]
    assert queries.identify_language(spark, empty_folder).count() == 0


def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, odd_folder, empty_folder, data_dir, corpus):
    sp = library()

    def expected(text):
        ids = sp.encode(text or "", add_bos=True, add_eos=True)
        packed = np.array(ids, "<u4").tobytes()
        return len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(sp.decode(ids).encode()).hexdigest()

    for folder, by_id in (
        (odd_folder, dict(enumerate(texts()))),
        (f"{data_dir}/sf0.01", {d["doc_id"]: d["text"] for d in corpus}),
    ):
        for r in queries.encode_pieces(spark, folder).collect():
            assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == expected(by_id[r["doc_id"]]), by_id[r["doc_id"]]
            assert r["n_differ"] == 0
    assert queries.encode_pieces(spark, empty_folder).count() == 0


def test_merging_alone_equals_the_library(corpus):
    e = pieces.PieceEncoder(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for text in [t for t in texts() if t and len(t) < 5000] + [d["text"] for d in corpus[:40]]:
        assert e.merge("▁" + text.replace(" ", "▁")) == e.library.encode(text)


def test_rules_are_ordered_by_what_is_left_for_them():
    rules = [quality_rules.Rule(name, len) for name in ("wide", "same", "rare")]
    # "same" rejects nearly what "wide" does; once that is gone, "rare" rejects more.
    rejected = np.array([[1, 1, 0]] * 6 + [[1, 0, 0]] + [[0, 0, 1]] * 2 + [[0, 0, 0]] * 4, bool)
    order = lambda seconds: [r.name for r in quality_rules.cascade(rules, np.tile(seconds, (len(rejected), 1)), rejected)]
    assert order([1.0, 1.0, 1.0]) == ["wide", "rare", "same"]
    assert order([9.0, 1.0, 1.0]) == ["same", "rare", "wide"]
    assert [r.name for r in quality_rules.cascade(rules, np.empty(0), np.empty(0))] == ["wide", "same", "rare"]
