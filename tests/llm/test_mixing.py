import re

from llm.conftest import texts

from filmfold.llm import mixing, queries


def plain_targets(sizes):
    """Share by weight, cut at three times the size, share the rest again, until nothing is over."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    out, open_ = {}, set(order)
    while open_:
        rest = sum(sizes.values()) - sum(out.values())
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if rest * weight[s] / total > 3 * sizes[s]}
        if not over:
            return out | {s: rest * weight[s] / total for s in open_}
        out |= {s: 3.0 * sizes[s] for s in over}
        open_ -= over
    return out


def check(rows, docs):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for d in docs:
        sizes[d["source"]] = sizes.get(d["source"], 0) + size(d["text"])
    wanted = plain_targets(sizes)
    by_id = {d["doc_id"]: d for d in docs}
    assert len(rows) == len(docs)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        d = by_id[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size(d["text"]), sizes[d["source"]])
        assert abs(r["target"] - wanted[d["source"]]) < 1e-6 * (1 + wanted[d["source"]])
        assert r["taken"] in [k * r["size"] for k in range(4)]
        taken[d["source"]] += r["taken"]
    return taken, wanted


def test_targets_and_copies(spark, odd_folder, empty_folder, odd_docs, data_dir):
    check(queries.mix_sources(spark, odd_folder).collect(), odd_docs.collect())
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    rows = queries.mix_sources(spark, folder).collect()
    taken, wanted = check(rows, docs)
    by_id = {d["doc_id"]: d["source"] for d in docs}
    for source in taken:
        assert abs(taken[source] - wanted[source]) < 0.05 * wanted[source] + max(r["size"] for r in rows if by_id[r["doc_id"]] == source)
    assert sorted(rows) == sorted(queries.mix_sources(spark, folder).collect())
    assert queries.mix_sources(spark, empty_folder).count() == 0


def test_sources_that_cannot_fill_their_share(spark):
    rows = [("a", 1), ("b", 100), ("c", 1000), ("d", 0), (None, 10)]
    out = mixing.targets(spark.createDataFrame(rows, "source string, size bigint")).collect()
    wanted = plain_targets(dict(rows))
    assert {r["source"]: round(r["target"], 6) for r in out} == {k: round(v, 6) for k, v in wanted.items()}


def test_mixed_corpus_has_the_planned_rows(spark, odd_docs, no_docs):
    planned = {}
    for r in mixing.plan_mix(odd_docs).collect():
        planned[r["doc_id"]] = max(r["copies"], planned.get(r["doc_id"], 0))
    mixed = mixing.mix(odd_docs)
    assert mixed.schema == odd_docs.schema
    n = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    repeated = 6  # this row is there twice
    assert {(i, k * (2 if i == repeated else 1)) for i, k in planned.items() if k} == set(n.items())
    assert mixing.mix(no_docs).count() == 0
    assert len(texts()) == odd_docs.count() - 1
