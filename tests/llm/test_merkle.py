import hashlib

from pyspark.sql import functions as F

from filmfold.llm import merkle


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def told(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(digests):
    """The root of a list of leaves, and each leaf's siblings before and after it on every level."""
    proofs, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, held = [], []
        for at in range(0, len(digests), 16):
            run = digests[at : at + 16]
            for i in range(len(run)):
                for leaf in below[at + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            up.append(joined(*run))
            held.append(sum(below[at : at + 16], []))
        digests, below = up, held
    return digests[0], proofs


def plain_manifest(rows):
    groups = {}
    for r in rows:
        fields = (r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"])
        groups.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, joined(*map(told, fields)), r["doc_id"]))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(groups[s]), *plain_tree([x[2] for x in sorted(groups[s])])) for s in sources]
    root, last = plain_tree([subroot for _, subroot, _ in trees])
    return [
        (leaf[3], leaf[2], subroot, root, proof + above)
        for (leaves, subroot, proofs), above in zip(trees, last, strict=True)
        for leaf, proof in zip(leaves, proofs, strict=True)
    ]


def check(docs):
    got = merkle.manifest(docs)
    rows = [(*r[:4], [tuple(x) for x in r["proof"]]) for r in got.collect()]
    order = lambda r: (r[1], str(r[0]), r[4])
    assert sorted(rows, key=order) == sorted(plain_manifest(docs.collect()), key=order)
    assert got.filter(merkle.folded(got.leaf, got.proof) != got.root).count() == 0
    return got


def made(spark, sizes):
    rows = [(i, f"text {i}", "en", source, 1) for source, n in sizes for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_trees_of_all_heights(spark):
    check(made(spark, [("one", 1), ("run", 16), ("more", 17), ("block", 256), ("over", 257), ("é", 4100), (None, 3)]))
    check(made(spark, [(f"source {i}", 1) for i in range(300)]))
    check(made(spark, [("only", 1)]))


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("size", "n_chars").withColumn("root", odd_docs.text)
    nameless = docs.filter("doc_id = 20").selectExpr("null doc_id", "text", "lang", "source", "n_chars", "findings", "root")
    check(docs.union(nameless))
    assert merkle.manifest(docs.limit(0)).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = made(spark, [("a", 40), ("b", 2)])
    forged = merkle.digest_of(docs.doc_id, docs.source, docs.lang, docs.n_chars, F.concat(docs.text, F.lit("!")))
    out = merkle.manifest(docs, also=forged)
    assert out.filter(merkle.folded(out.also, out.proof) == out.root).count() == 0
