import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from llm.conftest import prose, texts
from pyspark.sql import functions as F

from filmfold.llm import jaccard, queries, topk
from filmfold.llm.components import components


def groups_of(docs):
    """Compare all pairs: (number of 5-word shingles, least id reached) per id."""
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(docs), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= 80 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in docs}


def changed(text, share, seed):
    """A made-up near copy: some words replaced."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.random()}" if draw.random() < share else w for w in text.split(" "))


def test_groups_match_all_pairs(spark, odd_folder, empty_folder, data_dir, corpus):
    for folder, docs in (
        (odd_folder, dict(enumerate(texts()))),
        (f"{data_dir}/sf0.01", {d["doc_id"]: d["text"] for d in corpus}),
    ):
        rows = queries.link_similar(spark, folder).collect()
        assert {r[0]: (r[1], r[2]) for r in rows} == groups_of(docs)
    assert len(rows) == len(corpus)
    assert queries.link_similar(spark, empty_folder).count() == 0


def test_one_large_group_of_near_copies_and_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 40)  # so that the group needs several blocks
    base, passage = prose(1, 200), prose(2, 60)
    docs = {i: changed(base, 0.002 * (i % 13), i) for i in range(150)}
    docs |= {i: passage + " " + prose(1000 + i, 40 + i % 50) for i in range(150, 260)}
    df = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    wanted = groups_of(docs)
    assert 1 < len({w[1] for w in wanted.values()}) < 260
    assert {r[0]: (r[1], r[2]) for r in jaccard.similar_groups(df).collect()} == wanted


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (201, 202), (202, 201)]
    rows = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    roots = {}
    for r in rows:
        roots.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, roots.values())) == [list(range(41)), list(range(100, 140)), [201, 202]]


def nearest(vectors, k):
    """Score every query against every row in whole numbers."""
    whole = [(i, np.floor(64 * np.array(v, float)).astype(int)) for i, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, q in whole:
        if i % 20 == 0:
            found = sorted((-int(q @ x), j) for j, x in whole if j != i and len(x) == len(q))[:k]
            out |= {(i, r, j, -s) for r, (s, j) in enumerate(found, 1)}
    return out


def test_search_matches_all_scores(spark, data_dir, tmp_path, monkeypatch):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/sf0.01/embeddings.parquet").to_pydict()
    expected = nearest(list(zip(table["vec_id"], table["embedding"], strict=True)), 20)
    assert {tuple(r) for r in queries.search_vectors(spark, f"{data_dir}/sf0.01").collect()} == expected
    monkeypatch.setattr(topk, "BLOCK", 8)
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.01, 1.0]) for _ in range(4)]) for i in range(300)]  # many ties
    rows += [(300, None), (320, [1.0, None, 0.0, 0.0]), (340, [float("nan"), 0.0, 0.0, 0.0]), (360, [float("inf")] * 4), (380, [2.0]), (381, [1.5]), (400, [])]
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    pq.write_table(pa.Table.from_pylist([{"vec_id": i, "embedding": v} for i, v in rows], schema), tmp_path / "embeddings.parquet")
    assert {tuple(r) for r in queries.search_vectors(spark, str(tmp_path)).collect()} == nearest(rows, 20)


def test_search_of_repeated_and_of_no_vectors(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = topk.search(vectors, F.col("vec_id") == 0, 3).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 8192), (0, 2, 1, 8192), (0, 3, 2, 2048)]
    assert topk.search(vectors, F.col("vec_id") == 9, 3).count() == 0
    assert topk.search(vectors.limit(0), F.col("vec_id") == 0, 3).count() == 0
