import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from llm.conftest import ODD

from filmfold.llm import chat_format, prefix_trie, radix_tree

# Made-up turns; some look like the markup of a formatted chat.
MARKUP = ["### ", "####", "\\", "\\\\#", "</turn>\n", "</turn", ">", ": ", ":", "\\### Assistant: </turn> ok", "#\\##", "é</turn>😀", "<\\/turn>"]
TURNS = "conv_id bigint, turn bigint, role string, text string, chat string, depth int"


@pytest.fixture(scope="module")
def odd_turns(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 5, 8, 40])):
            role = draw.choice(["user", "assistant", "assistant", "system", None, "", "a: b", "Assistant", *MARKUP[:6]])
            rows.append((conv, turn, role, draw.choice([*MARKUP, *ODD]), "x", 1))
    rows += [(None, None, None, None, None, None), (None, 1, "assistant", "b", "x", 1), (3, None, "user", "first", "x", 1), rows[0], rows[5]]
    return spark.createDataFrame(rows, TURNS).repartition(5)


def by_conversation(turns):
    full = lambda x: (x is not None, x if isinstance(x, int) else (x or "").encode())
    out = {}
    for r in sorted(turns.collect(), key=lambda r: [full(r[c]) for c in ("turn", "role", "text")]):
        out.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    return out


def test_chats_read_back_as_they_were_written(spark, odd_turns):
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "7")  # conversations go on over several batches
    try:
        chats = chat_format.format_chats(odd_turns)
        rows = chats.select(
            "conv_id",
            "chat",
            chat_format.turns_of(chats.chat).alias("turns"),
            chat_format.learned_texts(chats.chat, chats.loss).alias("learned"),
        ).collect()
    finally:
        spark.conf.set(limit, before)
    wanted = by_conversation(odd_turns)
    assert len(rows) == len(wanted)
    for r in rows:
        turns = wanted[r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["learned"] == [text for role, text in turns if role == "assistant"]
        assert r["chat"].count("###") == r["chat"].count("</turn>") == len(turns)
    assert chat_format.format_chats(odd_turns.limit(0)).count() == 0


def test_long_texts_are_copied_in_steps():
    texts = ["a" * 3_000_000 + "</turn>", "", "é" * 700_000, None]
    chats, loss = chat_format.assemble(pa.array(["user", "assistant", "assistant", "user"]), pa.array(texts), np.array([0, 2, 4]))
    first, second = chats.to_pylist()
    assert first == "### user: " + texts[0].replace("</", "<\\/") + "</turn>\n### assistant: </turn>\n"
    assert second == "### assistant: " + texts[2] + "</turn>\n### user: </turn>\n"
    assert loss.to_pylist() == [[{"start": len(first) - 8, "end": len(first) - 8}], [{"start": 15, "end": 700_015}]]


def plain_trie(convs):
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    longer = {}
    for start in members:
        if start:
            longer.setdefault(start[:-1], []).append(start)
    leaves, saving = {}, {}
    for start in sorted(members, key=len, reverse=True):
        below = longer.get(start, [])
        leaves[start] = sum(leaves[x] for x in below) or 1
        saving[start] = (len(members[start]) - 1) * (len(start[-1][1]) if start else 0) + sum(saving[x] for x in below)
    out = []
    for start, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        counts = (len(ids), len(longer.get(start, [])), leaves[start], saving[start])
        out.append((min(ids), len(start), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [1, 3, 1 << 16])
def test_trie_of_shared_beginnings(spark, most):
    draw = random.Random(most)
    parts = [("user", "a"), ("user", "é!"), ("assistant", "a"), ("", ""), ("user", "longer text")]
    convs = {c: [draw.choice(parts[: draw.choice([1, 2, 5])]) for _ in range(draw.choice([0, 1, 2, 3, 6]))] for c in range(150)}
    convs |= {c: [parts[0], parts[1]] for c in range(200, 240)} | {300: [parts[2]] * 70, 301: [parts[2]] * 69}
    rows = [(c, i, role or None, text or None, "x", 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(4), ids, most=most)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(convs)


def test_trie_of_odd_turns(spark, odd_turns):
    known = odd_turns.filter("conv_id is not null")
    got = prefix_trie.prefix_trie(known, most=20).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(by_conversation(known))
    whole = prefix_trie.prefix_trie(odd_turns)
    assert whole.filter("depth = 0").first()["n_convs"] == len(by_conversation(known))
    assert prefix_trie.prefix_trie(odd_turns.limit(0)).count() == 0


def test_radix_tree_keeps_every_key_in_order():
    draw = random.Random(3)
    keys = list({bytes(draw.choice([range(256), b"ab"])[draw.randrange(2)] for _ in range(draw.randrange(6))) for _ in range(300)})
    keys += [bytes([i, j]) for i in range(0, 256, 5) for j in range(i)]
    root = radix_tree.Node(b"")
    draw.shuffle(keys)
    for key in keys:
        radix_tree.insert(root, key, key or b"empty")

    def values(node):
        if node.value is not None:
            yield node.value
        for child in node.children:
            yield from values(child)

    assert list(values(root)) == [k or b"empty" for k in sorted(set(keys))]
