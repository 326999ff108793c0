import hashlib
import re
import time

from llm.conftest import texts

from filmfold.llm import licenses, queries, secret_scan

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def secrets_of(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))
    count = lambda kind: sum(f[2] == kind for f in found)
    return count("assign"), count("access"), count("hex"), hashlib.sha256(spans.encode()).hexdigest()


def check_secrets(rows, docs):
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[1:5] == secrets_of(docs[r["doc_id"]]), docs[r["doc_id"]]


def test_secrets_match_a_plain_search(spark, odd_folder, empty_folder, data_dir, corpus):
    by_id = dict(enumerate(texts()))
    rows = queries.scan_secrets(spark, odd_folder).collect()
    check_secrets([r for i, r in enumerate(rows) if r not in rows[:i]], by_id)
    assert len(rows) == len(by_id) + 1
    check_secrets(queries.scan_secrets(spark, f"{data_dir}/sf0.01").collect(), {d["doc_id"]: d["text"] for d in corpus})
    assert queries.scan_secrets(spark, empty_folder).count() == 0


def test_only_new_contents_and_rule_versions_are_scanned(spark, tmp_path):
    # Made-up credentials.
    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([("a", 1, "token=abcdef1"), ("b", 1, "token=abcdef1"), ("c", 1, None)], "path string, v int, body string")
    second = first.union(spark.createDataFrame([("a", 2, "xx token=abcdef2")], first.schema))
    one, two = secret_scan.Rule("word", "token=[a-z]+"), secret_scan.Rule("word", "token=[a-z0-9]+", version=2)
    scanned = lambda: sorted((r["scanned"], len(r["findings"])) for r in secret_scan.read_ledger(spark, ledger).collect())
    spans = lambda df: {(r["path"], r["v"]): [(f["start"], f["end"]) for f in r["findings"]] for r in df.collect()}
    assert spans(secret_scan.scan(first, "body", ledger, [one])) == {("a", 1): [(0, 12)], ("b", 1): [(0, 12)], ("c", 1): []}
    assert scanned() == [(["word@1"], 0), (["word@1"], 1)]
    assert spans(secret_scan.scan(second, "body", ledger, [one]))[("a", 2)] == [(3, 15)]
    assert len(scanned()) == 3
    secret_scan.scan(second, "body", ledger, [one])
    assert len(scanned()) == 3
    assert spans(secret_scan.scan(second, "body", ledger, [two]))[("b", 1)] == [(0, 13)]
    assert len(scanned()) == 6


def test_redaction_masks_overlapping_spans_once(spark, tmp_path):
    # Made-up credentials.
    docs = spark.createDataFrame([(1, "é token: deadbeefdeadbeefdeadbeef! ok"), (2, "clean"), (3, None)], "doc_id int, text string")
    found = secret_scan.scan(docs, "text", str(tmp_path / "ledger"))
    out = {r[0]: r[1] for r in found.select("doc_id", secret_scan.redacted(found["text"], found["findings"])).collect()}
    assert out == {1: "é [removed]! ok", 2: "clean", 3: None}


def test_redaction_removes_the_body_of_private_keys(spark, tmp_path):
    # Made-up keys: the lines are no base64 of anything.
    lines = ["MIIB" + "Qx7+" * 15, "a/Zz" * 16, "Tail9=="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    bodies = {
        "\n".join([head, *lines, end]): "",
        "\r\n".join([head, *fields, *lines, end]): "",
        "\\n".join([head, *lines, end]): "",
        " ".join([head, *lines, end]): "",
        "\n".join([head, *lines]): "",
        "\n".join([head, *fields, *lines]): "",
        "\n".join([head, *["b/Yy" * 16] * 5000, end]): "",
        "\n".join([head, *["> quoted b/Yy"] * 20_000, end]): "",
        head: " is how a key begins",
    }
    rows = [(i, f"before {key}{rest}\nAnd after.") for i, (key, rest) in enumerate(bodies.items())]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id int, text string"), "text", str(tmp_path / "ledger"))
    out = dict(found.select("doc_id", secret_scan.redacted(found["text"], found["findings"])).collect())
    assert out == {i: f"before [removed]{rest}\nAnd after." for i, rest in enumerate(bodies.values())}


def test_long_runs_of_letters_are_read_once(spark, tmp_path):
    # Made up: what a web token starts with, over and over, and one invented token.
    token = ".".join(["eyJ" + "a" * 9, "b" * 9, "c_-" * 9])
    rows = [(1, "eyJ" * 300_000), (2, f"x {token} y"), (3, "AKIA" * 100_000 + " xoxb-" + "ghp_" * 100_000)]
    start = time.monotonic()
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id int, text string"), "text", str(tmp_path / "ledger"))
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", secret_scan.described(found["findings"]).alias("s")).collect()}
    assert time.monotonic() - start < 60  # a reading from every place would take an hour
    assert spans[1] == "" and spans[2] == f"web_token:2:{2 + len(token)}"


def license_row(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        hits += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in hits]
    base = sorted({label for _, label in hits})
    more, best = set(base), 0.0
    for label, notice, telling in licenses.NOTICES:
        wording = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", notice.lower())
        own, width = set(wording), -(-len(wording) * 5 // 4)
        places = [i for i, w in enumerate(words) if w in own]
        for i in places:
            window = set(words[max(0, i - width + 1) : i + 1]), set(words[i : i + width])
            share = max(len(own & w) * (set(telling.split()) <= w) for w in window) / len(own)
            if share >= licenses.THRESHOLD:
                more.add(label)
                best = max(best, share)
    return (
        len(words), len(hits), min(starts, default=None), max(starts, default=None),
        ",".join(base), ",".join(sorted(more)), 1.0 if hits else best,
    )


def test_licenses_match_a_plain_comparison(spark, odd_folder, empty_folder, data_dir, corpus):
    by_id = dict(enumerate(texts()))
    for r in queries.find_licenses(spark, odd_folder).collect():
        assert tuple(r)[1:] == license_row(by_id[r["doc_id"]]), by_id[r["doc_id"]]
    by_id = {d["doc_id"]: d["text"] for d in corpus}
    rows = queries.find_licenses(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(by_id)
    for r in rows:
        assert tuple(r)[1:] == license_row(by_id[r["doc_id"]]), r
    assert queries.find_licenses(spark, empty_folder).count() == 0


def test_notices_are_found_across_lines_but_not_in_scattered_words(spark):
    wrapped = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
        "gpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU GPL",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0",
    }
    scattered = " ".join(f"{w} and so on and so forth" for w in wrapped["mpl-2.0"].split())
    docs = spark.createDataFrame([*enumerate(f"x y\n{t}\nz" for t in wrapped.values()), (3, scattered)], "doc_id int, text string")
    found = {r["doc_id"]: r["notice_labels"] for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: ["bsd"], 1: ["gpl"], 2: ["mpl-2.0"], 3: []}


def test_a_notice_needs_the_words_that_tell_it_from_others(spark):
    labels = {
        "Released under the BSD License": [],
        "Released under the Apache License": [],
        "Released under the MIT License": ["mit"],
        "Licensed under CC BY 4.0": [],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc"],
        "This work is licensed under the GNU General Public License, version 2": [],
        "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": ["gpl"],
    }
    docs = spark.createDataFrame(list(enumerate(labels)), "doc_id int, text string")
    found = {r["doc_id"]: r["notice_labels"] for r in licenses.scan_licenses(docs).collect()}
    assert found == dict(enumerate(labels.values()))
