"""Made-up landed movie records for tests."""

import json


def landed(spark, docs):
    """A movie_files frame from (path, body) pairs; bodies given as dicts are serialised as JSON."""
    rows = []
    for i, (path, body) in enumerate(docs):
        text = body if isinstance(body, str) else json.dumps(body, indent=2)
        run = int(path.split("run=")[1].split("/")[0]) if "run=" in path else 1
        rows.append((path, run, None, len(text.encode()), text))
    return spark.createDataFrame(rows, "path string, run_id bigint, landed_at timestamp_ntz, size int, body string")


def movie(id_, **fields):
    """A made-up landed movie record for tests."""
    base = {"id": id_, "title": f"Film {id_}"}
    base.update(fields)
    return base
