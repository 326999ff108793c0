"""Plain SQL statements of the landing queries, for checking the DataFrame versions.

Each statement is written the direct way (``EXISTS`` subqueries per row) over
tables named ``ingest_runs``, ``title_listing``, ``fetch_attempts`` and
``movie_files``; the shared candidate selection lives in ``sql/_candidates.sql``.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def statement(name: str) -> str:
    candidates = _read("_candidates")
    text = _read(name)
    if "{landing}" in text:
        landing = _read("ingest_landing").replace("{candidates}", candidates)
        select = landing[landing.index("SELECT s.run_id"):]
        text = text.replace("{landing}", candidates + ", landing_rows AS (" + select + ")")
    return text.replace("{candidates}", candidates)


LANDING_QUERIES = [
    "discover_candidates", "pending_ids", "ingest_landing", "ingest_manifest", "resume_ingest", "fetch_outcomes", "late_landings",
]
