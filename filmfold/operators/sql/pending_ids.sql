-- Per run: selected ids without a document from an earlier-started run, unless the run is forced.
{candidates}
SELECT s.run_id, CAST(s.rank AS INTEGER) AS rank, s.movie_id
FROM selection AS s
JOIN ingest_runs AS r ON r.run_id = s.run_id
WHERE r.force OR NOT EXISTS (
    SELECT 1 FROM files AS f JOIN ingest_runs AS r2 ON r2.run_id = f.run_id
    WHERE f.movie_id = s.movie_id AND r2.started_at < r.started_at
)
