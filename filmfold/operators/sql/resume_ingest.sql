-- What the latest interrupted run still has to fetch.
{candidates}
, resumed AS (
    SELECT run_id, started_at, force
    FROM ingest_runs
    WHERE stopped_at IS NULL
    ORDER BY started_at DESC, run_id DESC
    LIMIT 1
)
SELECT s.run_id, CAST(s.rank AS INTEGER) AS rank, s.movie_id
FROM selection AS s
JOIN resumed AS r ON r.run_id = s.run_id
WHERE CASE
    WHEN r.force THEN NOT EXISTS (SELECT 1 FROM files AS f WHERE f.run_id = r.run_id AND f.movie_id = s.movie_id)
    ELSE NOT EXISTS (
        SELECT 1 FROM files AS f JOIN ingest_runs AS r2 ON r2.run_id = f.run_id
        WHERE f.movie_id = s.movie_id AND r2.started_at <= r.started_at
    )
END
