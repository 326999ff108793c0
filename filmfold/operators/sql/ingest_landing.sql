-- Outcome of every distinct selected id of every run; the first matching status wins.
{candidates}
SELECT s.run_id, CAST(s.rank AS INTEGER) AS rank, s.movie_id,
       CASE
           WHEN EXISTS (SELECT 1 FROM files AS f WHERE f.run_id = s.run_id AND f.movie_id = s.movie_id) THEN 'saved'
           WHEN EXISTS (SELECT 1 FROM fetch_attempts AS a WHERE a.run_id = s.run_id AND a.movie_id = s.movie_id) THEN 'failed'
           WHEN NOT r.force AND EXISTS (
               SELECT 1 FROM files AS f JOIN ingest_runs AS r2 ON r2.run_id = f.run_id
               WHERE f.movie_id = s.movie_id AND r2.started_at < r.started_at
           ) THEN 'skipped'
           ELSE 'pending'
       END AS status
FROM selection AS s
JOIN ingest_runs AS r ON r.run_id = s.run_id
