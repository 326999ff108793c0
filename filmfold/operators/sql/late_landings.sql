-- Per run: landed documents before the run's start or after its stop, with the largest gaps in seconds.
WITH files AS (SELECT DISTINCT path, run_id, landed_at FROM movie_files),
x AS (
    SELECT f.run_id, f.landed_at, r.started_at, r.stopped_at
    FROM files AS f JOIN ingest_runs AS r ON r.run_id = f.run_id
)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS n_documents,
       CAST(count(*) FILTER (WHERE landed_at < started_at) AS BIGINT) AS n_before_start,
       CAST(count(*) FILTER (WHERE stopped_at IS NOT NULL AND landed_at > stopped_at) AS BIGINT) AS n_after_stop,
       max(CASE WHEN landed_at < started_at THEN (epoch_us(started_at) - epoch_us(landed_at)) / 1e6 END) AS max_skew_seconds,
       max(CASE WHEN stopped_at IS NOT NULL AND landed_at > stopped_at THEN (epoch_us(landed_at) - epoch_us(stopped_at)) / 1e6 END) AS max_late_seconds
FROM x
GROUP BY run_id
