-- Per run: outcome counts and response-time percentiles over distinct log lines.
WITH log AS (
    SELECT DISTINCT run_id, movie_id, attempted_at, attempt, status, error, elapsed_ms, n_bytes
    FROM fetch_attempts
)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS n_titles,
       CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS n_retries,
       CAST(count(*) FILTER (WHERE status = 429) AS BIGINT) AS n_rate_limited,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS n_timeouts,
       CAST(count(*) FILTER (WHERE status IS NOT NULL AND status <> 200 AND status <> 429) AS BIGINT) AS n_errors,
       CAST(count(*) FILTER (WHERE status = 200 AND n_bytes IS NOT NULL) AS BIGINT) AS n_landed,
       round(quantile_cont(CAST(elapsed_ms AS DOUBLE), 0.5), 3) AS median_elapsed_ms,
       round(quantile_cont(CAST(elapsed_ms AS DOUBLE), 0.95), 3) AS p95_elapsed_ms
FROM log
GROUP BY run_id
