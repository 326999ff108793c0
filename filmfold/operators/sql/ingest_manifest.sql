-- Per run and status, zero counts kept, with the run's number of distinct selected ids.
{landing}
, landing AS (SELECT * FROM landing_rows),
statuses AS (SELECT unnest(['saved', 'failed', 'skipped', 'pending']) AS status)
SELECT r.run_id, st.status,
       CAST((SELECT count(*) FROM landing AS l WHERE l.run_id = r.run_id AND l.status = st.status) AS BIGINT) AS n,
       CAST((SELECT count(*) FROM landing AS l WHERE l.run_id = r.run_id) AS BIGINT) AS selected
FROM ingest_runs AS r, statuses AS st
