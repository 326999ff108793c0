WITH pages AS (
    SELECT run_id, page, results
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC) AS copy_rank
        FROM title_listing
    ) AS t
    WHERE copy_rank = 1
),
entries AS (
    SELECT run_id, page, unnest(results) AS e, generate_subscripts(results, 1) AS idx
    FROM pages
),
eligible AS (
    SELECT x.run_id, x.page, x.idx, x.e.id AS movie_id, x.e.popularity AS popularity,
           x.e.vote_count AS vote_count, r.target
    FROM entries AS x
    JOIN ingest_runs AS r ON r.run_id = x.run_id
    WHERE x.e.id IS NOT NULL AND x.e.id <> 0
      AND NOT coalesce(x.e.adult, false)
      AND x.e.vote_count IS NOT NULL AND x.e.vote_count >= r.min_votes
),
candidates AS (
    SELECT run_id, movie_id, popularity, vote_count, target,
           row_number() OVER (PARTITION BY run_id ORDER BY page, idx) AS rank
    FROM eligible
),
selection AS (
    SELECT run_id, movie_id, min(rank) AS rank
    FROM candidates
    WHERE rank <= target
    GROUP BY run_id, movie_id
),
files AS (
    SELECT DISTINCT path, run_id,
           CAST(regexp_extract(path, '(^|/)movie_([0-9]+)(~[0-9]+)?\.json$', 2) AS BIGINT) AS movie_id
    FROM movie_files
    WHERE regexp_matches(path, '(^|/)movie_([0-9]+)(~[0-9]+)?\.json$')
)
