-- Per run: eligible listing entries ranked in (page, index) order, first target kept.
{candidates}
SELECT run_id, CAST(rank AS INTEGER) AS rank, movie_id, popularity, vote_count
FROM candidates
WHERE rank <= target
