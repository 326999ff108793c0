"""Incremental landing over the run, listing, fetch and file logs.

A run selects eligible listing entries in listing order (first ``target``),
skips titles landed by an earlier run unless forced, and reports each selected
title's outcome.  "Already landed" is answered per title from a one-row-per-id
aggregate (the earliest start of a run that landed it), so no run is ever
paired with every landing of a popular title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.ordering import with_global_rank
from filmfold.sources.landing import file_movie_id

STATUSES = ["saved", "failed", "skipped", "pending"]


def latest_pages(title_listing: DataFrame) -> DataFrame:
    """One copy per (run, page): the one fetched last (copies fetched at the same time are identical)."""
    return title_listing.groupBy("run_id", "page").agg(
        F.max_by(F.struct("results", "total_pages", "fetched_at"), F.col("fetched_at")).alias("p")
    ).select("run_id", "page", "p.results", "p.fetched_at")


def eligible_entries(ingest_runs: DataFrame, title_listing: DataFrame) -> DataFrame:
    """The listing entries ``e`` that their run may select, with their page, its fetch time and the run's target."""
    pages = latest_pages(title_listing)
    entries = pages.select("run_id", "page", "fetched_at", F.posexplode("results").alias("idx", "e"))
    runs = ingest_runs.select("run_id", "target", "min_votes")
    # Runs are one row each and few relative to entries; the planner picks the join strategy.
    return entries.join(runs, "run_id").filter(
        F.col("e.id").isNotNull()
        & (F.col("e.id") != 0)
        & ~F.coalesce(F.col("e.adult"), F.lit(False))
        & F.col("e.vote_count").isNotNull()
        & (F.col("e.vote_count") >= F.col("min_votes"))
    )


def discover_candidates(ingest_runs: DataFrame, title_listing: DataFrame) -> DataFrame:
    """Per run, eligible listing entries in (page, array index) order, ranked, first ``target`` kept."""
    eligible = eligible_entries(ingest_runs, title_listing)
    # A run's window holds its own listing, which is bounded by its target pages.
    w = Window.partitionBy("run_id").orderBy("page", "idx")
    ranked = eligible.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= F.col("target")).select(
        "run_id",
        "rank",
        F.col("e.id").alias("movie_id"),
        F.col("e.popularity").alias("popularity"),
        F.col("e.vote_count").alias("vote_count"),
    )


def refresh_queue(ingest_runs: DataFrame, title_listing: DataFrame, movies: DataFrame) -> DataFrame:
    """Listed titles whose stored record is missing or has fewer votes than the listing last showed, most urgent first."""
    last = F.max(F.struct("fetched_at", F.col("e.vote_count").alias("votes"))).alias("last")
    listed = eligible_entries(ingest_runs, title_listing).groupBy(F.col("e.id").alias("movie_id")).agg(last)
    stored = movies.select(F.col("id").alias("movie_id"), F.col("vote_count").cast("double").alias("stored_votes"))
    due = (
        listed.join(stored, "movie_id", "left")
        .select("movie_id", F.col("last.votes").cast("bigint").alias("listed_votes"), "stored_votes")
        .withColumn("votes_behind", F.col("listed_votes") - F.col("stored_votes"))
        .filter("stored_votes is null or votes_behind > 0")
    )
    urgency = [F.col("stored_votes").isNotNull(), F.desc(F.coalesce("votes_behind", "listed_votes")), F.col("movie_id")]
    return with_global_rank(due, urgency).select("movie_id", "rank", "listed_votes", "stored_votes", "votes_behind")


def chart_movement(ingest_runs: DataFrame, title_listing: DataFrame) -> DataFrame:
    """Per run and listed title, its place, and how far it climbed since the last earlier listing in the same order that has it."""
    entries = latest_pages(title_listing).select("run_id", "page", F.posexplode("results").alias("idx", "e"))
    first = (
        entries.filter(F.col("e.id").isNotNull() & (F.col("e.id") != 0))
        .groupBy("run_id", F.col("e.id").alias("movie_id"))
        .agg(F.min(F.struct("page", "idx")).alias("at"))
    )
    listing = Window.partitionBy("run_id").orderBy("at")
    placed = first.withColumn("position", F.row_number().over(listing).cast("int"))
    # A title stands at most once in each run's listing, so this window holds no more rows than there are runs.
    runs = Window.partitionBy("sort_by", "movie_id").orderBy("started_at", "run_id")
    return (
        placed.join(ingest_runs.select("run_id", "sort_by", "started_at"), "run_id")
        .withColumn("prev_run_id", F.lag("run_id").over(runs))
        .withColumn("prev_position", F.lag("position").over(runs))
        .select(
            "run_id", "movie_id", "position", "prev_run_id", "prev_position",
            (F.col("prev_position") - F.col("position")).alias("places_up"),
        )
    )


def selected_ids(candidates: DataFrame) -> DataFrame:
    """Each distinct selected id of a run once, at its first rank."""
    return candidates.groupBy("run_id", "movie_id").agg(F.min("rank").alias("rank"))


def landed_files(movie_files: DataFrame) -> DataFrame:
    """Distinct (run_id, movie id from the file name) pairs with a landed document.

    Copies of a landed row share their path, so they collapse in the same
    ``distinct``; only the two small columns are read from the file log.
    """
    return (
        movie_files.select("run_id", file_movie_id("path").alias("movie_id"))
        .filter(F.col("movie_id").isNotNull())
        .distinct()
    )


def first_landing(movie_files: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Per movie id, the earliest start among runs that landed a document for it."""
    runs = ingest_runs.select("run_id", "started_at")
    docs = landed_files(movie_files)
    return docs.join(runs, "run_id").groupBy("movie_id").agg(F.min("started_at").alias("first_landed_at"))


def pending_ids(ingest_runs: DataFrame, title_listing: DataFrame, movie_files: DataFrame) -> DataFrame:
    """Per run, the selected ids to fetch: all of them when forced, else those no earlier run landed."""
    sel = selected_ids(discover_candidates(ingest_runs, title_listing))
    runs = ingest_runs.select("run_id", "started_at", "force")
    first = first_landing(movie_files, ingest_runs)
    x = sel.join(runs, "run_id").join(first, "movie_id", "left")
    keep = F.col("force") | F.col("first_landed_at").isNull() | ~(F.col("first_landed_at") < F.col("started_at"))
    return x.filter(keep).select("run_id", "rank", "movie_id")


def attach_details(
    ingest_runs: DataFrame, title_listing: DataFrame, movie_files: DataFrame, records: DataFrame
) -> DataFrame:
    """Each pending id joined to the last document its own run landed for it, when that is a valid object."""
    pending = pending_ids(ingest_runs, title_listing, movie_files)
    docs = (
        records.dropDuplicates(["path"])
        .withColumn("file_id", file_movie_id("path"))
        .filter(F.col("file_id").isNotNull())
        .groupBy("run_id", "file_id")
        .agg(F.max_by(F.struct("path", "kind", "raw_title", "has_keywords"), F.col("path")).alias("d"))
    )
    joined = pending.join(
        docs, (pending["run_id"] == docs["run_id"]) & (pending["movie_id"] == docs["file_id"]), "inner"
    ).filter(F.col("d.kind") == "object")
    return joined.select(
        pending["run_id"], pending["movie_id"], F.col("d.path").alias("path"),
        F.col("d.raw_title").alias("title"), F.col("d.has_keywords").alias("has_keywords"),
    )


def ingest_landing(
    ingest_runs: DataFrame, title_listing: DataFrame, fetch_attempts: DataFrame, movie_files: DataFrame
) -> DataFrame:
    """Outcome of every selected id of every run: saved, failed, skipped or pending (first match wins)."""
    sel = selected_ids(discover_candidates(ingest_runs, title_listing))
    runs = ingest_runs.select("run_id", "started_at", "force")
    saved = landed_files(movie_files).withColumn("_saved", F.lit(True))
    tried = fetch_attempts.select("run_id", "movie_id").distinct().withColumn("_tried", F.lit(True))
    first = first_landing(movie_files, ingest_runs)
    x = (
        sel.join(runs, "run_id")
        .join(saved, ["run_id", "movie_id"], "left")
        .join(tried, ["run_id", "movie_id"], "left")
        .join(first, "movie_id", "left")
    )
    status = (
        F.when(F.col("_saved"), F.lit("saved"))
        .when(F.col("_tried"), F.lit("failed"))
        .when(~F.col("force") & (F.col("first_landed_at") < F.col("started_at")), F.lit("skipped"))
        .otherwise(F.lit("pending"))
    )
    return x.select("run_id", "rank", "movie_id", status.alias("status"))


def ingest_manifest(landing_rows: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Per run and status (all four, zero counts kept): n, and the run's number of selected ids."""
    grid = ingest_runs.select("run_id", F.explode(F.array(*[F.lit(s) for s in STATUSES])).alias("status"))
    counts = landing_rows.groupBy("run_id", "status").agg(F.count(F.lit(1)).alias("n"))
    selected = landing_rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("selected"))
    out = grid.join(counts, ["run_id", "status"], "left").join(selected, "run_id", "left")
    return out.select(
        "run_id", "status",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("selected", F.lit(0)).cast("bigint").alias("selected"),
    )


def run_to_resume(ingest_runs: DataFrame) -> DataFrame:
    """The interrupted run (stopped_at null) with the latest start, ties by larger run_id; at most one row."""
    return (
        ingest_runs.filter(F.col("stopped_at").isNull())
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .limit(1)
    )


def resume_ingest(ingest_runs: DataFrame, title_listing: DataFrame, movie_files: DataFrame) -> DataFrame:
    """What the interrupted run still has to fetch, in selection order."""
    run = run_to_resume(ingest_runs).select("run_id", "started_at", "force")
    # At most one run: a bounded broadcast.
    sel = selected_ids(discover_candidates(ingest_runs, title_listing)).join(F.broadcast(run), "run_id")
    first = first_landing(movie_files, ingest_runs)
    own = (
        landed_files(movie_files).join(F.broadcast(run.select("run_id")), "run_id")
        .withColumn("_own", F.lit(True))
    )
    x = sel.join(first, "movie_id", "left").join(own, ["run_id", "movie_id"], "left")
    blocked = F.when(F.col("force"), F.coalesce(F.col("_own"), F.lit(False))).otherwise(
        F.coalesce(F.col("first_landed_at") <= F.col("started_at"), F.lit(False))
    )
    return x.filter(~blocked).select("run_id", "rank", "movie_id")


def fetch_outcomes(fetch_attempts: DataFrame) -> DataFrame:
    """Per run: detail requests, titles tried, retries, rate limits, timeouts, errors, landings and latency.

    Repeated log lines are copies and count once.  Percentiles are exact per run
    (linear interpolation), aggregated per run with map-side partial buffers, and
    reported to the microsecond.
    """
    log = fetch_attempts.select(
        "run_id", "movie_id", "attempted_at", "attempt", "status", "error", "elapsed_ms", "n_bytes"
    ).distinct()
    status = F.col("status")
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_distinct("movie_id").alias("n_titles"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.count_if(status == 429).alias("n_rate_limited"),
        F.count_if(status.isNull()).alias("n_timeouts"),
        F.count_if(status.isNotNull() & (status != 200) & (status != 429)).alias("n_errors"),
        F.count_if((status == 200) & F.col("n_bytes").isNotNull()).alias("n_landed"),
        F.round(F.percentile(F.col("elapsed_ms").cast("double"), F.lit(0.5)), 3).alias("median_elapsed_ms"),
        F.round(F.percentile(F.col("elapsed_ms").cast("double"), F.lit(0.95)), 3).alias("p95_elapsed_ms"),
    )


def late_landings(ingest_runs: DataFrame, movie_files: DataFrame) -> DataFrame:
    """Per run: landed documents, those stamped before the run started (clock skew) or after it
    stopped (late delivery), and the largest gap in seconds on each side.

    Copies of a landed row share their path and count once.  Runs are one row
    each and join the file log on run_id.
    """
    files = movie_files.select("path", "run_id", "landed_at").distinct()
    runs = ingest_runs.select("run_id", "started_at", "stopped_at")
    x = files.join(runs, "run_id")
    early = F.col("landed_at") < F.col("started_at")
    late = F.col("stopped_at").isNotNull() & (F.col("landed_at") > F.col("stopped_at"))

    def seconds(a: str, b: str) -> Column:
        # The times have no zone, so their difference is taken as it stands.
        return (F.col(a) - F.col(b)).cast("interval second").cast("decimal(18,6)").cast("double")

    return x.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(early).alias("n_before_start"),
        F.count_if(late).alias("n_after_stop"),
        F.max(F.when(early, seconds("started_at", "landed_at"))).alias("max_skew_seconds"),
        F.max(F.when(late, seconds("landed_at", "stopped_at"))).alias("max_late_seconds"),
    )
