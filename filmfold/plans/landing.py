"""Land fetched records in a lasting store, with a manifest of what each run did.

The store's table of records only grows: a landing appends the records that are new or newer than those held, and readers
take the last one of each movie in byte order of path.  So landing the same records again appends nothing, and no landing
rewrites what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions import jsonvalue as J
from filmfold.operators import ingest
from filmfold.plans.catalogue import spread
from filmfold.plans.store import LayerStore
from filmfold.session import materialize
from filmfold.sources.landing import file_movie_id

RAW = "raw"
MANIFEST = "landing-manifest"
ENDED = "ended-runs"
RESUMED = "resumed-files"
QUARANTINE = "quarantine"


def acceptable_records(movie_files: DataFrame) -> DataFrame:
    """``movie_id, path, run_id, record``: landed objects with an id and a title, each as one line of JSON."""
    movie_files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = spread(movie_files.select("path", "run_id", "body")).withColumn("_v", J.parse(F.col("body")))
    v = F.col("_v")
    titled = (J.json_type(v, "$.title") == "STRING") & (F.length(F.try_variant_get(v, "$.title", "string")) > 0)
    return (
        parsed.filter((J.body_kind(F.col("body"), v) == J.KIND_OBJECT) & titled)
        .select(J.as_id(v, "$.id").alias("movie_id"), "path", "run_id", F.to_json(v).alias("record"))
        .filter(F.col("movie_id").isNotNull())
    )


def last_per_movie(records: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("path", "run_id", "record"), F.col("path")).alias("r")
    return records.groupBy("movie_id").agg(last).select("movie_id", "r.*")


def landed_records(store: LayerStore) -> DataFrame:
    """The record that the store holds of each movie."""
    return last_per_movie(store.read(RAW, "records"))


def land(movie_files: DataFrame, store: LayerStore) -> DataFrame:
    """Land the acceptable records of some files; returns what the store then holds."""
    new = last_per_movie(acceptable_records(movie_files))
    if store.current(RAW) is not None:
        held = store.read(RAW, "records").groupBy("movie_id").agg(F.max("path").alias("_held"))
        new = new.join(held, "movie_id", "left").filter(F.col("_held").isNull() | (F.col("path") > F.col("_held"))).drop("_held")
    store.append(RAW, "records", new)
    return landed_records(store)


def _files_of(wanted: DataFrame, movie_files: DataFrame) -> DataFrame:
    """The files that a run landed for the ``run_id, movie_id`` wanted of it."""
    named = movie_files.withColumn("movie_id", file_movie_id("path"))
    return named.join(wanted.select("run_id", "movie_id"), ["run_id", "movie_id"], "left_semi").drop("movie_id")


def ingest_runs(
    runs: DataFrame, listing: DataFrame, attempts: DataFrame, movie_files: DataFrame, store: LayerStore
) -> DataFrame:
    """Land what the runs saved, write every selected title's outcome and the counts, and return the outcomes."""
    outcomes = ingest.ingest_landing(runs, listing, attempts, movie_files)
    folder = store.new_folder(MANIFEST)
    store.write_tables(folder, {"outcomes": outcomes})
    written = store.spark.read.parquet(f"{folder}/outcomes")
    land(_files_of(written.filter("status = 'saved'"), movie_files), store)
    store.write_tables(folder, {"counts": ingest.ingest_manifest(written, runs)})
    store.commit(MANIFEST, folder)  # only once the records have landed
    return written


def _files_seen(movie_files: DataFrame, store: LayerStore) -> DataFrame:
    """``path, run_id`` of all that has landed: the given files and what the store holds."""
    seen = movie_files.select("path", "run_id")
    for layer, table in ((RAW, "records"), (RESUMED, "files")):
        if store.current(layer) is not None:
            seen = seen.unionByName(store.read(layer, table).select("path", "run_id"))
    return seen


def resume_run(
    runs: DataFrame, listing: DataFrame, movie_files: DataFrame, store: LayerStore, fetched: DataFrame | None = None
) -> DataFrame:
    """Land what was ``fetched`` for the interrupted run, and return the titles that it still has to fetch.

    ``fetched`` has the columns of ``movie_files``, and what an earlier call landed counts as fetched.  A run with nothing left to fetch is marked as ended in the store and is
    not resumed again.
    """
    if store.current(ENDED) is not None:
        runs = runs.join(store.read(ENDED, "runs"), "run_id", "left_anti")
    run = ingest.run_to_resume(runs).first()
    pending = ingest.resume_ingest(runs, listing, _files_seen(movie_files, store))
    if fetched is not None:
        files = materialize(_files_of(pending, fetched))
        land(files, store)
        store.append(RESUMED, "files", files.select("path", "run_id"))  # records that are older than those held, too
        pending = ingest.resume_ingest(runs, listing, _files_seen(movie_files, store))
    if run is not None and pending.isEmpty():
        ended = store.spark.createDataFrame([(run["run_id"],)], "run_id bigint").withColumn("ended_at", F.current_timestamp())
        store.append(ENDED, "runs", ended)
    return pending
