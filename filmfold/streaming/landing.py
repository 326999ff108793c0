"""Structured Streaming over the landing table: quarantine, silver movies and genre counts.

The landing table is read as a file stream; each micro-batch is merged into
the stored silver state by ``foreachBatch``, the counts per genre included.  The merge is a max/min, so a
batch replayed after a restart, a path delivered twice or rows arriving out of
order change nothing, and the stream's checkpoint keeps the read progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.plans.incremental import SilverState
from filmfold.plans.store import LayerStore
from filmfold.sources.landing import MOVIE_FILES_SCHEMA


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The ``movie_files`` table of a folder as a stream, be it one file, several, or a folder of part files."""
    reader = spark.readStream.schema(MOVIE_FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/movie_files*.parquet")


def run_silver_stream(
    spark: SparkSession,
    folder: str,
    store: LayerStore,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> SilverState:
    """Merge everything that has landed so far into the stored state, then stop (restartable)."""
    state = SilverState(spark, store)

    def merge(batch: DataFrame, _epoch: int) -> None:
        if not batch.isEmpty():
            state.merge(batch)

    query = (
        landing_stream(spark, folder, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state
