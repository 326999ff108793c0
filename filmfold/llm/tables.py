"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.session import fresh_folder, work_root


def saved(df: DataFrame, kind: str) -> DataFrame:
    """Compute a frame once: write it to a new folder beside the session's checkpoints and read it back.

    The files are shared by all executors, so a lost executor costs no recomputation, and Spark knows
    their size when it decides whether a join may broadcast them.
    """
    folder = new_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_folder(spark: SparkSession, kind: str) -> str:
    return fresh_folder(work_root(spark), kind)
