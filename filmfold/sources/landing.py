"""Readers of the landing tables.

A landing folder holds one Parquet table per name: ``movie_files`` (one row per
landed document), ``ingest_runs``, ``title_listing``, ``fetch_attempts`` and the
fixed ``language_codes`` lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIE_FILES_SCHEMA = "path string, run_id bigint, landed_at timestamp_ntz, size int, body string"

# Landed file names: movie_<id>.json, or movie_<id>~<n>.json for a second landing in one run.
FILE_NAME_PATTERN = r"(?:^|/)movie_([0-9]+)(?:~[0-9]+)?\.json$"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def movie_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_files")


def ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_runs")


def title_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_listing")


def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_attempts")


def language_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "language_codes")


def file_movie_id(path_col: str = "path"):
    """The movie id named by a landed file's name, or null for any other name."""
    raw = F.regexp_extract(F.col(path_col), FILE_NAME_PATTERN, 1)
    return F.when(raw != "", raw.try_cast("bigint"))
