"""Written layers: each run writes a fresh folder, and a commit log names the current one.

Nothing is overwritten or deleted: a run writes its tables into a new folder
and then appends one row to the commit log.  Readers take the latest committed
folder of a layer, so a run that fails before its commit leaves the previous
layer in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.session import fresh_folder, work_root

COMMITS = "_commits"


class LayerStore:
    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or work_root(spark)).rstrip("/")

    def new_folder(self, layer: str) -> str:
        return fresh_folder(self.root, layer)

    def write_tables(self, folder: str, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")

    def commit(self, layer: str, *folders: str) -> None:
        """Make a folder current; of several, one after the other."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        first = now - dt.timedelta(microseconds=len(folders) - 1)  # the last one counts from now
        rows = [(layer, folder, first + dt.timedelta(microseconds=i)) for i, folder in enumerate(folders)]
        log = self.spark.createDataFrame(rows, "layer string, folder string, committed_at timestamp_ntz")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")

    def publish(self, layer: str, tables: dict[str, DataFrame]) -> str:
        """Write the tables into a new folder of the layer and make it current."""
        folder = self.new_folder(layer)
        self.write_tables(folder, tables)
        self.commit(layer, folder)
        return folder

    def current(self, layer: str) -> str | None:
        try:
            log = self.spark.read.parquet(f"{self.root}/{COMMITS}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise  # a damaged log isn't an empty store
            return None
        row = (
            log.filter(F.col("layer") == layer)
            .orderBy(F.desc("committed_at"), F.desc("folder"))
            .select("folder")
            .first()
        )
        return row[0] if row else None

    def read(self, layer: str, table: str) -> DataFrame:
        folder = self.current(layer)
        if folder is None:
            raise FileNotFoundError(f"layer {layer} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{folder}/{table}")

    def append(self, layer: str, table: str, df: DataFrame) -> str:
        """Append rows to a table of the current version (a new version when there is none)."""
        folder = self.current(layer)
        if folder is None:
            return self.publish(layer, {table: df})
        df.write.mode("append").parquet(f"{folder}/{table}")
        return folder
