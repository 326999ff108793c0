"""Incremental silver: merge batches of landed rows into stored state.

The state keeps, per movie id, the record with the largest path (and, apart,
the largest path carrying a collection object), and per child (movie, key) the
candidate with the smallest (path, array index).  Merging is a max/min over
the old state and the batch, so batches may come in any order, be split in
any way or be replayed: the state after all rows equals the batch build, and
``pos`` is renumbered from the stored order when the tables are read.

A merge therefore writes only its own rows, as one more part of the buckets
they fall into.  Readers fold a bucket's parts, and so does a merge that finds
more than ``PARTS``: most merges cost what their batch does, however large
the state has grown.  Runs that are merged together share one part, whose rows
say which run brought them; the state after each run is committed as the rows
of the runs so far.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from filmfold.functions import jsonvalue as J
from filmfold.operators import clean, nested, raw, stats
from filmfold.operators.records import SCALAR_FIELDS, objects, parse_records
from filmfold.plans.catalogue import spread
from filmfold.plans.store import LayerStore
from filmfold.session import materialize
from filmfold.sources.landing import MOVIE_FILES_SCHEMA

STATE = "silver-state"
BAD = "silver-quarantine"
COUNTS = "genre_counts"
BUCKETS = 16
PARTS = 16  # of a bucket; a merge that adds one more folds them into one
_VALUE_FIELDS = [c for c in SCALAR_FIELDS + clean.DERIVED_FIELDS if c != "id"]


def movie_state(records: DataFrame, *by: str) -> DataFrame:
    """Per id (and batch, if ``by`` names one): the last record (by path) and the last collection-carrying record, with their paths."""
    valid = objects(records).filter(F.col("id").isNotNull())
    coll_path = F.when(F.col("has_collection"), F.col("path"))
    return valid.groupBy(*by, "id").agg(
        F.max_by(F.struct(F.col("path").alias("p"), *_VALUE_FIELDS), F.col("path")).alias("m"),
        F.max_by(F.struct(coll_path.alias("p"), *clean.COLLECTION_FIELDS), coll_path).alias("c"),
    )


def _fold_movies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        F.max_by(F.col("m"), F.col("m.p")).alias("m"),
        F.max_by(F.col("c"), F.col("c.p")).alias("c"),
    )


def movies_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "id", *[F.col(f"m.{c}").alias(c) for c in _VALUE_FIELDS],
        F.col("c.collection_id").alias("collection_id"), F.col("c.collection_name").alias("collection_name"),
    ).select(*clean.MOVIE_COLUMNS)


def child_state(records: DataFrame, *by: str) -> DataFrame:
    """All six child tables as one long state: per (kind, movie, key[, name]) the first candidate.

    Keyed kinds keep the name of their first candidate; keywords and origin
    countries are distinct on the name too, so it is part of their key.
    """
    lists = F.array(*[_child_entries(spec) for spec in nested.CHILDREN])
    entries = F.explode(F.flatten(F.array_compact(lists)))  # one pass for all kinds
    rows = objects(records).filter(F.col("id").isNotNull()).select(
        *by, F.col("id").alias("movie_id"), "path", entries.alias("e")
    )
    order = F.struct(F.col("path"), F.col("e.idx")).alias("o")
    return _fold_children(rows.select(*by, "e.kind", "movie_id", "e.key_id", "e.key_code", "e.name", "e.gname", order), *by)


def _child_entries(spec: nested.ChildSpec) -> Column:
    """The child rows that a record nests in one array, in the form shared by all kinds."""
    none = F.lit(None)

    def entry(e: Column) -> Column:
        key = e["code" if spec.table == "origin_country" else "key"]
        name = e["name"] if spec.name else none
        return F.struct(
            F.lit(spec.table).alias("kind"),
            (key if spec.key_type == "bigint" else none).cast("bigint").alias("key_id"),
            (key if spec.key_type == "string" else none).cast("string").alias("key_code"),
            name.cast("string").alias("name"),
            (name if spec.distinct_on_name else none).cast("string").alias("gname"),
            e["idx"].alias("idx"),
        )

    return F.transform(spec.array, entry)


def _fold_children(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by, "kind", "movie_id", "key_id", "key_code", "gname").agg(
        F.min("o").alias("o"), F.min_by(F.col("name"), F.col("o")).alias("name")
    )


_FOLD = {"movies": _fold_movies, "children": _fold_children}
_MAP = "table string, bucket int, of int, folder string, through bigint"
Part = tuple[str, int | None]  # a folder and, if it holds the rows of several runs, the last run that counts
Versions = dict[tuple[str, int], tuple[Part, ...]]


def _tables_of(touched: list[Row]) -> set[tuple[str, int]]:
    """The buckets of each table that a batch has rows for."""
    return {(table, r["bucket"]) for r in touched for table in (("movies", "children") if r["nests"] else ("movies",))}


def _with_part(versions: Versions, places: set[tuple[str, int]], part: Part) -> Versions:
    return versions | {at: (*versions.get(at, ()), part) for at in places}


def child_from_state(state: DataFrame, spec: nested.ChildSpec) -> DataFrame:
    w = Window.partitionBy("movie_id").orderBy("o")
    key = F.col("key_id" if spec.key_type == "bigint" else "key_code").alias(spec.key)
    cols = [F.col("movie_id"), key] + ([F.col("name").alias(spec.name)] if spec.name else [])
    return state.filter(F.col("kind") == spec.table).select(*cols, F.row_number().over(w).cast("int").alias("pos"))


class SilverState:
    """Stored merge state of the silver tables, in buckets by movie id that each have their own current parts.

    A merge adds a part to the buckets that its batch touches.  A map names the folders that hold each bucket's parts; committing a
    new map makes a merge visible, so one that fails changes nothing and may be repeated.  The quarantine only grows.  ``buckets``
    counts for a new state; one that exists keeps its own number.
    """

    def __init__(self, spark: SparkSession, store: LayerStore, buckets: int = BUCKETS) -> None:
        self.spark = spark
        self.store = store
        self._buckets = buckets

    # -------------------------------------------------------------- reading
    @cached_property
    def _templates(self) -> dict[str, DataFrame]:
        """Empty tables of the state."""
        none = parse_records(self.spark.createDataFrame([], MOVIE_FILES_SCHEMA))
        return {"movies": movie_state(none), "children": child_state(none), "quarantine": raw.corrupt_records(none)}

    @cached_property
    def _current(self) -> Versions:
        """The map of the last merge; looked up once, then kept from each merge."""
        folder = self.store.current(STATE)
        if folder is None:
            return {}
        own = "/after=" in folder  # the state between two runs that were merged together: its folder holds only the map
        rows = self.spark.read.schema(_MAP).parquet(folder if own else f"{folder}/map").collect()  # at most PARTS for each table's buckets
        self._buckets = rows[0]["of"]
        parts: Versions = {}
        for r in rows:
            at = r["table"], r["bucket"]
            parts[at] = (*parts.get(at, ()), (r["folder"], r["through"]))
        return parts

    @cached_property
    def _bad(self) -> str | None:
        """The folder of the quarantine; looked up once, then kept."""
        return self.store.current(BAD)

    def versions(self) -> Versions:
        """The parts of each table's buckets that have rows."""
        return {at: parts for at, parts in self._current.items() if at[0] in _FOLD}

    def _stored(self, table: str, versions: Versions, only: set[int] | None = None) -> DataFrame:
        """The rows in all parts of a table, or of some buckets."""
        paths: dict[int | None, list[str]] = {}
        for (name, b), parts in versions.items():
            for folder, through in parts if name == table and (only is None or b in only) else ():
                paths.setdefault(through, []).append(f"{folder}/{table}/bucket={b}")
        schema = self._templates[table].schema
        rows = self._templates[table]
        for through, found in paths.items():
            if through is None:
                part = self.spark.read.schema(schema).parquet(*found)
            else:
                tagged = StructType([*schema, StructField("run_id", LongType())])
                part = self.spark.read.schema(tagged).parquet(*found).filter(F.col("run_id") <= through).drop("run_id")
            rows = rows.unionByName(part)
        return rows

    def _read(self, table: str, versions: Versions, only: set[int] | None = None) -> DataFrame:
        """The current rows of a table, or those of some buckets."""
        return _FOLD[table](self._stored(table, versions, only))

    def movies(self) -> DataFrame:
        return movies_from_state(self._read("movies", self.versions()))

    def child(self, table: str) -> DataFrame:
        return child_from_state(self._read("children", self.versions()), nested.CHILD_BY_TABLE[table])

    def quarantine(self) -> DataFrame:
        if self._bad is None:
            return self._templates["quarantine"]
        return self.spark.read.schema(self._templates["quarantine"].schema).parquet(f"{self._bad}/files")

    def genre_counts(self) -> DataFrame:
        """Child rows of each genre name: as the last merge left them, or counted now if it kept no counts."""
        kept = self._current.get((COUNTS, 0))
        if kept is None:
            return stats.genre_counts(self.child("genres"))
        return self.spark.read.schema("genre_name string, n_rows bigint").parquet(f"{kept[0][0]}/{COUNTS}")

    # -------------------------------------------------------------- merging
    def merge(self, batch_files: DataFrame) -> None:
        """Merge one batch of landed rows (any order, repeats allowed)."""
        touched, folder = self._prepare(batch_files)
        if touched:
            self._add(touched, folder, None)

    def merge_runs(self, movie_files: DataFrame) -> None:
        """Merge the landed rows of each run, one run after the other.

        What a run adds doesn't depend on the runs before it, so the rows of all runs are written at once, and so are the maps that
        tell the state after each.
        """
        touched, folder = self._prepare(movie_files, "run_id")
        if not touched:
            return
        runs: dict[int, list[Row]] = {}
        for r in touched:
            runs.setdefault(r["run_id"], []).append(r)
        *earlier, last = sorted(runs)
        if earlier:
            self._commit_each({run: runs[run] for run in earlier}, folder)
        self._add(touched, folder, last)

    def _commit_each(self, runs: dict[int, list[Row]], folder: str) -> None:
        """Commit the state after each of these runs, in their order."""
        maps, so_far = [], set()
        for run, touched in runs.items():
            so_far |= _tables_of(touched)
            maps += [(run, *row) for row in self._map(_with_part(self.versions(), so_far, (folder, run)))]
        new = self.store.new_folder(STATE)
        self.spark.createDataFrame(maps, f"after bigint, {_MAP}").coalesce(1).write.partitionBy("after").parquet(new)
        self.store.commit(STATE, *[f"{new}/after={run}" for run in runs])

    def _map(self, versions: Versions) -> list[tuple]:
        return [(table, b, self._buckets, *part) for (table, b), parts in versions.items() for part in parts]

    def _prepare(self, files: DataFrame, *by: str) -> tuple[list[Row], str]:
        """Write the parts of one batch, or of each run, and quarantine corrupt documents; tells the buckets of each."""
        self.versions()  # an existing state sets the number of buckets
        records = materialize(parse_records(spread(files)))
        valid = F.col("kind") == J.KIND_OBJECT
        nests = reduce(lambda a, b: a | b, [F.coalesce(F.size(spec.array) > 0, F.lit(False)) for spec in nested.CHILDREN])
        touched = (
            records.groupBy(*by, F.when(valid & F.col("id").isNotNull(), self._bucket("id")).alias("bucket"))
            .agg(F.bool_or(nests).alias("nests"), F.bool_or(~valid).alias("corrupt"))
            .collect()  # a row for each run and bucket
        )
        if any(r["corrupt"] for r in touched):
            self._quarantine(records)
        folder = self.store.new_folder(STATE)
        self._write(folder, "movies", movie_state(records, *by))
        self._write(folder, "children", child_state(records, *by))
        return [r for r in touched if r["bucket"] is not None], folder

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self._buckets)).cast("int")

    def _write(self, folder: str, table: str, rows: DataFrame) -> None:
        rows = rows.withColumn("bucket", self._bucket("id" if table == "movies" else "movie_id"))
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/{table}")

    def _add(self, touched: list[Row], folder: str, through: int | None) -> None:
        """Add a written part to its buckets and commit."""
        before = self.versions()
        merged = _with_part(before, _tables_of(touched), (folder, through))
        new = self.store.new_folder(STATE)
        for table in _FOLD:
            sizes = {b: len(parts) for (name, b), parts in merged.items() if name == table}
            if max(sizes.values(), default=0) > PARTS:
                full = {b for b, n in sizes.items() if n > PARTS // 2}  # those soon full come along
                self._write(new, table, self._read(table, merged, full))
                merged |= {(table, b): ((new, None),) for b in full}
        its = {r["bucket"] for r in touched}
        counts = self._changed_counts(self._read("children", before, its), self._read("children", merged, its))
        self.store.write_tables(new, {COUNTS: counts})
        merged[COUNTS, 0] = ((new, None),)
        self.store.write_tables(new, {"map": self.spark.createDataFrame(self._map(merged), _MAP).coalesce(1)})
        self.store.commit(STATE, new)
        self._current = merged

    def _quarantine(self, records: DataFrame) -> None:
        """Add the corrupt documents that are not known yet."""
        bad = raw.corrupt_records(records).join(self.quarantine().select("path"), "path", "left_anti")
        if self._bad is None:
            self._bad = self.store.publish(BAD, {"files": bad})
        else:
            bad.write.mode("append").parquet(f"{self._bad}/files")

    def _changed_counts(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """The stored genre counts with what a merge adds to some buckets and takes away from them."""
        per_name = lambda rows, sign: rows.filter("kind = 'genres' and name is not null").select(
            F.col("name").alias("genre_name"), F.lit(sign).cast("bigint").alias("n_rows")
        )
        changed = self.genre_counts().unionByName(per_name(after, 1)).unionByName(per_name(before, -1))
        return changed.groupBy("genre_name").agg(F.sum("n_rows").alias("n_rows")).filter("n_rows > 0").coalesce(1)


def upsert_silver_movies(spark: SparkSession, movie_files: DataFrame, store: LayerStore) -> DataFrame:
    """Apply each run's landed rows in run_id order as one merge; returns the movies table after the last."""
    state = SilverState(spark, store)
    state.merge_runs(movie_files)
    return state.movies()
