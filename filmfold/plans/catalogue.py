"""The layered catalogue of one landing folder: records, silver, gold and documents.

Each layer is built lazily on first use and reused by everything that needs it
in the same job.  Layers are materialised with a reliable checkpoint in the
session's shared folder: the JSON text is parsed once however many tables are
derived from it, a lost executor recomputes from the checkpoint instead of the
raw bodies, and later plans start from a leaf instead of the whole parse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmfold.operators import clean, features, nested, raw
from filmfold.operators.records import parse_records
from filmfold.session import materialize
from filmfold.sources import landing


class LazyTables(Mapping):
    """Named tables built on first access, each at most once."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]) -> None:
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def spread(df: DataFrame) -> DataFrame:
    """Parsing is the heaviest per-row step: when the scan yields fewer splits than the
    cluster has cores (a single large row group, say), spread the rows first."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _materializer(df: DataFrame) -> Callable[[], DataFrame]:
    return lambda: materialize(df)


class Catalogue:
    """Layers derived from ``movie_files`` (and ``language_codes``) of one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        movie_files: DataFrame | None = None,
        language_codes: DataFrame | None = None,
        approx: bool = False,
        cap: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._movie_files = movie_files
        self._language_codes = language_codes
        self.approx = approx
        self.cap = cap

    # -------------------------------------------------------------- inputs
    @cached_property
    def movie_files(self) -> DataFrame:
        if self._movie_files is not None:
            return self._movie_files
        return landing.movie_files(self.spark, self.folder)

    @cached_property
    def language_codes(self) -> DataFrame:
        if self._language_codes is not None:
            return self._language_codes
        return landing.language_codes(self.spark, self.folder)

    @cached_property
    def records(self) -> DataFrame:
        return materialize(parse_records(spread(self.movie_files)))

    # -------------------------------------------------------------- silver
    def validate(self) -> None:
        """Fail when no document is valid or a valid record lacks id or title."""
        valid, lacking = raw.validity_counts(self.records)
        if valid == 0:
            raise raw.NoDocumentsError("no landed document is one valid JSON object")
        if lacking:
            raw.check_required_fields(self.records)

    @cached_property
    def silver_movies(self) -> DataFrame:
        self.validate()
        return materialize(clean.silver_movies(self.records).select(*clean.MOVIE_COLUMNS))

    @cached_property
    def children(self) -> Mapping[str, DataFrame]:
        return LazyTables({name: _materializer(df) for name, df in nested.explode_all(self.records).items()})

    @cached_property
    def quarantine(self) -> DataFrame:
        return raw.corrupt_records(self.records)

    # -------------------------------------------------------------- gold
    @cached_property
    def _gold(self) -> tuple[DataFrame, DataFrame]:
        return features.enrich(
            self.silver_movies,
            self.children["genres"],
            self.children["keywords"],
            self.language_codes,
            cap=self.cap,
            approx=self.approx,
        )

    @cached_property
    def gold_movies(self) -> DataFrame:
        return materialize(self._gold[0])

    @property
    def cap_report(self) -> DataFrame:
        return self._gold[1]

    def gold_tables(self) -> dict[str, DataFrame]:
        return {"movies_enriched": self.gold_movies, **self.children}

    # -------------------------------------------------------------- serving
    @cached_property
    def documents(self) -> DataFrame:
        return nested.embed(self.gold_movies, self.children)
