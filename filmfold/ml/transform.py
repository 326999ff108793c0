"""A fitted feature transform kept as tables, from text and numerics to one sparse vector per movie.

The vocabulary (term, index, idf) is a table, so it may grow with the texts: a movie's terms meet it in a join and are grouped into the
movie's vector.  Terms outside the fitted vocabulary are ignored.  A saved transform gives the same vectors after it is loaded again.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmfold.ml import features as MF
from filmfold.session import fresh_folder, work_root


class FeatureTransform:
    """``vocabulary`` holds ``term, index, idf``; ``numerics`` the mean and deviation of each numeric feature."""

    def __init__(self, vocabulary: DataFrame, n_terms: int, numerics: dict[str, tuple[float, float]]) -> None:
        self.vocabulary, self.n_terms, self.numerics = vocabulary, n_terms, numerics

    @classmethod
    def fit(cls, train: DataFrame, text: str = "search_text") -> FeatureTransform:
        """Learn the terms, their document frequencies and the scaling of these rows."""
        spark = train.sparkSession
        terms = MF.vocabulary(train, text).select("term", "index", MF.idf_column(train.count()).alias("idf"))
        folder = fresh_folder(work_root(spark), "vocabulary")
        terms.write.parquet(folder)
        kept = spark.read.parquet(folder)
        return cls(kept, kept.count(), MF.numeric_stats(train))

    def save(self, folder: str) -> None:
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        rows = [(name, i, mean, deviation, self.n_terms) for i, (name, (mean, deviation)) in enumerate(self.numerics.items())]
        scaling = spark.createDataFrame(rows, "feature string, place int, mean double, deviation double, n_terms bigint")
        scaling.coalesce(1).write.parquet(f"{folder}/scaling")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureTransform:
        rows = spark.read.parquet(f"{folder}/scaling").orderBy("place").collect()  # a row for each numeric feature
        numerics = {r["feature"]: (r["mean"], r["deviation"]) for r in rows}
        return cls(spark.read.parquet(f"{folder}/vocabulary"), rows[0]["n_terms"], numerics)

    def transform(self, movies: DataFrame, text: str = "search_text") -> DataFrame:
        """``movies`` with the vector ``features``: text weights of length 1 by term index, then the scaled numerics."""
        weight = (F.col("tf") * F.col("idf")).alias("weight")
        terms = MF.term_counts(movies, text).join(self.vocabulary, "term").select("id", "index", weight)
        texts = terms.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("index", "weight"))).alias("_terms"))
        length = F.sqrt(F.aggregate("_terms", F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"]))
        scaled = [
            F.struct(F.lit(self.n_terms + i).cast("int").alias("index"), z.alias("weight"))
            for i, z in enumerate(MF.z_columns(self.numerics))
        ]
        known = F.transform("_terms", lambda t: F.struct(t["index"], (t["weight"] / F.col("_length")).alias("weight")))
        none = F.array().cast("array<struct<index:int,weight:double>>")
        entries = F.concat(F.coalesce(known, none), F.filter(F.array(*scaled), lambda z: z["weight"] != 0))
        vector = F.struct(
            F.lit(0).cast("tinyint").alias("type"),  # sparse
            F.lit(self.n_terms + len(scaled)).cast("int").alias("size"),
            F.transform("_entries", lambda e: e["index"]).alias("indices"),
            F.transform("_entries", lambda e: e["weight"]).alias("values"),
        )
        rows = movies.join(texts.withColumn("_length", length), "id", "left").withColumn("_entries", entries)
        return _with_vectors(rows.select(*movies.columns, vector.alias("features")))


def _with_vectors(rows: DataFrame) -> DataFrame:
    """Read the structs in ``features`` as vectors, which are stored in just this form."""
    spark = rows.sparkSession
    folder = fresh_folder(work_root(spark), "features")
    rows.write.parquet(folder)
    fields = [T.StructField("features", VectorUDT()) if f.name == "features" else f for f in rows.schema]
    return spark.read.schema(T.StructType(fields)).parquet(folder)
