"""From raw documents to token ids for training, in five stages.

Each stage takes what the one before kept and returns the columns of ``documents``; the last returns token ids.  ``run`` writes
every stage's result and reads it again, so a later stage never repeats an earlier one.

Null texts fall out in the first stage, and so do texts without a letter.  If no document names its language, none can be learned
and ``lang`` stays null.  Repeated rows are one group of near copies and leave
one document.  Columns beyond those of ``documents`` are dropped.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm import jaccard, language, mixing, pieces, secret_scan
from filmfold.llm.tables import new_folder, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and name the language of those that lack one, if any language can be learned."""
    profiles = language.learn_profiles(docs.select("text", "lang"))
    if not profiles.langs:
        return docs.select(*COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    told = language.identify(docs.select(*COLUMNS, F.col("text").alias("body")), profiles, text="body")
    known = told.filter(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    first = jaccard.similar_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.select(*COLUMNS).join(first, "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all texts."""
    found = secret_scan.scan(docs.select(*COLUMNS), "text", new_folder(spark, "secret-ledger"))
    masked = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("findings")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources come near their target weights."""
    return mixing.mix(docs.select(*COLUMNS))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text; the model lies in ``TOKENIZER_DIR``."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    out = pieces.encode_decode(docs.select("doc_id", "lang", "source", "text", F.col("text").alias("body")), model, "body")
    return out.select("doc_id", "lang", "source", "n_tokens", "ids", (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
