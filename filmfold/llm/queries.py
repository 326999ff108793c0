"""The corpus jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm import jaccard, language, licenses, mixing, neural_lm, pieces, quality_rules, secret_scan, topk, weak_labels
from filmfold.llm.tables import new_folder


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def scan_secrets(spark: SparkSession, sf_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts and places per kind, places in code points.

    With the ``ledger`` of an earlier call, only contents and rule versions that it lacks are scanned.
    """
    base = ["assign", "access", "hex"]
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    found = secret_scan.scan(docs, "text", ledger or new_folder(spark, "secret-ledger"))
    of = lambda name: F.size(F.filter("findings", lambda x: x["rule"] == name)).cast("bigint").alias(f"n_{name}")
    digest = F.sha2(secret_scan.described(F.filter("findings", lambda x: x["rule"].isin(base))), 256)
    return found.select(
        "doc_id",
        *[of(name) for name in base],
        digest.alias("base_sha256"),
        secret_scan.described(F.col("findings")).alias("spans"),
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mixed corpus takes, beside its source's size and target."""
    planned = mixing.plan_mix(_documents(spark, sf_dir))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return planned.select("doc_id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target", taken)


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(_documents(spark, sf_dir).select("doc_id", "text"))
    base = F.transform("places", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("places", lambda x: x["start"].cast("bigint"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, "notice_labels")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"),
    )


def _held_out(part: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == part


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = _documents(spark, sf_dir)
    profiles = language.learn_profiles(docs.filter(~_held_out(2, 4)).select("text", "lang"))
    return language.identify(docs.select("doc_id", _held_out(2, 4).alias("held_out"), "text"), profiles)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.judge(_documents(spark, sf_dir).select("doc_id", "text")).drop("rejected_by")


def encode_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text; the folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = pieces.read_model(os.path.join(folder, "piece_bpe_32k.model"))
    return pieces.encode_decode(_documents(spark, sf_dir).select("doc_id", "text"), model, digests=True)


def link_similar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its least id."""
    return jaccard.similar_groups(_documents(spark, sf_dir))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors nearest by inner product to every twentieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return topk.search(vectors, F.col("vec_id") % 20 == 0, 20)


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good every document looks to a classifier that learned from heuristic votes."""
    return weak_labels.classify(_documents(spark, sf_dir).select("doc_id", "text"))


def score_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document by word counts and by a neural model; one fifth is held out."""
    return neural_lm.score_texts(_documents(spark, sf_dir).select("doc_id", "text"), ~_held_out(1, 5))
