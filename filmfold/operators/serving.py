"""The five serving queries over the nested documents.

Top-k queries sort next to their limit, which Spark plans as a bounded
``TakeOrderedAndProject``; the rank is numbered over the k kept rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(top: DataFrame, order: list) -> DataFrame:
    # The frame holds at most k rows here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_revenue(documents: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest revenue (nulls last), ties by id."""
    order = [F.desc_nulls_last("revenue"), F.asc("id")]
    top = documents.select("id", "title", "revenue", "budget").orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "id", "title", "revenue", "budget")


def genre_summary(documents: DataFrame) -> DataFrame:
    """Per genre name: elements carrying it and the mean revenue of their movies."""
    g = documents.select("revenue", F.explode("genres").alias("g")).filter(F.col("g.genre_name").isNotNull())
    return g.groupBy(F.col("g.genre_name").alias("genre")).agg(
        F.count(F.lit(1)).alias("n_movies"), F.avg("revenue").alias("avg_revenue")
    )


def revenue_by_decade(documents: DataFrame) -> DataFrame:
    """Per non-null decade: all its documents and the mean of known revenue."""
    return (
        documents.filter(F.col("decade").isNotNull())
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.avg("revenue").alias("avg_revenue"))
    )


def top_companies(documents: DataFrame, k: int = 5) -> DataFrame:
    """The k company names attached to the most documents, ties by name."""
    c = documents.select(F.explode("production_companies").alias("c")).filter(F.col("c.company_name").isNotNull())
    counts = c.groupBy(F.col("c.company_name").alias("company")).agg(F.count(F.lit(1)).alias("n_movies"))
    order = [F.desc("n_movies"), F.asc("company")]
    top = counts.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "company", "n_movies")


def high_roi(documents: DataFrame, k: int = 10, threshold: float = 5.0) -> DataFrame:
    """The k documents with the highest roi among those with roi above the threshold."""
    order = [F.desc("roi"), F.asc("id")]
    top = (
        documents.filter(F.col("roi") > threshold)
        .select("id", "title", "budget", "revenue", "profit", "roi")
        .orderBy(*order)
        .limit(k)
    )
    return _ranked(top, order).select("rank", "id", "title", "budget", "revenue", "profit", "roi")


def collection_summary(movies: DataFrame) -> DataFrame:
    """Per collection id: its commonest name, its movies by id, their mean rating and total revenue.

    Movies are first summed per spelling of the name; equally common names go to the first in byte order.
    """
    spelt = (
        movies.filter(F.col("collection_id").isNotNull())
        .groupBy("collection_id", "collection_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.collect_list(F.struct("id", "title")).alias("movies"),
            F.sum("vote_average").alias("ratings"),
            F.count("vote_average").alias("rated"),
            F.sum("revenue").alias("revenue"),
        )
    )
    common = F.when(F.col("collection_name").isNotNull(), F.struct(-F.col("n"), "collection_name"))
    return spelt.groupBy("collection_id").agg(
        F.min_by("collection_name", common).alias("collection_name"),
        F.sum("n").alias("n_movies"),
        F.array_sort(F.flatten(F.collect_list("movies"))).alias("movies"),
        F.try_divide(F.sum("ratings"), F.sum("rated")).alias("mean_rating"),
        F.sum("revenue").alias("total_revenue"),
    )


def answer_all(documents: DataFrame) -> dict[str, DataFrame]:
    return {
        "top_by_revenue": top_by_revenue(documents),
        "genre_summary": genre_summary(documents),
        "revenue_by_decade": revenue_by_decade(documents),
        "top_companies": top_companies(documents),
        "high_roi": high_roi(documents),
    }
