"""Full-text search for many queries at once: the exact k best movies of each, found through bounds on what a term can add.

A movie's score is the sum of its weights over the query's terms.  As k movies reach the k-th greatest weight of any one term, so does the
k-th best score.  A movie that reaches it has for at least one term that term's share of it, shares being dealt by the terms' greatest weights.
Only such entries of the index name candidates.  The index is cut into levels of weight, and a query meets just the levels that it needs:
common words with their many low weights are not read for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.ml.features import tokens
from filmfold.session import materialize

DIGITS = 6  # of a score; movies equal in these are ranked by id
STEPS = 4  # levels each time the weight halves


def _level(weight: Column) -> Column:
    """0 for a weight of 1, and more for less."""
    return F.floor(-F.log2(weight) * STEPS).cast("int")


def search(vectors: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """``query, id, rank, score`` of the ``k`` best movies for each distinct text in ``names``, from ``id, term, weight`` with weights above 0.

    A term counts once in a query.  Movies without any of its terms are not found, so a query may have fewer rows, or none.  Null is no query.
    """
    asked = names.toDF("query").filter("query is not null").distinct().withColumn("terms", F.array_sort(F.array_distinct(tokens(F.col("query")))))
    asked = materialize(asked.filter(F.size("terms") > 0).withColumn("wanted", F.array_join("terms", " ")))
    # Queries of the same terms are answered once.
    wanted = asked.select("wanted", "terms").distinct().select("wanted", F.explode("terms").alias("term"))
    index = materialize(vectors.join(wanted.select("term").distinct(), "term", "left_semi").select("id", "term", "weight"))

    falling = Window.partitionBy("term").orderBy(F.desc("weight"))
    top = index.withColumn("_n", F.row_number().over(falling)).filter(F.col("_n") <= k)
    kth = top.groupBy("term").agg(F.max(F.when(F.col("_n") == k, F.col("weight"))).alias("kth"))
    terms = index.groupBy("term").agg(F.max("weight").alias("most"), F.min("weight").alias("low")).join(kth, "term")

    query = Window.partitionBy("wanted")
    least = F.coalesce(F.max("kth").over(query), F.lit(0.0)) - 10.0**-DIGITS
    share = F.col("most") / F.sum("most").over(query)
    needed = wanted.join(terms, "term").withColumn("needed", F.greatest(least * share, F.col("low")))
    levels = F.sequence(_level(F.col("most")), _level(F.least("needed", "most")))
    entries = index.withColumn("level", _level(F.col("weight")))
    found = needed.withColumn("level", F.explode(levels)).join(entries, ["term", "level"]).filter("weight >= needed")
    candidates = found.select("wanted", "id").distinct()

    scores = candidates.join(wanted, "wanted").join(index, ["id", "term"]).groupBy("wanted", "id").agg(F.round(F.sum("weight"), DIGITS).alias("score"))
    order = Window.partitionBy("wanted").orderBy(F.desc("score"), "id")
    best = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return asked.select("query", "wanted").join(best, "wanted").select("query", "id", "rank", "score")
