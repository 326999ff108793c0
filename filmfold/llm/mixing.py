"""Mix the sources of a corpus to target weights by repeating and thinning their documents.

The sizes of all documents are summed per source.  Each source gets a target, its target over its size is its
rate, and every document is taken floor(rate) times, plus once more with probability equal to the rest of the
rate.  The draws start from a hashed seed and step by the golden ratio through each source's documents in order of
size.  So each document's draw is uniform, those of documents alike in size spread evenly, and the words taken come
near the target even where a few long documents make up much of a source.  A rerun takes the same documents.

A null source is one of its own, and comes last.  Texts of any length count whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.ordering import with_global_rank, with_running_sum
from filmfold.llm.tables import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST = 3.0
GOLDEN = (5**0.5 - 1) / 2


def n_words(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST) -> DataFrame:
    """``source, source_size, target, rate`` for rows with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share the sum of all sizes by them.
    No target is above ``most`` times its source's size; what is over goes to the others by weight.  Sources
    without words get the target 0.

    A source is full at a level (words per weight) of ``most * size / weight``.  Taken from the lowest such level,
    running sums tell which sources are full and at which level all others end.
    """
    per_source = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    ranked = with_global_rank(per_source, [F.asc_nulls_last("source")], "rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = saved(
        ranked.select(
            "source",
            "source_size",
            "rank",
            F.element_at(turn, (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
        ).withColumn("full_at", most * F.col("source_size") / F.col("weight")),
        "source-weights",
    )
    all_size, all_weight = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    before = with_running_sum(
        weighed.withColumn("room", most * F.col("source_size")),
        ["full_at", "rank"],
        {"room_before": "room", "weight_before": "weight"},
    )
    level = (F.lit(all_size or 0) - F.col("room_before")) / (F.lit(all_weight or 0.0) - F.col("weight_before"))
    end = before.withColumn("level", level).filter(F.col("full_at") > F.col("level")).agg(F.max("level")).first()[0]
    target = F.least(F.col("weight") * F.lit(end or 0.0), most * F.col("source_size"))
    return saved(
        weighed.select(
            "source",
            "source_size",
            target.alias("target"),
            F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(most)))
            .otherwise(0.0)
            .alias("rate"),
        ),
        "source-targets",
    )


def copies(rate: Column, rank: Column, seed: int) -> Column:
    """How often a document is taken: floor(rate), and once more with the probability of the rest."""
    start = F.pmod(F.xxhash64(F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    draw = F.pmod(start + rank * GOLDEN, F.lit(1.0))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("bigint")


def plan_mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    most: float = MOST,
    seed: int = 17,
) -> DataFrame:
    """Per document ``key, size, source_size, target, copies``.

    A null text has no words.  Rows that repeat a key draw on their own.  One source may hold any share of the rows.
    """
    sizes = saved(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")),
        "document-sizes",
    )
    per_source = targets(sizes, weights, most).withColumnRenamed("source", "of")
    ranked = with_global_rank(sizes, [F.asc_nulls_last("source"), "size", "key"], "rank")
    taken = copies(F.col("rate"), F.col("rank"), seed).alias("copies")
    return ranked.join(per_source, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "size", "source_size", "target", taken
    )


def mix(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: the given columns, each row as often as it is taken.  Rows that repeat a key are taken alike."""
    planned = plan_mix(docs, key, **options).groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    return (
        docs.join(planned.filter("_copies > 0"), F.col(key) == F.col("_key"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
        .select(*docs.columns)
    )
