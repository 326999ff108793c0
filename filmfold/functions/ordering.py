"""Global order statistics computed without moving a whole table into one task.

``with_global_rank`` numbers the rows of a totally ordered frame 1, 2, 3, ...
The frame is range-partitioned on the order, each partition numbers its own
rows, and a table holding one row per partition supplies the offsets.  Only
that small table is ordered in a single task; it has as many rows as the
frame has partitions, whatever the data size.

``with_running_sum`` uses the same layout for exact prefix sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ranged(df: DataFrame, order: list[Column | str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    ranged = ranged.withColumn("_mid", mid)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Pin the numbering: both the offsets and the rows must see the same partitioning.
    return ranged.checkpoint(eager=True)


def with_global_rank(
    df: DataFrame, order: list[Column | str], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``; the order must be total."""
    ranged = _ranged(df, order, partitions)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    out = ranged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def with_running_sum(
    df: DataFrame,
    order: list[Column | str],
    values: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """For each ``{out: col}`` add ``out``, the sum of ``col`` over all rows strictly before this one."""
    ranged = _ranged(df, order, partitions)
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{o}") for o, c in values.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_o_{o}") for o in values]
    )
    local = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    out = ranged
    for o, c in values.items():
        out = out.withColumn(f"_l_{o}", F.coalesce(F.sum(c).over(local), F.lit(0)))
    out = out.join(F.broadcast(offsets), "_part")
    for o in values:
        out = out.withColumn(o, F.col(f"_o_{o}") + F.col(f"_l_{o}"))
    drop = ["_mid", "_part", "_local"] + [f"_o_{o}" for o in values] + [f"_l_{o}" for o in values]
    return out.drop(*drop)
