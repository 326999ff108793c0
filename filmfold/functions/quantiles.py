"""Quantiles of columns and groups, exact ones without gathering the values in one place.

An exact quantile lies at position p(n - 1) of the sorted values, between two neighbours if that is no whole number.
Equal values are counted first.  Running counts over the sorted distinct values then tell which of them stand at the
wanted positions, and only those are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.ordering import with_running_sum

APPROX_ACCURACY = 10000


def grouped_quantiles(values: DataFrame, probs: Sequence[float], group: str = "name", value: str = "v") -> DataFrame:
    """``group, n, q``: how many non-null values each group has, and their exact quantiles in the order of ``probs``.

    Groups without a value are left out.  There must be few groups, such as columns or a fixed set of labels: a table with a
    row for each is joined to the distinct values.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    running = with_running_sum(counts, [F.asc(group), F.asc(value)], {"_before": "_n"})
    totals = running.groupBy(group).agg(F.sum("_n").alias("n"), F.min("_before").alias("_start"))
    first = F.col("_before") - F.col("_start")
    at = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]

    def standing(position: Column) -> Column:
        return F.max(F.when((first <= position) & (position < first + F.col("_n")), F.col(value).cast("double")))

    found = running.join(totals, group).groupBy(group, "n").agg(
        *[standing(F.floor(x)).alias(f"_low{i}") for i, x in enumerate(at)],
        *[standing(F.ceil(x)).alias(f"_high{i}") for i, x in enumerate(at)],
    )

    def between(i: int) -> Column:
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(at[i]) - at[i]) * low + (at[i] - F.floor(at[i])) * high)

    return found.select(group, "n", F.array(*[between(i) for i in range(len(probs))]).alias("q"))


def column_quantiles(
    df: DataFrame, columns: Mapping[str, Column | str], probs: Sequence[float], approx: bool = False
) -> dict[str, list[float | None]]:
    """Quantiles of each named column, null for one without values; ``approx`` takes values near the wanted positions."""
    of = {name: (F.col(c) if isinstance(c, str) else c).cast("double") for name, c in columns.items()}
    if approx:
        row = df.agg(*[F.percentile_approx(c, list(probs), APPROX_ACCURACY).alias(name) for name, c in of.items()]).first()
        found = row.asDict()
    else:
        pairs = F.array(*[F.struct(F.lit(name).alias("name"), c.alias("v")) for name, c in of.items()])
        rows = grouped_quantiles(df.select(F.inline(pairs)), probs).collect()  # one for each column at most
        found = {r["name"]: r["q"] for r in rows}
    return {name: found.get(name) or [None] * len(probs) for name in of}

