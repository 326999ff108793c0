"""Arrow batches of texts, and bounded samples to fit models on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS = 1000  # that a task's Python process works on at a time


def with_text_columns(
    docs: DataFrame, text: str, compute: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """``docs`` without its text, and with the columns of ``schema`` that ``compute`` makes from a batch of whole texts.

    Columns of ``docs`` with a name in ``schema`` are replaced.
    """
    new = T.StructType.fromDDL(schema)
    kept = [c for c in docs.columns if c != text and c not in new.names]
    out = T.StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                made = compute(batch.column(len(kept)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(kept)], *[made[n] for n in new.names]], names=[*kept, *new.names]
                )

    return docs.select(*kept, text).mapInArrow(run, out)


def sample_of(docs: DataFrame, key: str, size: int, seed: int = 11) -> DataFrame:
    """About ``size`` rows of a frame, or all if it has fewer, chosen by a hash of their key."""
    n = docs.count()
    if n <= size:
        return docs
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return docs.filter(draw < size / n)
