"""A seeded, partitioning-independent hash of ids, shared by the split and the sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(id_col: Column, seed: int = 42) -> Column:
    """First 8 hex digits of MD5('<seed>:<id>') as an unsigned 32-bit integer (bigint)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
