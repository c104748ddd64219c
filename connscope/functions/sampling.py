"""Repeatable sample ordering independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_key(seed: int, index: Column) -> Column:
    """Lowercase hex MD5 of '<seed>:<index>'; ordering by it gives a seeded shuffle."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), index.cast("string")))
