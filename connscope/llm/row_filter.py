"""Joins that need few of many wide rows, without moving the others.

A bit set of fixed greatest size, sent to all executors, marks the keys looked for. Rows whose
bit isn't set can't match: they stay where they are. Only the rest is joined, which makes the
result exact however full the bit set is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_WORDS = 1 << 20  # of 64 bits


def _marked(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """rows with _maybe, which is false only where no row of wanted has these keys."""
    needed = wanted.count() * BITS_PER_KEY // 64
    words = 1 << min(needed.bit_length(), MOST_WORDS.bit_length() - 1)
    place = F.xxhash64(*keys)
    word: Column = F.pmod(F.shiftright(place, 6), F.lit(words))
    same_types = wanted.select(*[F.col(k).cast(rows.schema[k].dataType).alias(k) for k in keys])
    bits = same_types.select(word.alias("_word"), place.alias("_place"))
    bit = "shiftleft(1L, CAST(_place & 63 AS INT))"
    bits = bits.groupBy("_word").agg(F.expr(f"bit_or({bit})").alias("_bits"))
    found = rows.withColumns({"_place": place, "_word": word}).join(F.broadcast(bits), "_word", "left")
    return found.withColumn("_maybe", F.expr(f"coalesce((_bits & {bit}) <> 0, false)")).drop("_word", "_bits", "_place")


def matching(rows: DataFrame, keys: list[str], wanted: DataFrame) -> DataFrame:
    """The inner join of rows with wanted on keys, nulls equal to each other; wanted brings its further columns."""
    few = _marked(rows, keys, wanted).where("_maybe").drop("_maybe")
    return _joined(few, keys, wanted, "inner")


def without(rows: DataFrame, keys: list[str], unwanted: DataFrame) -> DataFrame:
    """The rows whose keys, nulls equal to each other, don't occur in unwanted."""
    marked = _marked(rows, keys, unwanted)
    few = _joined(marked.where("_maybe"), keys, unwanted.select(*keys), "left_anti")
    return marked.where("not _maybe").union(few).drop("_maybe")


def _joined(rows: DataFrame, keys: list[str], others: DataFrame, how: str) -> DataFrame:
    named = others.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_other_{k}")) for k in keys]
    return rows.join(named, on, how).drop(*[f"_other_{k}" for k in keys])
