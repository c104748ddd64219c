"""Drift between the labeled and the unlabeled input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.operators.quantiles import running_totals
from connscope.schema import LABELED_RANK, NUMERIC_COLUMNS, SOURCE_RANK, UNLABELED_RANK

DRIFT_DIMENSIONS = ("protocol_type", "service", "flag")


def labeled_unlabeled_drift(cleaned: DataFrame, dimensions: Sequence[str] = DRIFT_DIMENSIONS) -> DataFrame:
    """(dimension, value, labeled_share, unlabeled_share, share_gap); null is a value.

    One scan unpivots the dimensions, one aggregation counts each value per source;
    the per-source totals (one row per dimension) are broadcast back."""
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
    )
    long = cleaned.select(SOURCE_RANK, F.inline(pairs))
    grouped = long.groupBy("dimension", "value").agg(
        F.count_if(F.col(SOURCE_RANK) == LABELED_RANK).alias("_l"),
        F.count_if(F.col(SOURCE_RANK) == UNLABELED_RANK).alias("_u"),
    )
    totals = grouped.groupBy("dimension").agg(F.sum("_l").alias("_tl"), F.sum("_u").alias("_tu"))
    joined = grouped.join(F.broadcast(totals), "dimension")
    labeled = F.coalesce(F.try_divide(F.col("_l").cast("double"), F.col("_tl")), F.lit(0.0))
    unlabeled = F.coalesce(F.try_divide(F.col("_u").cast("double"), F.col("_tu")), F.lit(0.0))
    shares = joined.select("dimension", "value", labeled.alias("labeled_share"), unlabeled.alias("unlabeled_share"))
    return shares.withColumn("share_gap", F.col("labeled_share") - F.col("unlabeled_share"))


def numeric_drift(parsed: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """(column, max_gap): the largest difference between both sources' shares of values up to any number.

    This is the two-sample Kolmogorov-Smirnov distance, exact: distinct values are counted per
    source and added up in order over range partitions, so no task sorts a whole column.
    Null if a source has no records.
    """
    named = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    values = parsed.selectExpr(SOURCE_RANK, f"stack({len(columns)}, {named}) AS (column, v)")
    is_labeled = F.col(SOURCE_RANK) == LABELED_RANK
    counts = values.groupBy("column", "v").agg(F.count_if(is_labeled).alias("l"), F.count_if(~is_labeled).alias("u"))
    n = parsed.agg(F.count_if(is_labeled).alias("l"), F.count_if(~is_labeled).alias("u")).first()
    gap = F.abs(F.try_divide(F.col("through_l").cast("double"), F.lit(n["l"])) - F.try_divide(F.col("through_u").cast("double"), F.lit(n["u"])))
    gaps = running_totals(counts, ["l", "u"]).groupBy("column").agg(F.max(gap).alias("max_gap"))
    every = parsed.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return every.join(gaps, "column", "left")
