"""Exact and approximate quantiles of many columns at once.

Exact quantiles use linear interpolation at position p*(n-1) of the sorted values.
Spark's built-in exact ``percentile`` merges every distinct value of a column in a
single task; here the work stays distributed instead:

1. Unpivot the columns into (column, value) pairs and count each distinct pair
   (a hash aggregation with map-side combining, so low-cardinality columns shrink
   to a handful of rows before the shuffle).
2. Range-partition the value counts by (column, value). The range partitioner
   samples the input, so each task receives a similar number of distinct values,
   however skewed the data is.
3. Take running counts inside each range partition, then add the total of all
   earlier partitions of the same column (a table of at most partitions x columns
   rows, broadcast).
4. Keep only the values whose cumulative rank interval holds one of the target
   positions, and interpolate.

No task ever holds more than its share of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscope.session import new_work_path

def unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, v) for every non-null value of the given columns, as double."""
    args = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    pairs = df.selectExpr(f"stack({len(columns)}, {args}) AS (column, v)")
    return pairs.where(F.col("v").isNotNull() & ~F.isnan("v"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, v, w): distinct values per column and how often each occurs."""
    return unpivot_values(df, columns).groupBy("column", "v").agg(F.count(F.lit(1)).alias("w"))


def running_totals(counts: DataFrame, weights: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Add to (column, v, weights) the totals ``through_<weight>`` over all values up to v of the column."""
    spark, path = counts.sparkSession, new_work_path(counts.sparkSession, "value-ranges")
    keys = ["column", "v"]
    ranged = counts.repartitionByRange(num_partitions, *keys) if num_partitions else counts.repartitionByRange(*keys)
    # The ranges come from a sample, which a second evaluation may draw anew; stored, they hold for both uses below.
    ranged = ranged.select("column", "v", *weights, F.spark_partition_id().alias("_part"))
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    inside = Window.partitionBy("_part", "column").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("column").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", "column").agg(*[F.sum(w).alias(f"_{w}") for w in weights])
    offsets = totals.select("_part", "column", *[F.coalesce(F.sum(f"_{w}").over(earlier), F.lit(0)).alias(f"_{w}") for w in weights])
    local = ranged.select("*", *[F.sum(w).over(inside).alias(f"_in_{w}") for w in weights])
    through = [(F.col(f"_in_{w}") + F.col(f"_{w}")).alias(f"through_{w}") for w in weights]
    return local.join(F.broadcast(offsets), ["_part", "column"]).select("column", "v", *weights, *through)


def cumulative_counts(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add rank bounds to (column, v, w): ``below`` values are smaller than v and
    ``through`` values are at most v, within each column."""
    through = running_totals(counts, ["w"], num_partitions)
    return through.select("column", "v", "w", (F.col("through_w") - F.col("w")).alias("below"), F.col("through_w").alias("through"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(column, p, value): linearly interpolated quantiles of each column.

    A column with no values gets no rows.
    """
    return quantiles_from_counts(value_counts(df, columns), probs)


def quantiles_from_counts(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Quantiles from a (column, v, w) value-count table, which may be reused for
    other statistics such as outlier counts."""
    ranks = cumulative_counts(counts)
    totals = counts.groupBy("column").agg(F.sum("w").alias("n"))
    prob_rows = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        totals.select("column", "n", F.explode(prob_rows).alias("p"))
        .withColumn("h", F.col("p") * (F.col("n") - 1))
        .withColumn("k_lo", F.floor("h"))
        .withColumn("k_hi", F.ceil("h"))
        .select("column", "p", "h", "k_lo", F.explode(F.array_distinct(F.array("k_lo", "k_hi"))).alias("k"))
    )
    hits = ranks.join(F.broadcast(targets), "column").where((F.col("below") <= F.col("k")) & (F.col("k") < F.col("through")))
    picked = hits.groupBy("column", "p", "h", "k_lo").agg(
        F.max(F.when(F.col("k") == F.col("k_lo"), F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("k") != F.col("k_lo"), F.col("v"))).alias("v_hi"),
    )
    frac = F.col("h") - F.col("k_lo")
    v_hi = F.coalesce("v_hi", "v_lo")
    return picked.select(
        "column", "p", (F.col("v_lo") + (v_hi - F.col("v_lo")) * frac).alias("value")
    )


def quantile_lookup(quantiles: DataFrame) -> dict[tuple[str, float], float]:
    """Collect a small quantile result (columns x probabilities rows) to the driver."""
    return {(r["column"], float(r["p"])): r["value"] for r in quantiles.collect()}


def approx_accuracy(rank_error: float) -> int:
    """Sketch accuracy that keeps the rank error of percentile_approx within rank_error."""
    return max(1000, int(math.ceil(10.0 / rank_error)))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], rank_error: float) -> DataFrame:
    """(column, p, value) from mergeable quantile sketches.

    A value lies between the two neighbors of its position, as with exact quantiles; each of
    the two is an actual data value whose rank is within rank_error. Small inputs thus get
    exact quantiles.
    """
    acc = approx_accuracy(rank_error)
    held = df.agg(*[F.count_if(~F.isnan(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    aggs, parts = [], []
    for c in (c for c in columns if held[c]):
        n = held[c]
        positions = [p * (n - 1) for p in probs]
        ranks = [(k + 0.5) / n for h in positions for k in (math.floor(h), math.ceil(h))]
        aggs.append(F.percentile_approx(F.nullif(F.col(c).cast("double"), F.lit(float("nan"))), F.array(*map(F.lit, ranks)), acc).alias(c))
        for i, (p, h) in enumerate(zip(probs, positions, strict=True)):
            low, high = F.col(c)[2 * i], F.col(c)[2 * i + 1]
            value = low + (high - low) * F.lit(h - math.floor(h))
            parts.append(F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"), value.alias("value")))
    if not aggs:
        return df.sparkSession.createDataFrame([], "column string, p double, value double")
    return df.agg(*aggs).select(F.inline(F.array(*parts)))
