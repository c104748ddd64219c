"""Outlier fences from the interquartile range, outlier counts and capping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.operators.quantiles import approx_quantiles, exact_quantiles, quantiles_from_counts
from connscope.schema import CAP_ALL, CAP_POLICIES, CAP_SKIP_ZERO_IQR, IQR_MULTIPLIER, NUMERIC_COLUMNS


@dataclass(frozen=True)
class Fence:
    """Fitted cap bounds of one column; all None if it has no values."""

    column: str
    q1: float | None
    q3: float | None
    lo: float | None
    hi: float | None

    @property
    def zero_iqr(self) -> bool:
        return self.lo == self.hi


def _fences(quantiles: DataFrame, q1_p: float, q3_p: float, k: float) -> DataFrame:
    wide = quantiles.groupBy("column").agg(
        F.max(F.when(F.col("p") == q1_p, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == q3_p, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return wide.select(
        "column", "q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lo"), (F.col("q3") + F.lit(k) * iqr).alias("hi")
    )


def iqr_bounds(parsed: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, k: float = IQR_MULTIPLIER) -> DataFrame:
    """(column, q1, q3, lo, hi): exact quartiles and k-IQR fences of each column."""
    return _fences(exact_quantiles(parsed, columns, (0.25, 0.75)), 0.25, 0.75, k)


def bounds_from_counts(counts: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """iqr_bounds from a (column, v, w) value-count table."""
    return _fences(quantiles_from_counts(counts, (0.25, 0.75)), 0.25, 0.75, k)


def outliers_from_counts(counts: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """outlier_counts from a (column, v, w) value-count table: the values outside the
    fences are summed per column, far fewer rows than the data itself."""
    spark = counts.sparkSession
    limits = spark.createDataFrame([(f.column, f.lo, f.hi) for f in fences.values()], "column string, lo double, hi double")
    beyond = (
        counts.join(F.broadcast(limits), "column")
        .where((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")))
        .groupBy("column")
        .agg(F.sum("w").alias("n"))
    )
    return limits.join(beyond, "column", "left").select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("outliers")
    )


def collect_fences(bounds: DataFrame, columns: Sequence[str] = ()) -> dict[str, Fence]:
    """Bring the fitted fences to the driver, to be inlined as literals. Each of the
    columns named gets one, with empty bounds where no value was found."""
    found = {r["column"]: Fence(r["column"], r["q1"], r["q3"], r["lo"], r["hi"]) for r in bounds.collect()}
    return found | {c: Fence(c, None, None, None, None) for c in columns if c not in found}


def outlier_counts(parsed: DataFrame, fences: dict[str, Fence], columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """(column, outliers): values strictly outside the fences, before capping.

    One aggregation computes every column's count; zero counts are kept.
    """
    from connscope.functions import sql_text as sql

    aggs = [
        F.expr(
            f"count_if({sql.ident(c)} < {sql.double_literal(fences[c].lo)} OR {sql.ident(c)} > {sql.double_literal(fences[c].hi)})"
        ).alias(c)
        for c in columns
    ]
    wide = parsed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("outliers")) for c in columns])
    return wide.select(F.inline(rows))


def cap_value(c: Column, fence: Fence, policy: str = CAP_ALL) -> Column:
    """Clamp into [lo, hi] as double; under 'skip_zero_iqr' a column with lo = hi is left as is."""
    if policy not in CAP_POLICIES:
        raise ValueError(f"unknown cap policy {policy!r}; expected one of {CAP_POLICIES}")
    v = c.cast("double")
    if policy == CAP_SKIP_ZERO_IQR and fence.zero_iqr:
        return v
    lo, hi = F.lit(fence.lo), F.lit(fence.hi)
    return F.when(v < lo, lo).when(v > hi, hi).otherwise(v)


def cap_outliers(parsed: DataFrame, fences: dict[str, Fence], policy: str = CAP_ALL) -> DataFrame:
    """Clamp each numeric column into its fences; drops no row, one projection with the
    fences inlined as literals."""
    from connscope.functions import sql_text as sql

    if policy not in CAP_POLICIES:
        raise ValueError(f"unknown cap policy {policy!r}; expected one of {CAP_POLICIES}")
    out = []
    for c in parsed.columns:
        q = sql.ident(c)
        if c not in fences:
            out.append(q)
        elif policy == CAP_SKIP_ZERO_IQR and fences[c].zero_iqr:
            out.append(f"CAST({q} AS DOUBLE) AS {q}")
        else:
            out.append(f"{sql.capped(q, fences[c].lo, fences[c].hi)} AS {q}")
    return parsed.selectExpr(*out)


def approx_iqr_bounds(
    parsed: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    k: float = IQR_MULTIPLIER,
    rank_error: float = 0.001,
) -> DataFrame:
    """(column, q1, q3, lo, hi, outliers) from quartile sketches within rank_error.

    The sketches are fixed-size and merge across partitions, so the fit costs one
    pass whatever the number of distinct values; the outliers beyond the returned
    fences are then counted exactly in a second pass.
    """
    bounds = _fences(approx_quantiles(parsed, columns, (0.25, 0.75), rank_error / 2), 0.25, 0.75, k)
    fences = collect_fences(bounds, columns)
    counts = outlier_counts(parsed, fences, columns)
    return fences_frame(parsed.sparkSession, fences).join(counts, "column")


def fences_frame(spark, fences: dict[str, Fence]) -> DataFrame:
    """The fitted fences as a small DataFrame (column, q1, q3, lo, hi)."""
    rows = [(f.column, f.q1, f.q3, f.lo, f.hi) for f in fences.values()]
    return spark.createDataFrame(rows, "column string, q1 double, q3 double, lo double, hi double")
