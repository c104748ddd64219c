"""Grouped counts, shares, count matrices and top-k lists over a selection.

Groups whose key is null are left out and unobserved combinations have no row,
except in the zero-filled matrices. A selection may also be given by the rows of a rollup,
which stand for their records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscope.operators.rollup import n_records
from connscope.operators.selection import anomalies

def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def _with_share(grouped: DataFrame, value: str, out: str = "pct", null_if_zero: bool = False) -> DataFrame:
    """Add 100 * value / (sum of value over all grouped rows), unrounded.

    The window covers only the grouped result, one row per group."""
    total = F.sum(value).over(Window.partitionBy())
    share = F.lit(100.0) * F.col(value) / total
    if null_if_zero:
        share = F.when(total != 0, share)
    return grouped.withColumn(out, share)


def count_by(df: DataFrame, keys: Sequence[str], with_share: bool = False) -> DataFrame:
    grouped = _non_null(df, keys).groupBy(*keys).agg(n_records(df).alias("count"))
    return _with_share(grouped, "count") if with_share else grouped


def threat_distribution(s: DataFrame) -> DataFrame:
    return count_by(s, ["threat_level"], with_share=True)


def connection_category_counts(s: DataFrame) -> DataFrame:
    return count_by(s, ["connection_category"])


def severity_distribution(s: DataFrame) -> DataFrame:
    return count_by(s, ["attack_severity"], with_share=True)


def traffic_category_counts(s: DataFrame) -> DataFrame:
    return count_by(s, ["traffic_category"], with_share=True)


def class_counts(s: DataFrame) -> DataFrame:
    return count_by(s, ["class"])


def protocol_by_class(s: DataFrame) -> DataFrame:
    return count_by(s, ["protocol_type", "class"])


def attacks_by_flag_protocol(s: DataFrame) -> DataFrame:
    return count_by(anomalies(s), ["flag", "protocol_type"])


def threat_by_protocol(s: DataFrame) -> DataFrame:
    return count_by(s, ["protocol_type", "threat_level"])


def top_k(grouped: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k rows with the largest value, ties to the smaller key, with a 1-based rank.

    Sorting and truncating plan as a single TakeOrderedAndProject; the rank window
    then covers at most k rows."""
    order = [F.col(value).desc(), F.col(key).asc()]
    best = grouped.where(F.col(key).isNotNull()).orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_attack_services(s: DataFrame, k: int = 10) -> DataFrame:
    grouped = count_by(anomalies(s), ["service"]).withColumnRenamed("count", "attack_count")
    return top_k(grouped, "service", "attack_count", k).select("service", "attack_count", "rank")


def top_services_by_traffic(s: DataFrame, k: int = 10) -> DataFrame:
    grouped = _non_null(s, ["service"]).groupBy("service").agg(F.sum("total_traffic").alias("total_traffic"))
    return top_k(grouped, "service", "total_traffic", k).select("service", "total_traffic", "rank")


def top_services(s: DataFrame, k: int = 6) -> DataFrame:
    return top_k(count_by(s, ["service"]), "service", "count", k).select("service", "count", "rank")


def traffic_by_protocol(s: DataFrame) -> DataFrame:
    grouped = _non_null(s, ["protocol_type"]).groupBy("protocol_type").agg(F.sum("total_traffic").alias("total_traffic"))
    return _with_share(grouped, "total_traffic", null_if_zero=True)


def traffic_by_connection_category(s: DataFrame) -> DataFrame:
    return _non_null(s, ["connection_category"]).groupBy("connection_category").agg(
        F.sum("total_traffic").alias("total_traffic")
    )


def _matrix(rows: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Zero-filled count matrix in long form: a row for each pair of non-null values of
    the two keys. The grid is the result's own size, so pairing the distinct values of
    both keys makes no more rows than are returned."""
    counted = count_by(rows, [row_key, col_key]).withColumnRenamed("count", "_n")
    grid = _non_null(rows, [row_key]).select(row_key).distinct().crossJoin(_non_null(rows, [col_key]).select(col_key).distinct())
    return grid.join(counted, [row_key, col_key], "left").select(row_key, col_key, F.coalesce("_n", F.lit(0)).cast("bigint").alias("count"))


def protocol_service_matrix(s: DataFrame, k: int = 10) -> DataFrame:
    """Protocol x service counts over the k most frequent services, gaps filled with 0."""
    top = [r["service"] for r in top_services(s, k).collect()]
    return _matrix(s.where(F.col("service").isin(top)), "protocol_type", "service")


def protocol_flag_matrix(s: DataFrame) -> DataFrame:
    """Protocol x flag counts of the anomalies over every protocol and flag seen among them."""
    return _matrix(anomalies(s), "protocol_type", "flag")
