"""Data-quality measures of a selection and views of the quality log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.operators.kpis import completeness_pct, null_cells
from connscope.schema import QUALITY_COLUMNS

CAPPING_NOTE = "Yes — capped, not removed"
FEATURES_NOTE = (
    "7 (total_traffic, traffic_category, threat_level, connection_category, "
    "risk_score, attack_severity, record_index)"
)


def missing_by_column(s: DataFrame) -> DataFrame:
    """(column, missing) for the columns with at least one null cell; one aggregation."""
    wide = s.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in QUALITY_COLUMNS])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("missing")) for c in QUALITY_COLUMNS])
    return wide.select(F.inline(rows)).where(F.col("missing") > 0)


def completeness(s: DataFrame) -> DataFrame:
    """Share of non-null cells over the 49 record and derived columns, in percent."""
    row = s.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(null_cells()), F.lit(0)).alias("missing"))
    return row.select(completeness_pct(F.col("missing"), F.col("rows")).alias("completeness_pct"))


def top_outlier_columns(log: DataFrame, k: int = 12) -> DataFrame:
    """The k columns with the most logged outliers (above zero), with a 1-based rank."""
    from connscope.operators.aggregates import top_k

    entries = log.select(F.explode("outlier_counts_by_column").alias("column", "outliers")).where(F.col("outliers") > 0)
    return top_k(entries, "column", "outliers", k).select("column", F.col("outliers").cast("bigint").alias("outliers"), "rank")


def cleaning_summary(log_row: DataFrame) -> DataFrame:
    """Six (step, value) text rows from a one-row log of the four counters."""

    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("N/A"))

    rows = F.array(
        F.struct(F.lit("Records Before").alias("step"), text("total_records_before").alias("value")),
        F.struct(F.lit("Duplicates Removed").alias("step"), text("duplicates_removed").alias("value")),
        F.struct(F.lit("Records After").alias("step"), text("total_records_after").alias("value")),
        F.struct(F.lit("Missing Values").alias("step"), text("missing_values_found").alias("value")),
        F.struct(F.lit("Outliers Capped (IQR×3)").alias("step"), F.lit(CAPPING_NOTE).alias("value")),
        F.struct(F.lit("Features Engineered").alias("step"), F.lit(FEATURES_NOTE).alias("value")),
    )
    return log_row.select(F.inline(rows))
