"""The twelve saved reports over the whole cleaned table.

Unlike the dashboard, reports keep a null key as a group of its own. Percentages and
means round half away from zero to 2 places. Ties sort by the smaller key, nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connscope.functions.rounding import ratio_half_up
from connscope.operators.selection import anomalies

TOP_ATTACK_SERVICES = 10
HIGH_THREAT_ROWS = 100
SERVICE_RISK_ROWS = 15
RISKIEST_ROWS = 10


def _share_of_all(grouped: DataFrame, count: str) -> DataFrame:
    """pct_of_total: 100 * group rows / all rows, from a window over the grouped rows
    (no second scan of the table for the total)."""
    total = F.sum(count).over(Window.partitionBy())
    return grouped.withColumn("pct_of_total", ratio_half_up(F.col(count) * 100, total, 2))


def top_attack_services(t: DataFrame) -> DataFrame:
    grouped = anomalies(t).groupBy("service").agg(F.count(F.lit(1)).alias("attack_count"))
    return grouped.orderBy(F.col("attack_count").desc(), F.col("service").asc_nulls_first()).limit(TOP_ATTACK_SERVICES)


def protocol_traffic(t: DataFrame) -> DataFrame:
    grouped = t.groupBy("protocol_type").agg(
        F.sum("total_traffic").alias("total_traffic_bytes"),
        F.count(F.lit(1)).alias("connection_count"),
        ratio_half_up(F.sum("total_traffic"), F.count(F.lit(1)), 2).alias("avg_traffic_per_connection"),
    )
    return grouped.orderBy(F.col("total_traffic_bytes").desc(), F.col("protocol_type").asc_nulls_first())


def high_threat_connections(t: DataFrame) -> DataFrame:
    rows = t.where(F.col("threat_level") == "High")
    return rows.orderBy(F.col("risk_score").desc(), F.col("record_index").asc()).limit(HIGH_THREAT_ROWS).select(
        "record_index", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "risk_score", "threat_level", "class"
    )


def service_risk(t: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    attacks = F.count_if(F.col("class") == "anomaly")
    grouped = t.groupBy("service").agg(
        n.alias("total_connections"),
        attacks.alias("anomaly_count"),
        ratio_half_up(attacks * 100, n, 2).alias("anomaly_pct"),
        ratio_half_up(F.sum("risk_score"), n, 2).alias("avg_risk_score"),
    )
    return grouped.orderBy(F.col("anomaly_count").desc(), F.col("service").asc_nulls_first()).limit(SERVICE_RISK_ROWS)


def threat_levels(t: DataFrame) -> DataFrame:
    grouped = t.groupBy("threat_level").agg(
        F.count(F.lit(1)).alias("event_count"),
        ratio_half_up(F.sum("risk_score"), F.count(F.lit(1)), 2).alias("avg_risk_score"),
    )
    return _share_of_all(grouped, "event_count").select(
        "threat_level", "event_count", "pct_of_total", "avg_risk_score"
    ).orderBy(F.col("avg_risk_score").desc(), F.col("threat_level").asc_nulls_first())


def severity(t: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    grouped = t.groupBy("attack_severity").agg(
        n.alias("event_count"),
        ratio_half_up(F.sum("risk_score"), n, 2).alias("avg_risk_score"),
        ratio_half_up(F.sum("duration"), n, 2).alias("avg_duration"),
    )
    return grouped.orderBy(F.col("avg_risk_score").desc(), F.col("attack_severity").asc_nulls_first())


def protocol_flag_attacks(t: DataFrame) -> DataFrame:
    grouped = anomalies(t).groupBy("protocol_type", "flag").agg(F.count(F.lit(1)).alias("count"))
    return grouped.orderBy(
        F.col("protocol_type").asc_nulls_first(), F.col("count").desc(), F.col("flag").asc_nulls_first()
    )


def duration_categories(t: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    grouped = t.groupBy("connection_category").agg(
        n.alias("connection_count"),
        ratio_half_up(F.sum("duration"), n, 2).alias("avg_duration_seconds"),
        F.sum("total_traffic").alias("total_traffic_bytes"),
    )
    return grouped.orderBy(F.col("avg_duration_seconds").desc(), F.col("connection_category").asc_nulls_first())


def traffic_categories(t: DataFrame) -> DataFrame:
    grouped = t.groupBy("traffic_category").agg(F.count(F.lit(1)).alias("record_count"))
    return _share_of_all(grouped, "record_count")


def class_balance(t: DataFrame) -> DataFrame:
    grouped = t.groupBy("class").agg(F.count(F.lit(1)).alias("record_count"))
    return _share_of_all(grouped, "record_count").orderBy(
        F.col("record_count").desc(), F.col("class").asc_nulls_first()
    )


def riskiest_connections(t: DataFrame) -> DataFrame:
    return t.orderBy(F.col("risk_score").desc(), F.col("record_index").asc()).limit(RISKIEST_ROWS).select(
        "record_index", "protocol_type", "service", "flag", "duration", "src_bytes", "dst_bytes",
        "risk_score", "attack_severity", "class",
    )


def failed_logins(t: DataFrame) -> DataFrame:
    grouped = t.where(F.col("num_failed_logins") > 0).groupBy("service").agg(
        F.sum("num_failed_logins").alias("total_failed_logins"),
        F.count(F.lit(1)).alias("connection_count"),
    )
    return grouped.orderBy(F.col("total_failed_logins").desc(), F.col("service").asc_nulls_first())


REPORTS = {
    "top_attack_services": top_attack_services,
    "protocol_traffic": protocol_traffic,
    "high_threat_connections": high_threat_connections,
    "service_risk": service_risk,
    "threat_levels": threat_levels,
    "severity": severity,
    "protocol_flag_attacks": protocol_flag_attacks,
    "duration_categories": duration_categories,
    "traffic_categories": traffic_categories,
    "class_balance": class_balance,
    "riskiest_connections": riskiest_connections,
    "failed_logins": failed_logins,
}
