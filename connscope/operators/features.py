"""Derived features: traffic, traffic bands, threat level, risk score, severity and
duration buckets. All rules are plain column expressions evaluated in one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.schema import ANOMALY, HIGH_TRAFFIC, LOW_TRAFFIC, MEDIUM_TRAFFIC


@dataclass(frozen=True)
class Rule:
    """Award ``points`` when ``column <op> value`` holds."""

    column: str
    op: str
    value: object
    points: int

    def test(self) -> Column:
        c = F.col(self.column)
        ops = {"==": c == self.value, "!=": c != self.value, ">": c > self.value}
        return ops[self.op]


# Threat points per indicator; a total of 4 or more is High, 2 or more Medium.
THREAT_RULES = (
    Rule("class", "==", ANOMALY, 3),
    Rule("root_shell", "==", 1, 2),
    Rule("num_failed_logins", ">", 0, 1),
    Rule("wrong_fragment", ">", 0, 1),
    Rule("su_attempted", ">", 0, 1),
    Rule("serror_rate", ">", 0.5, 1),
)
THREAT_LEVELS = ((4, "High"), (2, "Medium"))
THREAT_DEFAULT = "Low"

# Risk points per indicator, summed and capped at 100.
RISK_RULES = (
    Rule("class", "==", ANOMALY, 40),
    Rule("root_shell", "!=", 0, 20),
    Rule("su_attempted", "!=", 0, 10),
    Rule("num_failed_logins", ">", 0, 10),
    Rule("wrong_fragment", ">", 0, 5),
    Rule("urgent", ">", 0, 10),
    Rule("serror_rate", ">", 0.5, 5),
)
RISK_CAP = 100

# Severity from the risk score.
SEVERITY_LEVELS = ((70, "Critical"), (40, "High"), (20, "Medium"))
SEVERITY_DEFAULT = "Low"


def points(rules: tuple[Rule, ...]) -> Column:
    """Sum of the points of the rules that hold; a null test earns nothing."""
    total = F.lit(0)
    for r in rules:
        total = total + F.when(r.test(), F.lit(r.points)).otherwise(F.lit(0))
    return total


def _ladder(value: Column, levels, default: str) -> Column:
    expr = None
    for threshold, label in levels:
        expr = (F.when if expr is None else expr.when)(value >= threshold, F.lit(label))
    return expr.otherwise(F.lit(default))


def threat_level() -> Column:
    return _ladder(points(THREAT_RULES), THREAT_LEVELS, THREAT_DEFAULT)


def risk_score() -> Column:
    return F.least(points(RISK_RULES), F.lit(RISK_CAP)).cast("bigint")


def attack_severity(risk: Column) -> Column:
    return _ladder(risk, SEVERITY_LEVELS, SEVERITY_DEFAULT)


def connection_category(duration: Column) -> Column:
    """Instant at 0, Short below 60 (negatives too), Medium below 600, else Long."""
    return (
        F.when(duration == 0, F.lit("Instant"))
        .when(duration < 60, F.lit("Short"))
        .when(duration < 600, F.lit("Medium"))
        .otherwise(F.lit("Long"))
    )


def total_traffic() -> Column:
    return F.col("src_bytes") + F.col("dst_bytes")


def traffic_category(traffic: Column, c33: float, c66: float) -> Column:
    """Bands cut at two fitted quantiles; equal totals always share a band."""
    return (
        F.when(traffic <= F.lit(c33), F.lit(LOW_TRAFFIC))
        .when(traffic <= F.lit(c66), F.lit(MEDIUM_TRAFFIC))
        .otherwise(F.lit(HIGH_TRAFFIC))
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Add threat_level, risk_score, attack_severity and connection_category."""
    return (
        df.withColumn("threat_level", threat_level())
        .withColumn("risk_score", risk_score())
        .withColumn("attack_severity", attack_severity(F.col("risk_score")))
        .withColumn("connection_category", connection_category(F.col("duration")))
    )
