"""The cleaned table summarized by combination of filter values.

A rollup has one row per combination that occurs, with the number of its records and sums of
their measures. Read as a selection, its rows stand for their records: every summary and
count chart gives the same result over them as over the table itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = [
    "protocol_type", "service", "flag", "class",
    "threat_level", "traffic_category", "connection_category", "attack_severity",
]
# Sum in the rollup: the column of the cleaned table it adds up.
SUMS = {
    "traffic_volume": "total_traffic",
    "total_duration": "duration",
    "total_src_bytes": "src_bytes",
    "total_dst_bytes": "dst_bytes",
    "total_risk_score": "risk_score",
}
RECORDS = "records"


def rollup(cleaned: DataFrame) -> DataFrame:
    """One row per combination of KEYS, null being a value: records and the SUMS, unrounded."""
    return cleaned.groupBy(*KEYS).agg(F.count(F.lit(1)).alias(RECORDS), *[F.sum(c).alias(name) for name, c in SUMS.items()])


def as_selection(rolled_up: DataFrame) -> DataFrame:
    """The rollup under the cleaned table's column names, each row weighing its ``records``."""
    return rolled_up.select(*KEYS, RECORDS, *[F.col(name).alias(c) for name, c in SUMS.items()])


def n_records(selection: DataFrame, where: Column | None = None) -> Column:
    """Aggregate: how many records the rows stand for, of those that fulfil ``where``."""
    if RECORDS not in selection.columns:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.sum(RECORDS) if where is None else F.sum(F.when(where, F.col(RECORDS)).otherwise(0))
