"""One-row KPI summaries of a selection.

Each summary first aggregates the selection by a few low-cardinality keys (a
distributed hash aggregation with map-side combining), then derives every card from
that small grouped table: totals, distinct counts and the most frequent or heaviest
key. One-row partial results are merged by a union and a second aggregation rather
than a join.

A selection may also be given by the rows of a rollup, which stand for their records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.functions.rounding import ratio_half_even
from connscope.operators.rollup import n_records
from connscope.schema import ANOMALY, ENGINEERED_FEATURE_COUNT, QUALITY_COLUMNS

NOT_AVAILABLE = "Not available"
NO_FLAG = "N/A"


def merge_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into one row (no join)."""
    cols = [c for f in frames for c in f.columns]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return unioned.agg(*[F.max(c).alias(c) for c in cols])


def heaviest(grouped: DataFrame, key: str, weight: str, alias: str, require_positive: bool = False) -> DataFrame:
    """One row: the non-null key with the largest weight, ties to the smallest key."""
    rows = grouped.where(F.col(key).isNotNull())
    if require_positive:
        rows = rows.where(F.col(weight) > 0)
    return rows.agg(F.min_by(F.col(key), F.struct(-F.col(weight), F.col(key))).alias(alias))


def _is_anomaly() -> Column:
    return F.col("class") == ANOMALY


def _service_protocol_groups(selection: DataFrame) -> DataFrame:
    return selection.groupBy("service", "protocol_type").agg(
        n_records(selection).alias("n"),
        n_records(selection, _is_anomaly()).alias("attacks"),
        F.sum("total_traffic").alias("traffic"),
        n_records(selection, F.col("threat_level") == "High").alias("high"),
    )


def _executive_from_groups(groups: DataFrame) -> DataFrame:
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("attacks"), F.lit(0)).cast("bigint").alias("total_attacks"),
        F.coalesce(F.sum("traffic"), F.lit(0.0)).alias("_traffic"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("bigint").alias("high_risk_events"),
        F.count_distinct("service").alias("unique_services"),
        F.count_distinct("protocol_type").alias("unique_protocols"),
    )
    per_service = groups.groupBy("service").agg(F.sum("attacks").alias("attacks"))
    top = heaviest(per_service, "service", "attacks", "top_attacked_service", require_positive=True)
    return merge_rows(totals, top)


def _attack_pct(attacks: Column, total: Column) -> Column:
    return F.coalesce(ratio_half_even(attacks * 100, total, 2), F.lit(0.0))


def executive_summary(selection: DataFrame) -> DataFrame:
    """Records, attacks, attack share, traffic, high-threat events, distinct services and
    protocols, and the most attacked service."""
    row = _executive_from_groups(_service_protocol_groups(selection))
    return row.select(
        "total_records",
        "total_attacks",
        _attack_pct(F.col("total_attacks"), F.col("total_records")).alias("attack_pct"),
        F.col("_traffic").cast("bigint").alias("traffic_volume"),
        "high_risk_events",
        F.col("unique_services").cast("bigint").alias("unique_services"),
        F.col("unique_protocols").cast("bigint").alias("unique_protocols"),
        F.coalesce("top_attacked_service", F.lit(NOT_AVAILABLE)).alias("top_attacked_service"),
    )


def threat_summary(selection: DataFrame) -> DataFrame:
    """Attacks, attack share, high-threat events, top attacked service and flag, the
    commonest severity and the mean risk."""
    groups = selection.groupBy("service", "flag", "attack_severity").agg(
        n_records(selection).alias("n"),
        n_records(selection, _is_anomaly()).alias("attacks"),
        n_records(selection, F.col("threat_level") == "High").alias("high"),
        F.sum("risk_score").alias("risk"),
    )
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("_n"),
        F.coalesce(F.sum("attacks"), F.lit(0)).cast("bigint").alias("total_attacks"),
        F.coalesce(F.sum("high"), F.lit(0)).cast("bigint").alias("high_risk_events"),
        F.sum("risk").alias("_risk"),
    )
    service = heaviest(groups.groupBy("service").agg(F.sum("attacks").alias("w")), "service", "w", "_service", True)
    flag = heaviest(groups.groupBy("flag").agg(F.sum("attacks").alias("w")), "flag", "w", "_flag", True)
    severity = heaviest(groups.groupBy("attack_severity").agg(F.sum("n").alias("w")), "attack_severity", "w", "top_severity", True)
    row = merge_rows(totals, service, flag, severity)
    return row.select(
        "total_attacks",
        _attack_pct(F.col("total_attacks"), F.col("_n")).alias("attack_pct"),
        "high_risk_events",
        F.coalesce("_service", F.lit(NOT_AVAILABLE)).alias("top_attacked_service"),
        F.coalesce("_flag", F.lit(NO_FLAG)).alias("top_attack_flag"),
        "top_severity",
        ratio_half_even(F.col("_risk"), F.col("_n"), 1).alias("avg_risk_score"),
    )


def traffic_summary(selection: DataFrame) -> DataFrame:
    """Volume, mean duration and bytes, and the protocol and service carrying the most traffic."""
    groups = selection.groupBy("service", "protocol_type").agg(
        n_records(selection).alias("n"),
        F.sum("total_traffic").alias("traffic"),
        F.sum("duration").alias("duration"),
        F.sum("src_bytes").alias("src"),
        F.sum("dst_bytes").alias("dst"),
    )
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.sum("traffic").alias("_traffic"),
        F.sum("duration").alias("_duration"),
        F.sum("src").alias("_src"),
        F.sum("dst").alias("_dst"),
    )
    protocol = heaviest(groups.groupBy("protocol_type").agg(F.sum("traffic").alias("w")), "protocol_type", "w", "_protocol")
    service = heaviest(groups.groupBy("service").agg(F.sum("traffic").alias("w")), "service", "w", "top_traffic_service")
    row = merge_rows(totals, protocol, service)
    n = F.col("total_records")
    return row.select(
        "total_records",
        F.coalesce(F.col("_traffic"), F.lit(0.0)).cast("bigint").alias("traffic_volume"),
        ratio_half_even(F.col("_duration"), n, 2).alias("avg_duration"),
        ratio_half_even(F.col("_src"), n, 0).cast("bigint").alias("avg_src_bytes"),
        ratio_half_even(F.col("_dst"), n, 0).cast("bigint").alias("avg_dst_bytes"),
        F.upper("_protocol").alias("top_traffic_protocol"),
        "top_traffic_service",
    )


def null_cells() -> Column:
    """Null cells of a row over the 49 record and derived columns."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in QUALITY_COLUMNS])


def completeness_pct(missing: Column, rows: Column) -> Column:
    cells = rows * len(QUALITY_COLUMNS)
    return ratio_half_even((cells - missing) * 100, cells, 1)


def quality_summary(selection: DataFrame, duplicates_removed: int | None) -> DataFrame:
    """Records, missing cells, completeness, logged duplicates and engineered features."""
    row = selection.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum(null_cells()), F.lit(0)).cast("bigint").alias("missing_values"),
    )
    return row.select(
        "total_records",
        "missing_values",
        completeness_pct(F.col("missing_values"), F.col("total_records")).alias("completeness_pct"),
        F.lit(duplicates_removed).cast("bigint").alias("duplicates_removed"),
        F.lit(ENGINEERED_FEATURE_COUNT).cast("int").alias("engineered_features"),
    )


def selection_kpis(cleaned: DataFrame, selections: DataFrame) -> DataFrame:
    """Executive KPIs of every saved selection in one job.

    The table is first reduced to one row per combination of the six filter columns
    plus the service (map-side combined); selections are matched to those rows by an
    equi-join on masked keys, so the cost does not multiply rows by selections.
    """
    from connscope.operators.selection import match_selections
    from connscope.schema import SELECTION_DIMENSIONS

    combos = cleaned.groupBy(*SELECTION_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is_anomaly()).alias("attacks"),
        F.sum("total_traffic").alias("traffic"),
        F.count_if(F.col("threat_level") == "High").alias("high"),
    )
    matched = match_selections(combos, selections)
    per_service = matched.groupBy("selection_id", "service", "protocol_type").agg(
        F.sum("n").alias("n"), F.sum("attacks").alias("attacks"), F.sum("traffic").alias("traffic"), F.sum("high").alias("high")
    )
    totals = per_service.groupBy("selection_id").agg(
        F.sum("n").cast("bigint").alias("total_records"),
        F.sum("attacks").cast("bigint").alias("total_attacks"),
        F.sum("traffic").alias("_traffic"),
        F.sum("high").cast("bigint").alias("high_risk_events"),
        F.count_distinct("service").cast("bigint").alias("unique_services"),
        F.count_distinct("protocol_type").cast("bigint").alias("unique_protocols"),
    )
    tops = (
        per_service.where(F.col("service").isNotNull())
        .groupBy("selection_id", "service")
        .agg(F.sum("attacks").alias("attacks"))
        .where(F.col("attacks") > 0)
        .groupBy("selection_id")
        .agg(F.min_by("service", F.struct(-F.col("attacks"), F.col("service"))).alias("_top"))
    )
    everyone = selections.select("selection_id")
    zero = F.lit(0).cast("bigint")
    return (
        everyone.join(totals, "selection_id", "left")
        .join(tops, "selection_id", "left")
        .select(
            "selection_id",
            F.coalesce("total_records", zero).alias("total_records"),
            F.coalesce("total_attacks", zero).alias("total_attacks"),
            _attack_pct(F.coalesce("total_attacks", zero), F.col("total_records")).alias("attack_pct"),
            F.coalesce(F.col("_traffic"), F.lit(0.0)).cast("bigint").alias("traffic_volume"),
            F.coalesce("high_risk_events", zero).alias("high_risk_events"),
            F.coalesce("unique_services", zero).alias("unique_services"),
            F.coalesce("unique_protocols", zero).alias("unique_protocols"),
            F.coalesce("_top", F.lit(NOT_AVAILABLE)).alias("top_attacked_service"),
        )
    )


def selection_sizes(cleaned: DataFrame, selections: DataFrame) -> DataFrame:
    """Rows matched by each saved selection and whether the dashboard would stop as empty."""
    from connscope.operators.selection import match_selections
    from connscope.schema import SELECTION_DIMENSIONS

    combos = cleaned.groupBy(*SELECTION_DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    sizes = match_selections(combos, selections).groupBy("selection_id").agg(F.sum("n").alias("n"))
    matched = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return selections.select("selection_id").join(sizes, "selection_id", "left").select(
        "selection_id", matched.alias("matched_rows"), (matched == 0).alias("is_empty")
    )
