"""What another cap policy does to the labels of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.operators.capping import cap_outliers
from connscope.operators.features import total_traffic, traffic_category, with_scores
from connscope.schema import ANOMALY, NUMERIC_COLUMNS
from connscope.sources.fits import ScoringFit

LABELS = ["threat_level", "attack_severity", "connection_category", "traffic_category"]


def label_changes(parsed: DataFrame, default: ScoringFit, spared: ScoringFit) -> DataFrame:
    """(dimension, label_all, label_spared, records, attacks) over parsed records before capping.

    Both fits are applied to the same row, so no two tables are joined. Records are counted
    by all their labels first; those few combinations then give the pairs of each dimension.
    """
    kept = ["class", "_raw"]
    rows = parsed.select("class", F.struct(*NUMERIC_COLUMNS).alias("_raw"))
    for name, fit in (("all", default), ("spared", spared)):
        capped = cap_outliers(rows.select(*kept, "_raw.*"), fit.fences, fit.policy).withColumn("total_traffic", total_traffic())
        scored = with_scores(capped.withColumn("traffic_category", traffic_category(F.col("total_traffic"), fit.c33, fit.c66)))
        rows = scored.select(*kept, F.struct(*LABELS).alias(name))
        kept.append(name)
    combinations = rows.groupBy("all", "spared").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("class") == ANOMALY).alias("attacks")
    )
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"all.{d}").alias("label_all"), F.col(f"spared.{d}").alias("label_spared")) for d in LABELS])
    long = combinations.select(F.inline(pairs), "records", "attacks")
    return long.groupBy("dimension", "label_all", "label_spared").agg(F.sum("records").alias("records"), F.sum("attacks").alias("attacks"))
