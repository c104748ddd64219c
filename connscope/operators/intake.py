"""Landed files checked against their manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.schema import BATCH_ID


def batch_intake_audit(manifests: DataFrame, labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """One row per batch id seen in the manifests or in either connection table.

    Manifest copies are counted and collapsed; delivered lines are counted per batch
    (repeats included). Both sides are aggregated before the full outer join, so the
    join sees one row per batch on each side.
    """
    declared = manifests.groupBy(BATCH_ID).agg(
        F.count(F.lit(1)).alias("manifest_copies"),
        F.max("source").alias("source"),
        F.max("declared_rows").alias("declared_rows"),
        F.max("received_at").alias("received_at"),
        F.max("closed_at").alias("closed_at"),
    )
    delivered = (
        labeled.select(BATCH_ID)
        .unionByName(unlabeled.select(BATCH_ID))
        .groupBy(BATCH_ID)
        .agg(F.count(F.lit(1)).alias("delivered_rows"))
    )
    joined = declared.join(delivered, BATCH_ID, "full_outer")
    delivered_rows = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint")
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("closed_at"))).cast("bigint")
    return joined.select(
        F.col(BATCH_ID).cast("bigint").alias(BATCH_ID),
        "source",
        F.coalesce(F.col("manifest_copies"), F.lit(0)).cast("bigint").alias("manifest_copies"),
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        delivered_rows.alias("delivered_rows"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") != delivered_rows).alias("count_mismatch"),
        # Long division truncates toward zero, also for files received before they closed.
        (late / F.lit(60_000_000)).cast("bigint").alias("late_minutes"),
    )


def attack_share_by_batch(cleaned: DataFrame, manifests: DataFrame, labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Anomaly share of the cleaned records per landed file, with the file's capture
    window in microseconds since the epoch (UTC): the records carry no timestamp, so
    the file is their only time axis.

    Only narrow key columns are joined: (rec_id, batch_id) of the raw lines against
    (rec_id, class) of the cleaned table; the per-file result is then joined with the
    deduplicated manifests.
    """
    from connscope.functions.rounding import ratio_half_even
    from connscope.schema import ANOMALY, LABELED_RANK, REC_ID, SOURCE_RANK, UNLABELED_RANK

    keys = labeled.select(REC_ID, BATCH_ID, F.lit(LABELED_RANK).alias(SOURCE_RANK)).unionByName(
        unlabeled.select(REC_ID, BATCH_ID, F.lit(UNLABELED_RANK).alias(SOURCE_RANK))
    )
    per_batch = (
        cleaned.select(REC_ID, SOURCE_RANK, "class")
        .join(keys, [REC_ID, SOURCE_RANK])
        .groupBy(BATCH_ID)
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("class") == ANOMALY).alias("attacks"))
    )
    files = manifests.groupBy(BATCH_ID).agg(
        F.max("source").alias("source"),
        F.max("sensor").alias("sensor"),
        F.max("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
    )
    return per_batch.join(files, BATCH_ID, "left").select(
        F.col(BATCH_ID).cast("bigint").alias(BATCH_ID),
        "source",
        "sensor",
        F.unix_micros("opened_at").alias("opened_at_us"),
        F.unix_micros("closed_at").alias("closed_at_us"),
        F.col("records").cast("bigint").alias("records"),
        F.col("attacks").cast("bigint").alias("attacks"),
        ratio_half_even(F.col("attacks") * 100, F.col("records"), 2).alias("attack_pct"),
    )


def attack_share_by_sensor_day(cleaned: DataFrame, manifests: DataFrame, labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Anomaly share of the cleaned records per sensor and UTC day of capture.

    Records are counted per landed file first, so the manifests meet one row per file.
    Records whose file has no manifest share a row without sensor and day.
    """
    from connscope.schema import ANOMALY, LABELED_RANK, REC_ID, SOURCE_RANK, UNLABELED_RANK

    keys = labeled.select(REC_ID, BATCH_ID, F.lit(LABELED_RANK).alias(SOURCE_RANK)).unionByName(
        unlabeled.select(REC_ID, BATCH_ID, F.lit(UNLABELED_RANK).alias(SOURCE_RANK))
    )
    per_file = (
        cleaned.select(REC_ID, SOURCE_RANK, "class")
        .join(keys, [REC_ID, SOURCE_RANK])
        .groupBy(BATCH_ID)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col(SOURCE_RANK) == LABELED_RANK).alias("labeled_records"),
            F.count_if(F.col("class") == ANOMALY).alias("attacks"),
        )
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("opened_at") / F.lit(86_400_000_000)).cast("int"))
    files = manifests.groupBy(BATCH_ID).agg(F.max("sensor").alias("sensor"), F.max(day).alias("capture_day"))
    totals = per_file.join(files, BATCH_ID, "left").groupBy("sensor", "capture_day")
    sums = totals.agg(*[F.sum(c).alias(c) for c in ("records", "labeled_records", "attacks")])
    share = lambda of: F.try_divide(F.col("attacks").cast("double"), F.col(of))
    return sums.select("*", share("records").alias("attack_share"), share("labeled_records").alias("labeled_attack_share"))
