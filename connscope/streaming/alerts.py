"""Alerts for incoming connections at the highest threat level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.schema import BATCH_ID, REC_ID
from connscope.session import default_partitions, wide_row_settings
from connscope.sources.fits import ScoringFit
from connscope.streaming.ingest import landed_lines, raw_line_stream
from connscope.streaming.scoring import scored_lines

ALERT_SCHEMA = (
    "source string, rec_id bigint, batch_id bigint, protocol_type string, service string, flag string, "
    "risk_score bigint, attack_severity string, sensor string, opened_at timestamp, closed_at timestamp"
)
ALERT = ["source", REC_ID, BATCH_ID, "protocol_type", "service", "flag", "risk_score", "attack_severity"]
ORIGIN = ["sensor", "opened_at", "closed_at"]


def with_origin(alerts: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add sensor and capture window of each alert's landed file; copies of a manifest count once."""
    files = manifests.groupBy(BATCH_ID).agg(*[F.max(c).alias(c) for c in ORIGIN])
    return alerts.join(files, BATCH_ID, "left").select(*ALERT, *ORIGIN)


def stream_threat_alerts(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    manifests: DataFrame,
    fit: ScoringFit,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append an alert to the table for every new line at threat level High; return all alerts.

    A line is scored by itself under the stored fit, so arrival order doesn't matter. The
    checkpoint records the files read and the table's log the alerts written: a stopped job
    resumes in any later session, and no alert is lost or stands twice. A manifest may land
    after its lines; alerts raised before it get their sensor when they are returned.
    """
    lines = landed_lines(raw_line_stream(spark, labeled_path, True, max_files_per_trigger), True).unionByName(
        landed_lines(raw_line_stream(spark, unlabeled_path, False, max_files_per_trigger), False)
    )
    high = scored_lines(lines, fit.fences, fit.c33, fit.c66, fit.policy).where("threat_level = 'High'")
    with wide_row_settings(spark, default_partitions(spark)):  # a stream keeps the settings it was started with
        query = (
            with_origin(high.select(*ALERT), manifests)
            .writeStream.format("parquet")
            .option("path", table_path)
            .option("checkpointLocation", checkpoint_path)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(table_path)
    late = with_origin(alerts.where("sensor is null").drop(*ORIGIN), manifests)
    return alerts.where("sensor is not null").union(late)
