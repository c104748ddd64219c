"""Preparation without the files whose line count contradicts their manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.operators.intake import batch_intake_audit
from connscope.plans.pipeline import CLEANED_NAME, QUALITY_LOG_NAME, build_cleaned
from connscope.schema import BATCH_ID, CAP_ALL, CLEANED_COLUMNS, LABELED_RANK, REC_ID, SOURCE_RANK, UNLABELED_RANK
from connscope.session import kept_path, new_work_path
from connscope.sources.landing import INTAKE_BATCHES, read_connections, read_table
from connscope.sources.published import commit, new_run_id, run_path, write_table

QUARANTINED = {LABELED_RANK: "quarantined_labeled", UNLABELED_RANK: "quarantined_unlabeled"}


def quarantine_mismatched(
    spark: SparkSession, labeled: DataFrame, unlabeled: DataFrame, manifests: DataFrame, output_root: str, cap_policy: str = CAP_ALL
) -> DataFrame:
    """Publish the cleaned table and quality log of the sound files, and the other files' lines as landed.

    A file is quarantined if its manifest declares another number of lines than were landed;
    files without manifest or declared number are used. All four tables form one committed run
    below output_root, which replaces the one before, so a corrected manifest releases its
    file. Returns one row per landed file: its lines, whether it is quarantined, and what it
    contributes to the cleaned table.
    """
    audit_path = new_work_path(spark, "intake-audit")
    audit = batch_intake_audit(manifests, labeled, unlabeled).where("delivered_rows > 0")
    audit.select(BATCH_ID, F.col("delivered_rows").alias("lines"), F.coalesce("count_mismatch", F.lit(False)).alias("quarantined")).write.parquet(audit_path)
    files = spark.read.parquet(audit_path)  # one decision for all tables of this run
    bad = files.where("quarantined").select(BATCH_ID)

    sound = [lines.join(bad, BATCH_ID, "left_anti").select(lines.columns) for lines in (labeled, unlabeled)]
    prepared = build_cleaned(spark, *sound, cap_policy)
    run = new_run_id()
    write_table(prepared.table.select(*CLEANED_COLUMNS), output_root, run, CLEANED_NAME)
    write_table(prepared.quality_log(spark).coalesce(1), output_root, run, QUALITY_LOG_NAME, fmt="json")
    for rank, lines in ((LABELED_RANK, labeled), (UNLABELED_RANK, unlabeled)):
        write_table(lines.join(bad, BATCH_ID, "left_semi").select(lines.columns), output_root, run, QUARANTINED[rank])
    commit(spark, output_root, run)

    origin = [lines.select(F.lit(rank).alias(SOURCE_RANK), REC_ID, BATCH_ID) for lines, rank in zip(sound, QUARANTINED, strict=True)]
    origin = origin[0].unionByName(origin[1]).groupBy(SOURCE_RANK, REC_ID).agg(F.min(BATCH_ID).alias(BATCH_ID))
    table = spark.read.parquet(run_path(output_root, run, CLEANED_NAME)).select(SOURCE_RANK, REC_ID, "total_traffic")
    used = table.join(origin, [SOURCE_RANK, REC_ID]).groupBy(BATCH_ID).agg(F.count("*").alias("records"), F.sum("total_traffic").alias("traffic_volume"))
    return files.join(used, BATCH_ID, "left").select(
        BATCH_ID, "lines", "quarantined", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("traffic_volume", F.lit(0.0)).alias("traffic_volume")
    )


def quarantine_mismatched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with whether each is quarantined; table and log are kept apart from the ordinary preparation's."""
    return quarantine_mismatched(spark, *read_connections(spark, folder), read_table(spark, folder, INTAKE_BATCHES), kept_path(spark, "quarantine", folder))
