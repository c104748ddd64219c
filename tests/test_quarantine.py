"""Files whose line count contradicts their manifest stay out of the cleaned table until it is corrected."""

from pyspark.sql import functions as F

from connscope.plans.pipeline import CLEANED_NAME, QUALITY_LOG_NAME, build_cleaned
from connscope.plans.quarantine import quarantine_mismatched
from connscope.schema import CLEANED_COLUMNS
from connscope.sources.landing import INTAKE_BATCHES, read_connections, read_table
from connscope.sources.published import read_latest


def test_mismatched_files_are_set_aside_and_released(spark, data_dir, scratch):
    labeled, unlabeled = read_connections(spark, f"{data_dir}/sf0.001")
    counts = labeled.select("batch_id").unionByName(unlabeled.select("batch_id")).groupBy("batch_id").count()
    sizes = {r["batch_id"]: r["count"] for r in counts.collect()}
    bad = labeled.first()["batch_id"]
    correct = read_table(spark, f"{data_dir}/sf0.001", INTAKE_BATCHES).join(counts, "batch_id", "left").withColumn("declared_rows", F.col("count"))
    wrong = correct.withColumn("declared_rows", F.col("count") + F.when(F.col("batch_id") == bad, 1).otherwise(0))

    rows = {r["batch_id"]: r for r in quarantine_mismatched(spark, labeled, unlabeled, wrong, scratch).collect()}
    assert {b: r["lines"] for b, r in rows.items()} == sizes
    assert [b for b, r in rows.items() if r["quarantined"]] == [bad]
    assert rows[bad]["records"] == 0 and rows[bad]["traffic_volume"] == 0
    others = build_cleaned(spark, *[t.where(F.col("batch_id") != bad) for t in (labeled, unlabeled)])
    table = read_latest(spark, scratch, CLEANED_NAME)
    assert table.columns == CLEANED_COLUMNS and sorted(table.collect()) == sorted(others.table.collect())
    assert sum(r["records"] for r in rows.values()) == table.count()
    assert read_latest(spark, scratch, QUALITY_LOG_NAME, "json").first()["total_records_after"] == table.count()
    aside = read_latest(spark, scratch, "quarantined_labeled")
    assert aside.columns == labeled.columns and aside.exceptAll(labeled.where(F.col("batch_id") == bad)).isEmpty()
    assert aside.count() + read_latest(spark, scratch, "quarantined_unlabeled").count() == sizes[bad]

    released = quarantine_mismatched(spark, labeled, unlabeled, correct, scratch)
    assert released.where("quarantined").isEmpty() and read_latest(spark, scratch, "quarantined_labeled").isEmpty()
