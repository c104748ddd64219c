from pyspark.sql import functions as F

from connscope.operators.cleaning import deduplicate, tag_and_combine
from connscope.plans.pipeline import stage_records


def _odd_lines(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/odd/{t}_connections.parquet") for t in ("labeled", "unlabeled")]


def test_whole_rows_are_exchanged_once_and_never_as_text(spark, data_dir):
    staged = stage_records(*_odd_lines(spark, data_dir), 4)
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" in plan and "btrim" not in plan  # parsed lines are read back, not parsed again
    physical = staged._jdf.queryExecution().sparkPlan().toString()
    assert "keys=[protocol_type" not in physical


def test_staged_records_are_the_first_lines_in_file_order(spark, data_dir):
    labeled, unlabeled = _odd_lines(spark, data_dir)
    # made-up repeats: the same lines once more under the same ids, and once under later ones
    later = labeled.withColumn("rec_id", F.col("rec_id") + 10_000_000)
    labeled = labeled.unionByName(labeled).unionByName(later)
    staged = stage_records(labeled, unlabeled, 4).select("_part", "_pos", "source_rank", "rec_id").collect()
    places = [(r["source_rank"], r["rec_id"]) for r in sorted(staged)]
    kept = deduplicate(tag_and_combine(labeled, unlabeled)).select("source_rank", "rec_id").collect()
    assert places == sorted(tuple(r) for r in kept)
