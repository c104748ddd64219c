from pyspark.sql import functions as F

from connscope.operators.cleaning import tag_and_combine
from connscope.operators.selection import apply_selection, selection_is_empty
from connscope.plans.pipeline import cleaned_run
from connscope.sources.cleaned import CSV_OPTIONS, read_cleaned, write_cleaned
from connscope.sources.raw import read_labeled, read_unlabeled


def test_raw_csv_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    lab = spark.read.parquet(f"{folder}/labeled_connections.parquet")
    unl = spark.read.parquet(f"{folder}/unlabeled_connections.parquet")
    # Columns in another order than the Parquet files: CSV binds by header name.
    lab.select(*reversed(lab.columns)).write.options(**CSV_OPTIONS).csv(f"{scratch}/lab")
    unl.write.options(**CSV_OPTIONS).csv(f"{scratch}/unl")
    from_csv = tag_and_combine(read_labeled(spark, f"{scratch}/lab", "csv"), read_unlabeled(spark, f"{scratch}/unl", "csv"))
    from_parquet = tag_and_combine(lab, unl)
    # CSV cannot tell an empty cell from a missing one; both are missing cells anyway.
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c not in ("rec_id", "source_rank") else F.col(c) for c in from_parquet.columns]
    a, b = from_csv.select(*blank), from_parquet.select(*blank)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaned_round_trip_keeps_rows_and_types(spark, data_dir, scratch):
    run = cleaned_run(spark, f"{data_dir}/sf0.001")
    for fmt in ("parquet", "csv"):
        root = f"{scratch}/{fmt}"
        write_cleaned(run.table, root, run.quality_log(spark), fmt=fmt)
        write_cleaned(run.table, root, run.quality_log(spark), fmt=fmt)
        back = read_cleaned(spark, root, fmt)
        assert back.dtypes == run.table.dtypes
        assert back.count() == run.table.count()
        assert back.exceptAll(run.table).count() == 0


def test_empty_selection_flag(spark, data_dir):
    table = cleaned_run(spark, f"{data_dir}/sf0.001").table
    assert selection_is_empty(apply_selection(table, {"protocol_type": "TCP"})).first()["is_empty"]
    assert not selection_is_empty(apply_selection(table, {"protocol_type": "tcp"})).first()["is_empty"]
