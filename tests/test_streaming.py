import pytest
from pyspark.sql import functions as F
from connscope.streaming.attack_counts import stream_attack_counts


def test_attack_counts_match_batch_count(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001/labeled_connections.parquet"
    got = {r["service"]: r["attack_lines"] for r in stream_attack_counts(spark, path, f"{scratch}/out", f"{scratch}/ck").collect()}
    from connscope.streaming.attack_counts import attack_lines

    expected = {
        r["service"]: r["n"]
        for r in attack_lines(spark.read.parquet(path)).groupBy("service").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert got == expected
    again = {r["service"]: r["attack_lines"] for r in stream_attack_counts(spark, path, f"{scratch}/out", f"{scratch}/ck").collect()}
    assert again == expected
