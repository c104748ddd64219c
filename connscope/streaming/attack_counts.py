"""Running anomaly counts per service over the labeled lines as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.functions.text import normalize_category
from connscope.schema import ANOMALY
from connscope.sources.published import commit, new_run_id, read_latest, write_table
from connscope.streaming.ingest import raw_line_stream

COUNTS = "attack_counts"


def attack_lines(stream: DataFrame) -> DataFrame:
    service = normalize_category(F.col("service"))
    cls = normalize_category(F.col("class"))
    return stream.select(service.alias("service"), cls.alias("class")).where(F.col("class") == ANOMALY)


def stream_attack_counts(spark: SparkSession, labeled_path: str, output_root: str, checkpoint_path: str) -> DataFrame:
    """Keep per-service anomaly counts in the stream's state store; after each
    micro-batch the complete count table is published as a new committed snapshot.

    A micro-batch replayed after a stop restarts from the state of the previous
    batch, so its snapshot is identical and nothing is double counted. The result
    is the latest committed snapshot."""
    counts = attack_lines(raw_line_stream(spark, labeled_path, True)).groupBy("service").agg(
        F.count(F.lit(1)).alias("attack_lines")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:020d}-{new_run_id()}"
        write_table(batch, output_root, run, COUNTS)
        commit(batch.sparkSession, output_root, run)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = read_latest(spark, output_root, COUNTS)
    if latest is None:
        return spark.createDataFrame([], "service string, attack_lines bigint")
    return latest.select("service", F.col("attack_lines").cast("bigint").alias("attack_lines"))
