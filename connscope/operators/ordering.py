"""Gapless 0-based row positions in a global order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead:

1. range-partition by the order key (the partitioner samples, so ranges are balanced)
   and sort inside each partition;
2. tag each row with its partition and its position inside the partition
   (``monotonically_increasing_id`` keeps the partition in its upper bits);
3. once that tagged table is materialized, count rows per partition, take running
   totals of those few counts and broadcast them as offsets.

The offsets table has one row per partition, a bound set by configuration, not by data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"
POS = "_pos"


def tag_positions(df: DataFrame, order: Sequence[str], num_partitions: int) -> DataFrame:
    """Range-partition and sort by ``order``, adding (_part, _pos) per row.

    The keys must be unique, so that the tags are reproducible when a task reruns.
    """
    part = F.spark_partition_id()
    return (
        df.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn(PART, part)
        .withColumn(POS, F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
    )


def partition_offsets(tagged: DataFrame) -> DataFrame:
    """(_part, _offset): rows in all earlier partitions; one row per partition."""
    counts = tagged.groupBy(PART).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint").alias("_offset"))


def attach_index(tagged: DataFrame, name: str = "record_index") -> DataFrame:
    """Replace (_part, _pos) by a gapless 0-based index. ``tagged`` should be
    materialized (written or checkpointed) so both uses read the same tags."""
    offsets = partition_offsets(tagged)
    return (
        tagged.join(F.broadcast(offsets), PART)
        .withColumn(name, F.col("_offset") + F.col(POS))
        .drop(PART, POS, "_offset")
    )
