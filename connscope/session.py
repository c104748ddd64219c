"""Session helpers: the shared work folder and sensible defaults."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediate tables are written below it, so they survive the loss of an
    executor and cut long lineages. Whoever builds a session on a cluster must set it;
    a session that runs on this machine alone gets a new temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        base = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
            "(for example on HDFS or object storage) before running the pipeline"
        )
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path below the shared work folder."""
    return f"{shared_work_dir(spark)}/connscope/{name}-{uuid.uuid4().hex}"


def kept_path(spark: SparkSession, name: str, folder: str) -> str:
    """The path below the shared work folder where later sessions find what was kept for a landing folder."""
    return f"{shared_work_dir(spark)}/connscope/kept/{name}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:32]}"


@contextmanager
def wide_row_settings(spark: SparkSession, num_partitions: int) -> Iterator[None]:
    """Settings for jobs on rows of dozens of columns, put back afterwards.

    Such rows take far more memory than space in a file, so files are read and rows exchanged
    in at least num_partitions parts. The JVM never compiles methods of over 8,000 bytes, as
    Spark generates for them; below this limit Spark splits the code instead.
    """
    exchanged = max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
    wanted = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": exchanged,
        "spark.sql.codegen.hugeMethodLimit": 8000,
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_partitions(spark: SparkSession) -> int:
    """Partitions for explicitly partitioned steps: the cluster's parallelism (cores)."""
    return max(1, spark.sparkContext.defaultParallelism)
