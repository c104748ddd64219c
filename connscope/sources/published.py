"""Replace-style outputs without deleting anything.

Each run writes its tables into a fresh folder ``<root>/runs/<run>/<name>`` and, only
after every table is complete, a commit record ``<root>/_commits/<run>``. Readers use
the latest committed run, so a run stopped midway is invisible and a re-run simply
commits a newer copy: outputs are replaced together, never half-written, and no
earlier file is ever removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def run_path(root: str, run: str, name: str) -> str:
    return f"{root.rstrip('/')}/runs/{run}/{name}"


def write_table(df: DataFrame, root: str, run: str, name: str, fmt: str = "parquet") -> str:
    path = run_path(root, run, name)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def commit(spark: SparkSession, root: str, run: str, note: str = "") -> None:
    record = spark.createDataFrame([(run, note)], "run string, note string")
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/{run}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run under root, or None when nothing was committed."""
    try:
        commits = spark.read.schema("run string, note string").json(f"{root.rstrip('/')}/_commits/*")
        row = commits.agg(F.max("run").alias("run")).first()
    except AnalysisException:
        return None
    return row["run"] if row else None


def latest_note(spark: SparkSession, root: str) -> str | None:
    """The note of the newest committed run under root, or None when nothing was committed."""
    try:
        commits = spark.read.schema("run string, note string").json(f"{root.rstrip('/')}/_commits/*")
        return commits.agg(F.max_by("note", "run").alias("note")).first()["note"]
    except AnalysisException:
        return None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    run = latest_run(spark, root)
    if run is None:
        return None
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(run_path(root, run, name))
