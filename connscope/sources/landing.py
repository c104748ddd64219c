"""The landing folder: one Parquet table per name, as sensors and loaders deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connscope.sources.raw import read_labeled, read_unlabeled

LABELED = "labeled_connections"
UNLABELED = "unlabeled_connections"
INTAKE_BATCHES = "intake_batches"
DASHBOARD_SELECTIONS = "dashboard_selections"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_connections(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both raw connection tables, with their required columns checked."""
    return (
        read_labeled(spark, table_path(folder, LABELED)),
        read_unlabeled(spark, table_path(folder, UNLABELED)),
    )
