"""A stored rollup of the cleaned table, from which the dashboard answers any selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from connscope.operators.rollup import rollup
from connscope.plans.pipeline import cleaned_table, input_digest
from connscope.session import kept_path
from connscope.sources.published import commit, latest_note, new_run_id, read_latest, write_table

ROLLUP = "rollup"


def dashboard_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup of everything landed so far: the stored one while no raw file has changed, else a new one in its place."""
    root, state = kept_path(spark, "dashboard-rollup", folder), input_digest(spark, folder)
    if latest_note(spark, root) != state:
        run = new_run_id()
        write_table(rollup(cleaned_table(spark, folder)), root, run, ROLLUP)
        commit(spark, root, run, note=state)
    return read_latest(spark, root, ROLLUP)
