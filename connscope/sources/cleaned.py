"""Writing and reading the cleaned table and the quality log as committed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from connscope.schema import CLEANED_COLUMNS
from connscope.sources.csv_text import read_csv, write_csv
from connscope.sources.published import commit, latest_run, new_run_id, read_latest, run_path, write_table

CLEANED = "cleaned"
QUALITY_LOG = "quality_log"

# Types of the cleaned table, used to read it back from text formats.
CLEANED_SCHEMA = (
    "record_index bigint, rec_id bigint, source_rank int, protocol_type string, service string, flag string, "
    "class string, "
    + ", ".join(
        f"{c} double"
        for c in CLEANED_COLUMNS[7:45]
    )
    + ", total_traffic double, traffic_category string, threat_level string, connection_category string, "
    "risk_score bigint, attack_severity string"
)

QUALITY_LOG_SCHEMA = (
    "duplicates_removed bigint, missing_values_found bigint, total_records_before bigint, "
    "total_records_after bigint, outlier_counts_by_column map<string,bigint>"
)

# Raw CSV keeps every character of a cell: no trimming, header row. Empty cells are missing.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "multiLine": "true",
    "escape": '"',
}


def write_cleaned(table: DataFrame, root: str, log: DataFrame | None = None, fmt: str = "parquet") -> str:
    """Publish the cleaned table (Parquet by default, or CSV with a header) and, when
    given, its quality log as one JSON object, as a single committed run."""
    spark = table.sparkSession
    run = new_run_id()
    if fmt == "csv":
        write_csv(table.select(*CLEANED_COLUMNS), run_path(root, run, CLEANED))
    else:
        write_table(table.select(*CLEANED_COLUMNS), root, run, CLEANED, fmt=fmt)
    if log is not None:
        write_table(log.coalesce(1), root, run, QUALITY_LOG, fmt="json")
    commit(spark, root, run, note=fmt)
    return run


def read_cleaned(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The latest committed cleaned table, with its declared types, or None."""
    if fmt == "csv":
        run = latest_run(spark, root)
        return None if run is None else read_csv(spark, run_path(root, run, CLEANED), StructType.fromDDL(CLEANED_SCHEMA))
    table = read_latest(spark, root, CLEANED, fmt=fmt)
    return None if table is None else table.select(*CLEANED_COLUMNS)


def write_quality_log(log: DataFrame, root: str) -> str:
    """Publish a quality log on its own, as one JSON object."""
    run = new_run_id()
    write_table(log.coalesce(1), root, run, QUALITY_LOG, fmt="json")
    commit(log.sparkSession, root, run, note="log")
    return run


def read_quality_log_row(spark: SparkSession, root: str) -> DataFrame | None:
    log = read_latest(spark, root, QUALITY_LOG, fmt="json", schema=QUALITY_LOG_SCHEMA)
    return None if log is None else log.select(
        *[F.col(c) for c in ("duplicates_removed", "missing_values_found", "total_records_before", "total_records_after", "outlier_counts_by_column")]
    )
