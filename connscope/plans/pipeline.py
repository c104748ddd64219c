"""Batch preparation: clean and score both raw tables into the cleaned table T.

Physical plan, for a cluster-sized input:

* scan both raw tables once: normalize text, parse numbers and hash each whole record to
  128 bits, then write these lines to the shared work folder (no shuffle);
* find the first line of each record by its hash, and number the records in file order.
  Only hashes, ids and line numbers are exchanged for that;
* join these places to the parsed lines (the one exchange of whole rows) and write the
  staged table. Every fit below reads it back with column pruning: missing cells, quartiles
  of 38 columns (distributed, see ``operators.quantiles``), outlier counts and the partition
  counts of the index;
* cap, score and index in one projection with the fitted values inlined as literals,
  then compute the traffic cut points and write T.

Only fitted statistics reach the driver: 38 fences, 2 cut points, a few counters.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.operators.capping import (
    Fence,
    bounds_from_counts,
    cap_outliers,
    collect_fences,
    outlier_counts,
    outliers_from_counts,
)
from connscope.operators.cleaning import (
    deduplicate,
    first_places,
    parse_records,
    RECORD_KEY,
    tag_and_combine,
)
from connscope.operators.features import total_traffic, traffic_category, with_scores
from connscope.operators.ordering import POS, PART, attach_index, tag_positions
from connscope.operators.quantiles import exact_quantiles, quantile_lookup, value_counts
from connscope.schema import (
    CAP_ALL,
    CLEANED_COLUMNS,
    NUMERIC_COLUMNS,
    ORDER_KEY,
    REC_ID,
    RECORD_COLUMNS,
    SOURCE_RANK,
    TRAFFIC_CUT_PROBS,
)
from connscope.session import default_partitions, new_work_path, shared_work_dir, wide_row_settings
from connscope.sources.cleaned import CLEANED, QUALITY_LOG, QUALITY_LOG_SCHEMA, write_cleaned
from connscope.sources.landing import read_connections
from connscope.sources.published import commit, latest_note, new_run_id

# Range partitions of the staged table: about this many rows each, which a task can sort in
# memory (a row of text columns takes 700 bytes there). The broadcast table of partition
# offsets has one small row per partition.
ROWS_PER_PARTITION = 500_000

# Number of a parsed line, as stored.
LINE = "_line"

# Part of the key of stored preparations: raise it whenever the rules of T change.
RULES_VERSION = 1


@dataclass
class CleanedRun:
    """The cleaned table of one run and the statistics fitted on the way."""

    table: DataFrame
    path: str
    staged: DataFrame
    staged_path: str
    fences: dict[str, Fence]
    c33: float
    c66: float
    rows_before: int
    rows_after: int
    missing_cells: int
    outliers: dict[str, int] = field(default_factory=dict)
    policy: str = CAP_ALL

    def quality_log(self, spark: SparkSession) -> DataFrame:
        row = (
            self.rows_before - self.rows_after,
            self.missing_cells,
            self.rows_before,
            self.rows_after,
            {c: int(self.outliers.get(c, 0)) for c in NUMERIC_COLUMNS},
        )
        return spark.createDataFrame([row], QUALITY_LOG_SCHEMA)




def partitions_for(spark: SparkSession, rows: int) -> int:
    return max(default_partitions(spark), math.ceil(rows / ROWS_PER_PARTITION))


def parse_lines(labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Every raw line with normalized text, parsed numbers, its count of missing cells and
    the hash of its record as landed. No shuffle."""
    return parse_records(tag_and_combine(labeled, unlabeled))


def stage_records(labeled: DataFrame, unlabeled: DataFrame, num_partitions: int, with_keys: bool = False) -> DataFrame:
    """Deduplicated records with (_part, _pos) tags of their file order, normalized text,
    parsed numbers and the per-row count of missing raw cells.

    The parsed lines are stored first, so that each is read and parsed once and keeps its number."""
    spark, path = labeled.sparkSession, new_work_path(labeled.sparkSession, "parsed-lines")
    lines = parse_lines(labeled, unlabeled).withColumn(LINE, F.monotonically_increasing_id())
    with wide_row_settings(spark, num_partitions):
        lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    records = first_places(lines, [RECORD_KEY], F.min(LINE).alias(LINE)).drop(RECORD_KEY)
    places = tag_positions(records, ORDER_KEY, num_partitions)
    staged = lines.drop(*ORDER_KEY).join(places.hint("shuffle_hash"), LINE)
    return staged.select(PART, POS, REC_ID, SOURCE_RANK, *RECORD_COLUMNS, "_missing", *([RECORD_KEY] if with_keys else []))


def build_cleaned(
    spark: SparkSession,
    labeled: DataFrame,
    unlabeled: DataFrame,
    policy: str = CAP_ALL,
    num_partitions: int | None = None,
    with_keys: bool = False,
) -> CleanedRun:
    """Run the whole preparation and return T, read back from the shared work folder.

    ``with_keys`` keeps a hash of each record as landed, by which later lines can be
    recognized as repeats."""
    rows_before = labeled.select(F.lit(1).alias("one")).unionByName(unlabeled.select(F.lit(1).alias("one"))).count()
    parts = num_partitions or partitions_for(spark, rows_before)
    staged_path, counts_path = new_work_path(spark, "staged"), new_work_path(spark, "value-counts")
    with wide_row_settings(spark, parts):
        stage_records(labeled, unlabeled, parts, with_keys).write.parquet(staged_path)
    value_counts(spark.read.parquet(staged_path), NUMERIC_COLUMNS).write.parquet(counts_path)
    return finish_cleaned(spark, staged_path, counts_path, rows_before, policy)


def finish_cleaned(spark: SparkSession, staged_path: str, counts_path: str, rows_before: int, policy: str = CAP_ALL) -> CleanedRun:
    """Fit, cap, score and index staged records, given the counts of their numeric values."""
    staged, counts = spark.read.parquet(staged_path), spark.read.parquet(counts_path)
    totals = staged.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_missing"), F.lit(0)).alias("m")).first()
    fences = collect_fences(bounds_from_counts(counts), NUMERIC_COLUMNS)
    outliers = {r["column"]: int(r["outliers"]) for r in outliers_from_counts(counts, fences).collect()}

    capped = cap_outliers(staged.drop("_missing", RECORD_KEY), fences, policy).withColumn("total_traffic", total_traffic())
    cuts = quantile_lookup(exact_quantiles(capped.select("total_traffic"), ["total_traffic"], TRAFFIC_CUT_PROBS))
    c33 = cuts.get(("total_traffic", TRAFFIC_CUT_PROBS[0]), 0.0)
    c66 = cuts.get(("total_traffic", TRAFFIC_CUT_PROBS[1]), 0.0)

    scored = with_scores(capped.withColumn("traffic_category", traffic_category(F.col("total_traffic"), c33, c66)))
    table = attach_index(scored).withColumn(SOURCE_RANK, F.col(SOURCE_RANK).cast("int")).select(*CLEANED_COLUMNS)

    cleaned_path = new_work_path(spark, "cleaned")
    with wide_row_settings(spark, partitions_for(spark, rows_before)):
        table.write.parquet(cleaned_path)
    return CleanedRun(
        table=spark.read.parquet(cleaned_path),
        path=cleaned_path,
        staged=staged,
        staged_path=staged_path,
        fences=fences,
        c33=c33,
        c66=c66,
        rows_before=rows_before,
        rows_after=int(totals["n"]),
        missing_cells=int(totals["m"]),
        outliers=outliers,
        policy=policy,
    )


_RUNS: dict[tuple, CleanedRun] = {}


def _input_signature(spark: SparkSession, folder: str) -> tuple:
    """Number, size and age of the landed files, as Spark lists them on any file system."""
    sig = []
    for name in ("labeled_connections", "unlabeled_connections"):
        path = f"{folder.rstrip('/')}/{name}.parquet"
        files = spark.read.format("binaryFile").load(path)
        state = files.agg(F.count("path"), F.sum("length"), F.max("modificationTime"), F.sum(F.hash("path", "length", "modificationTime")))
        sig.append((path, *state.first()))
    return tuple(sig)


def _digest(signature: tuple, policy: str) -> str:
    return hashlib.sha256(repr((RULES_VERSION, signature, policy)).encode()).hexdigest()


def input_digest(spark: SparkSession, folder: str, policy: str = CAP_ALL) -> str:
    """Changes whenever a raw file of the folder, the cap policy or the rules do."""
    return _digest(_input_signature(spark, folder), policy)


def _record_root(spark: SparkSession, signature: tuple, policy: str) -> str:
    digest = _digest(signature, policy)
    return f"{shared_work_dir(spark)}/connscope/prepared/{digest}"


def save_run(spark: SparkSession, run: CleanedRun, root: str) -> None:
    """Record where a run's tables lie and what it fitted, for later sessions."""
    kept = ("path", "staged_path", "c33", "c66", "rows_before", "rows_after", "missing_cells", "outliers", "policy")
    record = {name: getattr(run, name) for name in kept} | {"fences": [asdict(f) for f in run.fences.values()]}
    commit(spark, root, new_run_id(), note=json.dumps(record))


def saved_run(spark: SparkSession, root: str) -> CleanedRun | None:
    """The run last recorded under root; None if there is none or its tables are gone."""
    note = latest_note(spark, root)
    if note is None:
        return None
    record = json.loads(note)
    fences = {f["column"]: Fence(**f) for f in record.pop("fences")}
    try:
        table, staged = (spark.read.parquet(record[name]) for name in ("path", "staged_path"))
    except AnalysisException:
        return None
    return CleanedRun(table=table, staged=staged, fences=fences, **record)


def cleaned_run(spark: SparkSession, folder: str, policy: str = CAP_ALL) -> CleanedRun:
    """T for the landing folder, prepared once per input state: later sessions that share
    the work folder read the stored tables and fit instead of preparing them again."""
    signature = _input_signature(spark, folder)
    key = (spark.sparkContext.applicationId, signature, policy)
    if key not in _RUNS:
        root = _record_root(spark, signature, policy)
        run = saved_run(spark, root)
        if run is None:
            run = build_cleaned(spark, *read_connections(spark, folder), policy)
            save_run(spark, run, root)
        _RUNS[key] = run
    return _RUNS[key]


def cleaned_table(spark: SparkSession, folder: str, policy: str = CAP_ALL) -> DataFrame:
    return cleaned_run(spark, folder, policy).table


def forget_prepared() -> None:
    """Drop the session's memo of prepared tables (the files stay where they are)."""
    _RUNS.clear()


# ---------------------------------------------------------------------------------
# Jobs over a landing folder. Each takes (spark, folder) and returns a DataFrame.
# ---------------------------------------------------------------------------------


def cleaned_connections(spark: SparkSession, folder: str, cap_policy: str = CAP_ALL) -> DataFrame:
    """The cleaned, scored table T."""
    return cleaned_table(spark, folder, cap_policy)


def cleaned_connections_skip_zero_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """T with columns whose quartiles coincide left uncapped, so rare indicators survive."""
    return cleaned_table(spark, folder, "skip_zero_iqr")


def tag_and_combine_sources(spark: SparkSession, folder: str) -> DataFrame:
    from connscope.operators.cleaning import tag_and_combine

    return tag_and_combine(*read_connections(spark, folder))


def deduplicate_connections(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate(tag_and_combine(*read_connections(spark, folder)))


def missing_cell_count(spark: SparkSession, folder: str) -> DataFrame:
    staged = cleaned_run(spark, folder).staged
    return staged.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_cells")
    )


def normalize_categoricals_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_run(spark, folder).staged.select(REC_ID, "protocol_type", "service", "flag", "class")


def coerce_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_run(spark, folder).staged.select(REC_ID, *NUMERIC_COLUMNS)


def invalid_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    from connscope.operators.cleaning import invalid_numeric_cells as invalid_cells

    return invalid_cells(deduplicate(tag_and_combine(*read_connections(spark, folder))))


def iqr_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    from connscope.operators.capping import fences_frame

    return fences_frame(spark, cleaned_run(spark, folder).fences)


def outlier_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    run = cleaned_run(spark, folder)
    return outlier_counts(run.staged, run.fences)


def cap_outliers_job(spark: SparkSession, folder: str, cap_policy: str = CAP_ALL) -> DataFrame:
    run = cleaned_run(spark, folder)
    return cap_outliers(run.staged.select(REC_ID, *NUMERIC_COLUMNS), run.fences, cap_policy)


def cap_outliers_skip_zero_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return cap_outliers_job(spark, folder, "skip_zero_iqr")


def approx_iqr_bounds_job(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    from connscope.operators.capping import approx_iqr_bounds

    return approx_iqr_bounds(cleaned_run(spark, folder).staged, rank_error=rank_error)


def traffic_bands(spark: SparkSession, folder: str) -> DataFrame:
    run = cleaned_run(spark, folder)
    return run.table.select(
        REC_ID, "total_traffic", "traffic_category", F.lit(run.c33).alias("c33"), F.lit(run.c66).alias("c66")
    )


def threat_and_risk_scores(spark: SparkSession, folder: str, cap_policy: str = CAP_ALL) -> DataFrame:
    return cleaned_table(spark, folder, cap_policy).select(REC_ID, "threat_level", "risk_score", "attack_severity")


def threat_and_risk_scores_skip_zero_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return threat_and_risk_scores(spark, folder, "skip_zero_iqr")


def connection_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_table(spark, folder).select(REC_ID, "connection_category")


def assign_record_index(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned_table(spark, folder).select(REC_ID, "record_index")


def prepare_connections(
    spark: SparkSession,
    labeled: DataFrame,
    unlabeled: DataFrame,
    output_root: str,
    cap_policy: str = CAP_ALL,
) -> DataFrame:
    """Clean and score both raw tables, publish T and the quality log together under
    ``output_root`` and return the log (one row).

    Missing required columns fail the run before anything is written. Outputs go to
    a fresh run folder and become visible only once both are complete.
    """
    run = build_cleaned(spark, labeled, unlabeled, cap_policy)
    return publish_run(spark, run, output_root)


def publish_run(spark: SparkSession, run: CleanedRun, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write T and its quality log as one committed run below ``output_root``."""
    log = run.quality_log(spark)
    write_cleaned(run.table, output_root, log, fmt=fmt)
    return log


CLEANED_NAME = CLEANED
QUALITY_LOG_NAME = QUALITY_LOG


def prepare_connections_job(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """The batch preparation over a landing folder, published below ``output_root``
    (by default a new folder in the shared work area).

    It always prepares anew; what it made is recorded, so that dashboards and reports reuse it."""
    run = build_cleaned(spark, *read_connections(spark, folder))
    signature = _input_signature(spark, folder)
    save_run(spark, run, _record_root(spark, signature, CAP_ALL))
    _RUNS[(spark.sparkContext.applicationId, signature, CAP_ALL)] = run
    return publish_run(spark, run, output_root or default_output_root(spark, folder))


_OUTPUT_ROOTS: dict[tuple, str] = {}


def default_output_root(spark: SparkSession, folder: str) -> str:
    key = (spark.sparkContext.applicationId, _input_signature(spark, folder))
    if key not in _OUTPUT_ROOTS:
        _OUTPUT_ROOTS[key] = new_work_path(spark, "published")
    return _OUTPUT_ROOTS[key]


def load_cleaned_table(spark: SparkSession, root: str, view: str = "cleaned_data") -> DataFrame:
    """Read the latest published T once, cache it and register it for SQL as ``view``."""
    from connscope.sources.published import read_latest

    table = read_latest(spark, root, CLEANED_NAME)
    if table is None:
        raise FileNotFoundError(f"no published cleaned table under {root}")
    table = table.select(*CLEANED_COLUMNS).cache()
    table.createOrReplaceTempView(view)
    return table


def load_cleaned_table_job(spark: SparkSession, folder: str) -> DataFrame:
    root = default_output_root(spark, folder)
    publish_run(spark, cleaned_run(spark, folder), root)
    return load_cleaned_table(spark, root)


LOG_SCHEMA = QUALITY_LOG_SCHEMA


def read_quality_log(spark: SparkSession, root: str, selection_rows: DataFrame | None = None) -> DataFrame:
    """One row: the logged counters with log_present true, or, without a log, the
    dashboard's fallback: unknown duplicates and before-count, 0 missing, and the
    after-count taken from the rows of the current selection."""
    from connscope.sources.published import read_latest

    log = read_latest(spark, root, QUALITY_LOG_NAME, fmt="json", schema=LOG_SCHEMA)
    if log is not None:
        return log.select(
            F.lit(True).alias("log_present"),
            "duplicates_removed",
            "missing_values_found",
            "total_records_before",
            "total_records_after",
        )
    if selection_rows is None:
        raise FileNotFoundError(f"no quality log under {root} and no selection to fall back on")
    return selection_rows.agg(
        F.lit(False).alias("log_present"),
        F.lit(None).cast("bigint").alias("duplicates_removed"),
        F.lit(0).cast("bigint").alias("missing_values_found"),
        F.lit(None).cast("bigint").alias("total_records_before"),
        F.count(F.lit(1)).cast("bigint").alias("total_records_after"),
    )


def read_quality_log_full(spark: SparkSession, root: str) -> DataFrame | None:
    from connscope.sources.published import read_latest

    return read_latest(spark, root, QUALITY_LOG_NAME, fmt="json", schema=LOG_SCHEMA)


def published_root(spark: SparkSession, folder: str) -> str:
    """The default publication of T and its log for a landing folder, made on first use."""
    root = default_output_root(spark, folder)
    from connscope.sources.published import latest_run

    if latest_run(spark, root) is None:
        publish_run(spark, cleaned_run(spark, folder), root)
    return root


def read_quality_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_quality_log(spark, published_root(spark, folder), cleaned_table(spark, folder))
