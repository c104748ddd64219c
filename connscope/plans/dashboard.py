"""The dashboard's four pages as Spark jobs over the cleaned table.

Every job takes the landing folder and an optional selection (a mapping of up to six
filter columns to wanted values; 'All', None or an omitted key leaves a filter off).
The selection becomes a pushed-down filter on the cleaned table, and each card or
chart is an aggregation of the matching rows; only aggregated results leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connscope.operators import aggregates, distributions, kpis, quality
from connscope.operators.rollup import as_selection
from connscope.operators.selection import (
    Selection,
    anomalies,
    apply_selection,
    filter_options as options_of,
    saved_selection,
)
from connscope.plans.pipeline import cleaned_table, published_root, read_quality_log, read_quality_log_full
from connscope.plans.rollups import dashboard_rollup
from connscope.schema import EXPORT_COLUMNS
from connscope.session import kept_path
from connscope.sources.csv_text import read_csv, write_csv
from connscope.sources.landing import DASHBOARD_SELECTIONS, read_table
from connscope.sources.published import commit, latest_run, new_run_id, run_path


def selected(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return apply_selection(cleaned_table(spark, folder), selection)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return options_of(cleaned_table(spark, folder))


def apply_selection_job(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return selected(spark, folder, selection)


def export_selection_csv(spark: SparkSession, folder: str, selection: Selection | None = None, root: str | None = None) -> DataFrame:
    """Export the matching records as CSV below ``root`` and return them as read back.

    Each export is complete in a folder of its own; the latest one replaces those before it.
    """
    root, run = root or kept_path(spark, "selection-export", folder), new_run_id()
    rows = selected(spark, folder, selection).select(*EXPORT_COLUMNS)
    write_csv(rows, run_path(root, run, "selection"))
    commit(spark, root, run)
    return read_csv(spark, run_path(root, latest_run(spark, root), "selection"), rows.schema)


def saved_selections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DASHBOARD_SELECTIONS)


def apply_saved_selection(spark: SparkSession, folder: str, selection_id: int) -> DataFrame:
    return selected(spark, folder, saved_selection(saved_selections(spark, folder), selection_id))


def selection_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.selection_sizes(cleaned_table(spark, folder), saved_selections(spark, folder))


def selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.selection_kpis(cleaned_table(spark, folder), saved_selections(spark, folder))


def anomaly_records(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return anomalies(selected(spark, folder, selection))


def executive_summary(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return kpis.executive_summary(selected(spark, folder, selection))


def threat_summary(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return kpis.threat_summary(selected(spark, folder, selection))


def traffic_summary(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return kpis.traffic_summary(selected(spark, folder, selection))


def _logged_duplicates(spark: SparkSession, folder: str) -> int | None:
    log = read_quality_log_full(spark, published_root(spark, folder))
    if log is None:
        return None
    row = log.select("duplicates_removed").first()
    return None if row is None else row["duplicates_removed"]


def quality_summary(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return kpis.quality_summary(selected(spark, folder, selection), _logged_duplicates(spark, folder))


def missing_by_column(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return quality.missing_by_column(selected(spark, folder, selection))


def completeness(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    return quality.completeness(selected(spark, folder, selection))


def top_outlier_columns(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    log = read_quality_log_full(spark, published_root(spark, folder))
    return quality.top_outlier_columns(log, k)


def cleaning_summary(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    log = read_quality_log(spark, published_root(spark, folder), selected(spark, folder, selection))
    return quality.cleaning_summary(log)


def _grouped(fn):
    def job(spark: SparkSession, folder: str, selection: Selection | None = None, **params) -> DataFrame:
        return fn(selected(spark, folder, selection), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


threat_distribution = _grouped(aggregates.threat_distribution)
connection_category_counts = _grouped(aggregates.connection_category_counts)
severity_distribution = _grouped(aggregates.severity_distribution)
traffic_category_counts = _grouped(aggregates.traffic_category_counts)
class_counts = _grouped(aggregates.class_counts)
protocol_by_class = _grouped(aggregates.protocol_by_class)
attacks_by_flag_protocol = _grouped(aggregates.attacks_by_flag_protocol)
threat_by_protocol = _grouped(aggregates.threat_by_protocol)
protocol_service_matrix = _grouped(aggregates.protocol_service_matrix)
protocol_flag_matrix = _grouped(aggregates.protocol_flag_matrix)
top_attack_services = _grouped(aggregates.top_attack_services)
top_services_by_traffic = _grouped(aggregates.top_services_by_traffic)
top_services = _grouped(aggregates.top_services)
traffic_by_protocol = _grouped(aggregates.traffic_by_protocol)
traffic_by_connection_category = _grouped(aggregates.traffic_by_connection_category)
attack_trend = _grouped(distributions.attack_trend)
bytes_histograms = _grouped(distributions.bytes_histograms)
risk_histogram = _grouped(distributions.risk_histogram)
duration_histogram = _grouped(distributions.duration_histogram)
same_service_rate_histogram = _grouped(distributions.same_service_rate_histogram)
correlation_matrix = _grouped(distributions.correlation_matrix)
box_summary = _grouped(distributions.box_summary)
approx_box_summary = _grouped(distributions.approx_box_summary)
error_rate_sample = _grouped(distributions.error_rate_sample)
bytes_sample = _grouped(distributions.bytes_sample)
connection_count_sample = _grouped(distributions.connection_count_sample)


def _as_widget(page: str, widget: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(page).alias("page"), F.lit(widget).alias("widget"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")
    )


def dashboard_refresh(spark: SparkSession, folder: str, selection: Selection | None = None) -> DataFrame:
    """Every card, chart and table of the four pages for one selection, in long form:
    (page, widget, row) with each result row as JSON.

    Cards, counts and matrices come from the stored rollup, far fewer rows. What needs
    single values (histograms, samples, the trend, correlations) reads the selection itself.
    """
    s = selected(spark, folder, selection)
    few = apply_selection(as_selection(dashboard_rollup(spark, folder)), selection)
    profile = distributions.selection_profile(s)

    def span(name: str) -> tuple:
        return (profile[f"min_{name}"], profile[f"max_{name}"])

    log_root = published_root(spark, folder)
    log_row = read_quality_log(spark, log_root, s)
    full_log = read_quality_log_full(spark, log_root)
    duplicates = _logged_duplicates(spark, folder)
    widgets = [
        ("overview", "executive_summary", kpis.executive_summary(few)),
        ("overview", "attack_trend", distributions.attack_trend(s, profile)),
        ("overview", "threat_distribution", aggregates.threat_distribution(few)),
        ("overview", "protocol_by_class", aggregates.protocol_by_class(few)),
        ("overview", "top_attack_services", aggregates.top_attack_services(few, 8)),
        ("overview", "protocol_service_matrix", aggregates.protocol_service_matrix(few)),
        ("overview", "bytes_histograms", distributions.bytes_histograms(s, ranges={c: span(c) for c in ("src_bytes", "dst_bytes")})),
        ("overview", "connection_category_counts", aggregates.connection_category_counts(few)),
        ("overview", "top_services", aggregates.top_services(few)),
        ("threats", "threat_summary", kpis.threat_summary(few)),
        ("threats", "attacks_by_flag_protocol", aggregates.attacks_by_flag_protocol(few)),
        ("threats", "severity_distribution", aggregates.severity_distribution(few)),
        ("threats", "threat_by_protocol", aggregates.threat_by_protocol(few)),
        ("threats", "risk_histogram", distributions.risk_histogram(s, value_range=span("risk_score"))),
        ("threats", "top_attack_services", aggregates.top_attack_services(few, 10)),
        ("threats", "protocol_flag_matrix", aggregates.protocol_flag_matrix(few)),
        ("threats", "error_rate_sample", distributions.error_rate_sample(s)),
        ("traffic", "traffic_summary", kpis.traffic_summary(few)),
        ("traffic", "traffic_by_protocol", aggregates.traffic_by_protocol(few)),
        ("traffic", "top_services_by_traffic", aggregates.top_services_by_traffic(few)),
        ("traffic", "traffic_category_counts", aggregates.traffic_category_counts(few)),
        ("traffic", "bytes_sample", distributions.bytes_sample(s)),
        ("traffic", "duration_histogram", distributions.duration_histogram(s, value_range=span("pos_duration"))),
        ("traffic", "traffic_by_connection_category", aggregates.traffic_by_connection_category(few)),
        ("traffic", "same_service_rate_histogram", distributions.same_service_rate_histogram(s, value_range=span("same_srv_rate"))),
        ("traffic", "connection_count_sample", distributions.connection_count_sample(s)),
        ("quality", "quality_summary", kpis.quality_summary(s, duplicates)),
        ("quality", "missing_by_column", quality.missing_by_column(s)),
        ("quality", "cleaning_summary", quality.cleaning_summary(log_row)),
        ("quality", "class_counts", aggregates.class_counts(few)),
        ("quality", "box_summary", distributions.box_summary(s)),
        ("quality", "correlation_matrix", distributions.correlation_matrix(s, profile=profile)),
    ]
    if full_log is not None:
        widgets.append(("quality", "top_outlier_columns", quality.top_outlier_columns(full_log)))
    parts = [_as_widget(p, w, df) for p, w, df in widgets]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_refresh_latest_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh for the most recently saved view (the one a dashboard opens with)."""
    views = saved_selections(spark, folder)
    latest = views.orderBy(F.col("saved_at").desc(), F.col("selection_id").desc()).limit(1).collect()
    selection = None
    if latest:
        selection = {d: latest[0][d] for d in ("protocol_type", "service", "class", "threat_level", "traffic_category", "flag")}
    return dashboard_refresh(spark, folder, selection)
