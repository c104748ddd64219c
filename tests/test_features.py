import pytest
from pyspark.sql import functions as F
from connscope.operators.features import connection_category, traffic_category, with_scores
from connscope.operators.kpis import executive_summary, threat_summary
from connscope.operators.ordering import attach_index, tag_positions


def _scored(spark, rows):
    cols = "class string, root_shell double, su_attempted double, num_failed_logins double, wrong_fragment double, urgent double, serror_rate double, duration double"
    return with_scores(spark.createDataFrame(rows, cols)).collect()


def test_score_edges(spark):
    rows = [
        ("anomaly", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("anomaly", 0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 0.0),
        ("anomaly", 0.0, 0.0, 0.0, 0.0, 0.0, 0.51, 0.0),
        ("normal", 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("anomaly", 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
        (None, 1.0, 1.0, 1.0, 1.0, 1.0, 0.9, 0.0),
    ]
    got = [(r["threat_level"], r["risk_score"], r["attack_severity"]) for r in _scored(spark, rows)]
    assert got == [
        ("Medium", 40, "High"),
        ("Medium", 40, "High"),
        ("High", 45, "High"),
        ("Low", 20, "Medium"),
        ("High", 70, "Critical"),
        ("High", 60, "High"),
    ]


def test_duration_buckets(spark):
    df = spark.createDataFrame([(float(d),) for d in (-1, 0, 59, 60, 599, 600)], "duration double")
    got = [r[0] for r in df.select(connection_category(F.col("duration"))).collect()]
    assert got == ["Short", "Instant", "Short", "Medium", "Medium", "Long"]


def test_equal_cut_points_are_all_low(spark):
    df = spark.createDataFrame([(0.0,), (0.0,)], "t double")
    got = {r[0] for r in df.select(traffic_category(F.col("t"), 0.0, 0.0)).collect()}
    assert got == {"Low Traffic"}


def test_gapless_index_in_key_order(spark):
    df = spark.createDataFrame([(i % 2, (i * 7919) % 10007) for i in range(5000)], "source_rank int, rec_id long").distinct()
    path = f"{spark.sparkContext.getCheckpointDir()}/index-test"
    tag_positions(df, ["source_rank", "rec_id"], 13).write.mode("errorifexists").parquet(path)
    indexed = attach_index(spark.read.parquet(path)).collect()
    by_key = sorted(indexed, key=lambda r: (r["source_rank"], r["rec_id"]))
    assert [r["record_index"] for r in by_key] == list(range(len(by_key)))


def _cleaned_like(spark, rows):
    return spark.createDataFrame(
        rows, "service string, protocol_type string, flag string, class string, total_traffic double, "
        "threat_level string, attack_severity string, risk_score long"
    )


def test_tied_mode_and_no_anomalies(spark):
    rows = [(s, "tcp", "sf", "anomaly", 1.0, "Low", "High", 40) for s in ("b", "a", "c")]
    assert executive_summary(_cleaned_like(spark, rows)).first()["top_attacked_service"] == "a"
    normal = [(s, "tcp", "sf", "normal", 1.0, "Low", "Low", 0) for s in ("b", "a")]
    row = threat_summary(_cleaned_like(spark, normal)).first()
    assert (row["attack_pct"], row["top_attacked_service"], row["top_attack_flag"]) == (0.0, "Not available", "N/A")


def test_empty_selection(spark):
    empty = _cleaned_like(spark, [])
    row = executive_summary(empty).first()
    assert (row["total_records"], row["total_attacks"], row["attack_pct"], row["traffic_volume"]) == (0, 0, 0.0, 0)
    assert row["top_attacked_service"] == "Not available"
    t = threat_summary(empty).first()
    assert t["top_severity"] is None and t["avg_risk_score"] is None
