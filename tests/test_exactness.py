"""Hand-computed results on small or generated tables that earlier samples don't cover."""

import math

import pytest
from pyspark.sql import functions as F

from connscope.functions import sql_text
from connscope.operators import aggregates, capping, kpis, quantiles
from connscope.schema import NUMERIC_COLUMNS


def test_matrix_with_odd_and_many_flags(spark):
    rows = [("tcp", "a.b", "anomaly"), ("tcp", "a.b", "anomaly"), ("udp", "`x", "anomaly"), (None, "s0", "anomaly"), ("icmp", None, "anomaly"), ("tcp", "sf", "normal")]
    s = spark.createDataFrame(rows, "protocol_type string, flag string, class string")
    got = {(r["protocol_type"], r["flag"]): r["count"] for r in aggregates.protocol_flag_matrix(s).collect()}
    expected = {(p, f): 0 for p in ("tcp", "udp", "icmp") for f in ("a.b", "`x", "s0")}
    assert got == expected | {("tcp", "a.b"): 2, ("udp", "`x"): 1}
    many = spark.range(12_000).select(F.lit("tcp").alias("protocol_type"), F.col("id").cast("string").alias("flag"), F.lit("anomaly").alias("class"))
    assert aggregates.protocol_flag_matrix(many).count() == 12_000


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quartiles_do_not_depend_on_exchange_reuse(spark, reuse):
    df = spark.range(1_200_000).select((F.xxhash64("id") % 10_000_000).cast("double").alias("x")).cache()
    expected = df.agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.75)))).first()[0]
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        got = quantiles.quantile_lookup(quantiles.exact_quantiles(df, ["x"], (0.25, 0.75)))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert [got["x", 0.25], got["x", 0.75]] == pytest.approx(expected, abs=1e-6)


def test_bounds_without_rows(spark):
    empty = spark.createDataFrame([], ", ".join(f"`{c}` bigint" for c in NUMERIC_COLUMNS))
    fences = capping.collect_fences(capping.iqr_bounds(empty), NUMERIC_COLUMNS)
    assert list(fences) == list(NUMERIC_COLUMNS)
    assert capping.fences_frame(spark, fences).where("lo is null").count() == len(NUMERIC_COLUMNS)
    assert {r["outliers"] for r in capping.outlier_counts(empty, fences).collect()} == {0}
    assert {t for _, t in capping.cap_outliers(empty, fences).dtypes} == {"double"}


def test_only_white_space_pads_numbers(spark):
    cells = ["\x013", "3\x7f", " 3 ", "\t3", "3", " 3", "-0.5", "1e1", ""]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    rows = df.selectExpr("i", f"{sql_text.parsed_integer('c')} AS n", f"{sql_text.parsed_double('c')} AS x").orderBy("i").collect()
    assert [r["n"] for r in rows] == [None, None, 3, 3, 3, 3, 0, 10, None]
    assert [r["x"] for r in rows] == [None, None, 3.0, 3.0, 3.0, 3.0, -0.5, 10.0, None]


def test_completeness_rounds_exact_ties_to_even(spark):
    # 147 of 2,000 x 49 cells are missing: 99.85 percent complete
    got = spark.range(1).select(kpis.completeness_pct(F.lit(147), F.lit(2000))).first()[0]
    assert math.isclose(got, 99.8)
