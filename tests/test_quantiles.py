import numpy as np
import pytest
from pyspark.sql import functions as F

from connscope.operators.capping import cap_outliers, collect_fences, iqr_bounds, outlier_counts, approx_iqr_bounds
from connscope.operators.quantiles import approx_quantiles, exact_quantiles


def _fences(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    return df, collect_fences(iqr_bounds(df, ["x"]))


def test_interpolated_quartiles(spark):
    df, f = _fences(spark, [1, 2, 3, 100])
    x = f["x"]
    assert (x.q1, x.q3, x.lo, x.hi) == (1.75, 27.25, -74.75, 103.75)
    assert outlier_counts(df, f, ["x"]).first()["outliers"] == 0


def test_fractional_cap(spark):
    df, f = _fences(spark, [1, 2, 3, 4, 5, 100])
    assert (f["x"].q1, f["x"].q3) == (2.25, 4.75)
    assert outlier_counts(df, f, ["x"]).first()["outliers"] == 1
    capped = sorted(r["x"] for r in cap_outliers(df, f).collect())
    assert capped[-1] == 12.25


def test_value_on_bound_is_not_outlier(spark):
    df, f = _fences(spark, [1, 2, 3, 4, 10])
    assert f["x"].hi == 10
    assert outlier_counts(df, f, ["x"]).first()["outliers"] == 0


def test_zero_iqr_policies(spark):
    df, f = _fences(spark, [0, 0, 0, 0, 1])
    assert outlier_counts(df, f, ["x"]).first()["outliers"] == 1
    assert max(r["x"] for r in cap_outliers(df, f, "all").collect()) == 0
    assert max(r["x"] for r in cap_outliers(df, f, "skip_zero_iqr").collect()) == 1


def test_matches_numpy_whatever_the_partitioning(spark):
    rng = np.random.default_rng(3)
    a = np.concatenate([rng.integers(0, 50, 3000), rng.lognormal(5, 2, 2000).round(2), [0] * 4000])
    b = rng.random(9000).round(2)
    pdf = [(float(x), float(y)) for x, y in zip(a, b)]
    probs = (0.25, 0.33, 0.5, 0.66, 0.75)
    for parts in (1, 7):
        df = spark.createDataFrame(pdf, "a double, b double").repartition(parts)
        got = {(r["column"], r["p"]): r["value"] for r in exact_quantiles(df, ["a", "b"], probs).collect()}
        for col, arr in (("a", a), ("b", b)):
            for p in probs:
                assert got[(col, p)] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-12)


def test_approximate_fences_within_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = rng.lognormal(3, 1.5, 20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    row = approx_iqr_bounds(df, ["x"], rank_error=0.001).first()
    assert np.quantile(vals, 0.249) <= row["q1"] <= np.quantile(vals, 0.251)
    assert np.quantile(vals, 0.749) <= row["q3"] <= np.quantile(vals, 0.751)
    exact_out = int(((vals < row["lo"]) | (vals > row["hi"])).sum())
    assert row["outliers"] == exact_out


def test_empty_column_has_no_quantile(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, ["x"], (0.5,)).count() == 0


def test_approximate_quantiles_of_few_values_are_exact(spark):
    df = spark.createDataFrame([(float(i * i), None if i else 3.0) for i in range(10)], "a double, b double")
    got = {(r["column"], r["p"]): r["value"] for r in approx_quantiles(df, ["a", "b"], (0.25, 0.75), 0.001).collect()}
    assert got == {("a", 0.25): 5.25, ("a", 0.75): 45.75, ("b", 0.25): 3.0, ("b", 0.75): 3.0}
    assert approx_quantiles(df.where("false"), ["a"], (0.5,), 0.001).collect() == []
