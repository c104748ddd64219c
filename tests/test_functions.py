from pyspark.sql import functions as F

from connscope.functions import sql_text as sql
from connscope.functions.text import missing_to_null, normalize_category
from connscope.functions.rounding import ratio_half_even, ratio_half_up


def _column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_integer_parsing(spark):
    values = ["3.7", "-3.7", "x", None, "1e3", "5e-1", ".5", "+7", "1.", "12345678901234567890",
              "9223372036854775807", "inf", "NaN", "1,024", "12abc", "?", "-", "1d", "0x1A", "1e400", "", "-.5"]
    got = _sql_column(spark, values, sql.parsed_integer)
    assert got == [3, -3, None, None, 1000, 0, 0, 7, 1, None,
                   9223372036854775807, None, None, None, None, None, None, None, None, None, None, 0]


def test_double_parsing(spark):
    values = [" 0.25 ", "\t0\n", "1.5", "-0.1", "5e-1", "NaN", "inf", "0,25", "1e400", " 0.5 "]
    got = _sql_column(spark, values, sql.parsed_double)
    assert got == [0.25, 0.0, 1.5, -0.1, 0.5, None, None, None, None, 0.5]


def test_white_space_and_case(spark):
    # Made-up cells with tabs, no-break spaces and an ideographic space.
    values = [" TCP ", " tcp", "udp\t", "Icmp　", "   ", None, "a b"]
    got = _column(spark, values, normalize_category)
    assert got == ["tcp", "tcp", "udp", "icmp", "", None, "a b"]
    again = _column(spark, got, normalize_category)
    assert again == got


def test_missing_tokens(spark):
    values = ["", "NA", "NaN", "null", "n/a", "N/A", "None", "#N/A", "na", " NA", "0"]
    got = _column(spark, values, missing_to_null)
    assert got == [None] * 8 + ["na", " NA", "0"]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(1, 8), (5, 1000), (125, 10000)], "a long, b long")
    even = [r[0] for r in df.select(ratio_half_even(F.col("a") * 100, F.col("b"), 2)).collect()]
    up = [r[0] for r in df.select(ratio_half_up(F.col("a") * 100, F.col("b"), 2)).collect()]
    assert even == [12.5, 0.5, 1.25]
    assert up == [12.5, 0.5, 1.25]
    ties = spark.createDataFrame([(1, 8)], "a long, b long")
    assert ties.select(ratio_half_even(F.col("a"), F.col("b"), 2)).first()[0] == 0.12
    assert ties.select(ratio_half_up(F.col("a"), F.col("b"), 2)).first()[0] == 0.13


def _sql_column(spark, values, builder):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.selectExpr(builder("t")).collect()]


def test_rules_as_sql_text(spark):
    values = ["3.7", "-3.7", "x", None, "1e3", "5e-1", ".5", "+7", "1.", "12345678901234567890",
              "9223372036854775807", "inf", "NaN", "1,024", "12abc", "?", "-", "1d", "0x1A", "1e400", "",
              "-.5", " 3 ", "\t0\n", " 0.25", "1.5", "-0.1", "0,25", "1e-3", "2.5E2", "\u00a07\u3000"]
    assert _sql_column(spark, values, sql.parsed_integer) == [
        3, -3, None, None, 1000, 0, 0, 7, 1, None, 2**63 - 1, *[None] * 10, 0, 3, 0, 0, 1, 0, None, 0, 250, 7]
    assert _sql_column(spark, values, sql.parsed_double) == [
        3.7, -3.7, None, None, 1000, 0.5, 0.5, 7, 1, 12345678901234567890.0, float(2**63 - 1), *[None] * 10,
        -0.5, 3, 0, 0.25, 1.5, -0.1, None, 0.001, 250, 7]
    cats = ["  TCP ", "Http\t", None, "\u00a0x\u2003", "ICMP"]
    assert _sql_column(spark, cats, sql.normalized) == _column(spark, cats, normalize_category)
    tokens = ["NA", "", "null", "0", " NA"]
    assert _sql_column(spark, tokens, sql.missing_to_null) == _column(spark, tokens, missing_to_null)
