from pyspark.sql import functions as F

from connscope.operators.cleaning import (
    RECORD_KEY,
    coerce_numeric,
    mark_missing,
    normalize_categoricals,
    parse_records,
    record_key,
    row_missing_cells,
    tag_and_combine,
)
from connscope.schema import FEATURE_COLUMNS, INTEGER_COLUMNS, MISSING_TOKENS, RATE_COLUMNS

# Cells made up for the test: plain, padded, malformed and non-numeric text.
CELLS = [
    None, "0", "0.00", "12", "-7", "12\n", "12 ", " 12 ", "12\x00", "1.9", "-1.9", ".5", "5.", "+3", "-0.0", "1e3", "1e999",
    "9" * 18, "9" * 19, "9" * 400, "0x1p3", "1d", "Infinity", "٣", "--1", "1 2", "TCP ", *MISSING_TOKENS,
]


def _lines(spark):
    """One row per cell; each column starts the list at another place."""
    schema = "rec_id bigint, " + ", ".join(f"`{c}` string" for c in [*FEATURE_COLUMNS, "class"])
    width = len(FEATURE_COLUMNS) + 1
    return spark.createDataFrame([(i, *[CELLS[(i + j) % len(CELLS)] for j in range(width)]) for i in range(len(CELLS))], schema)


def _in_steps(combined):
    marked = mark_missing(combined).withColumns({"_missing": row_missing_cells(), RECORD_KEY: record_key()})
    return coerce_numeric(normalize_categoricals(marked))


def test_one_projection_parses_as_the_single_steps_do(spark):
    lines = _lines(spark)
    combined = tag_and_combine(lines, lines.drop("class"))
    parsed, steps = parse_records(combined), _in_steps(combined)
    assert parsed.columns == steps.columns
    assert sorted(map(repr, parsed.collect())) == sorted(map(repr, steps.collect()))


def test_rows_are_copied_by_one_projection_only(spark, scratch):
    _lines(spark).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    plan = parse_records(tag_and_combine(lines, lines.drop("class")))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Project" in line for line in plan.splitlines()) == 2  # one for each table


def test_numbers_around_the_plain_patterns(spark):
    cells = ["12", "-7", "12\n", "1.9", "9" * 18, "9" * 19, "0x1p3", "1d", "1e3", "12\x00"]
    row = dict.fromkeys([*FEATURE_COLUMNS, "class"], "0")
    lines = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "rec_id bigint, cell string")
    integer, rate = INTEGER_COLUMNS[0], RATE_COLUMNS[0]
    lines = lines.withColumns({c: F.col("cell") if c in (integer, rate) else F.lit(v) for c, v in row.items()})
    parsed = parse_records(tag_and_combine(lines, lines.limit(0))).orderBy("rec_id").select(integer, rate).collect()
    assert [r[0] for r in parsed] == [12, -7, 12, 1, 10**18 - 1, 0, 0, 0, 1000, 0]
    assert [r[1] for r in parsed] == [12.0, -7.0, 12.0, 1.9, 1e18, 1e19, 0.0, 0.0, 1000.0, 0.0]
