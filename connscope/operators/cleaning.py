"""Combining, deduplicating, normalizing and parsing raw connection records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.functions import sql_text as sql
from connscope.functions.text import strip_white_space
from connscope.schema import (
    CATEGORICAL_COLUMNS,
    INTEGER_COLUMNS,
    LABELED_RANK,
    NUMERIC_COLUMNS,
    RATE_COLUMNS,
    REC_ID,
    RECORD_COLUMNS,
    SOURCE_RANK,
    UNLABELED_CLASS,
    UNLABELED_RANK,
)
from connscope.sources.raw import check_columns

_INTEGER_SET = set(INTEGER_COLUMNS)


def tag_and_combine(labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Union both raw tables by column name; every unlabeled row gets class 'unlabeled'.

    Labeled rows keep their raw class text. No shuffle: a union of two scans.
    """
    check_columns(labeled, True, "labeled input")
    check_columns(unlabeled, False, "unlabeled input")

    def project(df: DataFrame, rank: int, cls: str) -> DataFrame:
        cols = [f"CAST({sql.ident(REC_ID)} AS BIGINT) AS {REC_ID}", f"CAST({rank} AS INT) AS {SOURCE_RANK}"]
        for c in RECORD_COLUMNS:
            value = cls if c == "class" else sql.ident(c)
            cols.append(f"CAST({value} AS STRING) AS {sql.ident(c)}")
        return df.selectExpr(*cols)

    return project(labeled, LABELED_RANK, sql.ident("class")).unionByName(
        project(unlabeled, UNLABELED_RANK, f"'{UNLABELED_CLASS}'")
    )


def mark_missing(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens in the 42 record columns into nulls."""
    return df.selectExpr(
        *[f"{sql.missing_to_null(sql.ident(c))} AS {sql.ident(c)}" if c in RECORD_COLUMNS else sql.ident(c) for c in df.columns]
    )


def deduplicate(combined: DataFrame) -> DataFrame:
    """Keep the first row, in (source_rank, rec_id) order, of each set of rows equal on
    all 42 record columns (missing cells equal each other, text compared exactly).

    One hash aggregation keyed on the full record, with map-side combining; the
    buffers are plain integers, so it stays in the code-generated hash aggregate. A
    record repeated very many times collapses in the partial aggregation before the
    shuffle, so a hot duplicate cannot overload one task.
    """
    return first_places(mark_missing(combined), RECORD_COLUMNS).select(REC_ID, SOURCE_RANK, *RECORD_COLUMNS)


def first_places(lines: DataFrame, key: Sequence[str], *kept: Column) -> DataFrame:
    """One row per distinct key: the place (rec_id, source_rank) of its first line, and the aggregates ``kept``."""
    first = lines.groupBy(*key).agg(
        F.min(SOURCE_RANK).alias("_rank"),
        F.min(F.when(F.col(SOURCE_RANK) == LABELED_RANK, F.col(REC_ID))).alias("_first0"),
        F.min(F.when(F.col(SOURCE_RANK) == UNLABELED_RANK, F.col(REC_ID))).alias("_first1"),
        *kept,
    )
    return first.select(
        F.when(F.col("_rank") == LABELED_RANK, F.col("_first0")).otherwise(F.col("_first1")).alias(REC_ID),
        F.col("_rank").cast("int").alias(SOURCE_RANK),
        *[c for c in first.columns if c not in ("_rank", "_first0", "_first1")],
    )


def missing_cell_count(deduped: DataFrame) -> DataFrame:
    """One row: rows, and null cells over the 42 record columns."""
    return deduped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row_missing_cells()), F.lit(0)).cast("bigint").alias("missing_cells"),
    )


def row_missing_cells() -> Column:
    """Number of null cells among the 42 record columns of a row."""
    return F.expr(" + ".join(f"CAST({sql.ident(c)} IS NULL AS INT)" for c in RECORD_COLUMNS))


RECORD_KEY = "_key"


def record_key() -> Column:
    """128 bits that tell records apart as landed: equal on all 42 columns, missing cells equal each other."""
    return F.expr(_key_of([f"coalesce({sql.ident(c)}, '')" for c in RECORD_COLUMNS]))  # '' is a missing cell too


def _key_of(cells: list[str]) -> str:
    return f"named_struct('a', xxhash64({', '.join(cells)}), 'b', xxhash64('b', {', '.join(reversed(cells))}))"


def normalize_categoricals(df: DataFrame) -> DataFrame:
    """Trim Unicode white space and lowercase protocol_type, service, flag and class."""
    return df.selectExpr(
        *[f"{sql.normalized(sql.ident(c))} AS {sql.ident(c)}" if c in CATEGORICAL_COLUMNS else sql.ident(c) for c in df.columns]
    )


def _number(c: str) -> str:
    q = sql.ident(c)
    return f"coalesce({sql.parsed_integer(q)}, 0L)" if c in _INTEGER_SET else f"coalesce({sql.parsed_double(q)}, 0.0D)"


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Parse the 23 integer and 15 rate columns; missing or invalid text becomes zero."""
    return df.selectExpr(*[f"{_number(c)} AS {sql.ident(c)}" if c in NUMERIC_COLUMNS else sql.ident(c) for c in df.columns])


def parse_records(combined: DataFrame) -> DataFrame:
    """Combined raw rows with normalized text, parsed numbers, ``_missing`` (their missing cells) and the record key.

    The same as mark_missing, row_missing_cells, record_key, normalize_categoricals and coerce_numeric one after
    the other, but in one projection: each further one copies all 42 columns of every row. No missing-value token
    is a number, so numbers are parsed from the text as landed."""
    cells = [sql.ident(c) for c in RECORD_COLUMNS]
    texts = [f"{sql.normalized(sql.missing_to_null(sql.ident(c)))} AS {sql.ident(c)}" for c in CATEGORICAL_COLUMNS]
    numbers = [f"{_number(c)} AS {sql.ident(c)}" for c in NUMERIC_COLUMNS]
    missing = " + ".join(f"CAST({sql.is_missing(c)} AS INT)" for c in cells)
    key = _key_of([f"IF({sql.is_missing(c)}, '', {c})" for c in cells])
    return combined.selectExpr(REC_ID, SOURCE_RANK, *texts, *numbers, f"{missing} AS _missing", f"{key} AS {RECORD_KEY}")


def invalid_numeric_cells(deduped: DataFrame) -> DataFrame:
    """Per numeric column: null cells, non-null cells that fail to parse, and the
    smallest such text as landed. One aggregation over all 38 columns, then an unpivot."""
    aggs = []
    for c in NUMERIC_COLUMNS:
        q = sql.ident(c)
        value = sql.parsed_integer(q) if c in _INTEGER_SET else sql.parsed_double(q)
        bad = f"({q} IS NOT NULL AND ({value}) IS NULL)"
        aggs += [
            f"count_if({q} IS NULL) AS `{c}__missing`",
            f"count_if({bad}) AS `{c}__invalid`",
            f"min(CASE WHEN {bad} THEN {q} END) AS `{c}__example`",
        ]
    wide = deduped.agg(*[F.expr(a) for a in aggs])
    rows = ", ".join(
        f"named_struct('column', '{c}', 'missing', CAST(`{c}__missing` AS BIGINT), "
        f"'invalid', CAST(`{c}__invalid` AS BIGINT), 'example', `{c}__example`)"
        for c in NUMERIC_COLUMNS
    )
    return wide.selectExpr(f"inline(array({rows}))")


__all__ = [
    "tag_and_combine",
    "mark_missing",
    "deduplicate",
    "first_places",
    "missing_cell_count",
    "row_missing_cells",
    "normalize_categoricals",
    "coerce_numeric",
    "parse_records",
    "invalid_numeric_cells",
    "strip_white_space",
]
