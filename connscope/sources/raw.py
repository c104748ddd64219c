"""Raw connection records as landed: every feature is text exactly as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from connscope.functions import sql_text as sql
from connscope.schema import BATCH_ID, FEATURE_COLUMNS, REC_ID


class MissingColumnError(ValueError):
    """A raw input lacks a required column."""

    def __init__(self, table: str, column: str):
        super().__init__(f"{table} lacks required column '{column}'")
        self.table = table
        self.column = column


def required_columns(labeled: bool) -> list[str]:
    return FEATURE_COLUMNS + (["class"] if labeled else [])


def check_columns(df: DataFrame, labeled: bool, table: str) -> DataFrame:
    """Fail naming the first required column the input lacks; extra columns pass."""
    present = set(df.columns)
    for c in [REC_ID] + required_columns(labeled):
        if c not in present:
            raise MissingColumnError(table, c)
    return df


# What Spark reads for a column that a Parquet file of the input doesn't have.
ABSENT = "\x00absent from this file\x00"


def mark_absent(schema: StructType, labeled: bool) -> StructType:
    """The schema, with required text columns read as ABSENT from files that lack them."""
    default = {"EXISTS_DEFAULT": sql.string_literal(ABSENT), "CURRENT_DEFAULT": sql.string_literal(ABSENT)}
    required = set(required_columns(labeled))
    return StructType([
        StructField(f.name, f.dataType, f.nullable, {**f.metadata, **default})
        if f.name in required and isinstance(f.dataType, StringType) else f
        for f in schema
    ])


def refuse_absent(df: DataFrame, labeled: bool, table: str) -> DataFrame:
    """Fail the job at the first row of a file that lacks a required column.

    The schema comes from one file. This check costs no further pass over the others: it runs
    in whatever job reads them, which then fails before its output is committed.
    """
    required = set(required_columns(labeled))
    absent = sql.string_literal(ABSENT)

    def checked(name: str) -> str:
        error = sql.string_literal(str(MissingColumnError(f"a file of the {table}", name)))
        return f"CASE WHEN {sql.ident(name)} = {absent} THEN raise_error({error}) ELSE {sql.ident(name)} END AS {sql.ident(name)}"

    texts = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
    return df.selectExpr(*[checked(c) if c in required & texts else sql.ident(c) for c in df.columns])


def read_raw(spark: SparkSession, path: str, labeled: bool, fmt: str = "parquet") -> DataFrame:
    """Read one raw table and bind its columns by name.

    CSV files are read with a header and every column as text, so that a file whose
    columns come in another order still binds correctly.
    """
    table = "labeled input" if labeled else "unlabeled input"
    if fmt == "csv":
        from connscope.sources.cleaned import CSV_OPTIONS

        df = spark.read.options(**CSV_OPTIONS).option("inferSchema", False).csv(path)
        df = df.withColumn(REC_ID, F.col(REC_ID).cast("bigint"))
        if BATCH_ID in df.columns:
            df = df.withColumn(BATCH_ID, F.col(BATCH_ID).cast("bigint"))
        return check_columns(df, labeled, table)
    df = spark.read.format(fmt).load(path)
    check_columns(df, labeled, table)
    if fmt != "parquet":
        return df
    return refuse_absent(spark.read.schema(mark_absent(df.schema, labeled)).parquet(path), labeled, table)


def read_labeled(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, labeled=True, fmt=fmt)


def read_unlabeled(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, labeled=False, fmt=fmt)
