"""Dashboard selections: up to six exact-value filters over the cleaned table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connscope.schema import ALL, ANOMALY, SELECTION_DIMENSIONS

Selection = Mapping[str, "str | None"]


def active_filters(selection: Selection | None) -> dict[str, str]:
    """The filters that are on: a value that is neither null nor 'All'."""
    if not selection:
        return {}
    unknown = set(selection) - set(SELECTION_DIMENSIONS)
    if unknown:
        raise ValueError(f"cannot filter on {sorted(unknown)}; dimensions are {SELECTION_DIMENSIONS}")
    return {k: v for k, v in selection.items() if v is not None and v != ALL}


def selection_predicate(selection: Selection | None) -> Column | None:
    """Conjunction of case-sensitive equalities; a null column never matches."""
    filters = active_filters(selection)
    if not filters:
        return None
    return reduce(and_, [F.col(k) == F.lit(v) for k, v in sorted(filters.items())])


def apply_selection(cleaned: DataFrame, selection: Selection | None = None) -> DataFrame:
    """Rows of the cleaned table matching the selection; derived columns unchanged.

    The predicate is a plain filter, so it reaches the Parquet scan as pushed filters.
    """
    predicate = selection_predicate(selection)
    return cleaned if predicate is None else cleaned.where(predicate)


def selection_is_empty(df: DataFrame) -> DataFrame:
    """One row: whether the selection matches no row (reads at most one row)."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def anomalies(df: DataFrame) -> DataFrame:
    return df.where(F.col("class") == ANOMALY)


def filter_options(cleaned: DataFrame) -> DataFrame:
    """(dimension, value): distinct non-null values of each filter column over all rows.

    One scan; the six columns are unpivoted and deduplicated with map-side combining.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in SELECTION_DIMENSIONS]
    )
    return (
        cleaned.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("dimension", "value")
    )


def selection_from_row(row) -> dict[str, str | None]:
    return {d: row[d] for d in SELECTION_DIMENSIONS}


def saved_selection(selections: DataFrame, selection_id: int) -> dict[str, str | None]:
    """Look up one saved selection by id (a single small row)."""
    rows = selections.where(F.col("selection_id") == F.lit(selection_id)).limit(1).collect()
    if not rows:
        raise KeyError(f"no saved selection {selection_id}")
    return selection_from_row(rows[0])


MASK = "_mask"


def _is_on(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(ALL))


def selection_masks(selections: DataFrame) -> DataFrame:
    """Saved selections with a bit mask of their active filters and, per dimension,
    the wanted value (null where the filter is off)."""
    mask = reduce(
        lambda a, b: a + b,
        [F.when(_is_on(F.col(d)), F.lit(1 << i)).otherwise(F.lit(0)) for i, d in enumerate(SELECTION_DIMENSIONS)],
    )
    return selections.select(
        "selection_id",
        mask.alias(MASK),
        *[F.when(_is_on(F.col(d)), F.col(d)).alias(d) for d in SELECTION_DIMENSIONS],
    )


def match_selections(groups: DataFrame, selections: DataFrame) -> DataFrame:
    """Pair each saved selection with every row of ``groups`` it matches, by an equi-join.

    ``groups`` carries the six dimension columns (typically already aggregated). Each
    group row is expanded once per distinct filter mask in use (at most 64), with the
    dimensions outside the mask blanked; a selection then matches exactly the
    expanded rows with its own mask and values. Null dimension values never match an
    active filter, as with a plain equality.
    """
    masked = selection_masks(selections)
    masks = [r[MASK] for r in masked.select(MASK).distinct().collect()] or [0]
    expanded = groups.withColumn(MASK, F.explode(F.array(*[F.lit(m) for m in sorted(masks)])))
    for i, d in enumerate(SELECTION_DIMENSIONS):
        on = (F.col(MASK).bitwiseAND(F.lit(1 << i))) != 0
        expanded = expanded.withColumn(f"_k_{d}", F.when(on, F.col(d)).otherwise(F.lit("")))
        # A null value under an active filter gets a key no selection value can equal.
        expanded = expanded.where(~on | F.col(d).isNotNull())
    keyed = masked.select(
        "selection_id", MASK, *[F.coalesce(F.col(d), F.lit("")).alias(f"_k_{d}") for d in SELECTION_DIMENSIONS]
    )
    keys = [MASK] + [f"_k_{d}" for d in SELECTION_DIMENSIONS]
    return expanded.join(keyed, keys).drop(*keys)
