"""Rounding of ratios and means to a fixed number of decimal places.

Dashboard KPIs round half to even; saved reports round half away from zero. A ratio
is scaled before dividing so that the rounding sees the exact decimal digits as
closely as doubles allow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_even(numerator: Column, denominator: Column, places: int) -> Column:
    scale = 10 ** places
    return F.bround(F.try_divide(numerator.cast("double") * scale, denominator.cast("double")), 0) / scale


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    scale = 10 ** places
    return F.round(F.try_divide(numerator.cast("double") * scale, denominator.cast("double")), 0) / scale


def mean_half_even(c: Column, places: int) -> Column:
    return ratio_half_even(F.sum(c), F.count(c), places)


def mean_half_up(c: Column, places: int) -> Column:
    return ratio_half_up(F.sum(c), F.count(c), places)
