"""Quality alerts, drift, model comparison and CSV against plain computations on rows made up for the tests."""

import glob
import gzip
import random

import pytest
from connscope.operators.drift import numeric_drift
from connscope.plans.pipeline import cleaned_table


def test_drift_is_the_largest_gap(spark):
    some = random.Random(2)
    rows = [(some.choice([0, 0, 1]), 5, some.choice([0, 0, 0, 7, some.randrange(40)]), some.random()) for _ in range(400)]
    columns = ["land", "count", "same_srv_rate"]
    df = spark.createDataFrame(rows, "source_rank int, land long, count long, same_srv_rate double")
    got = {r["column"]: r["max_gap"] for r in numeric_drift(df.repartition(9), columns).collect()}
    sides = [[r for r in rows if r[0] == s] for s in (0, 1)]
    for i, c in enumerate(columns, 1):
        gaps = [abs(sum(r[i] <= x for r in sides[0]) / len(sides[0]) - sum(r[i] <= x for r in sides[1]) / len(sides[1])) for x in {r[i] for r in rows}]
        assert got[c] == max(gaps)
    lone = numeric_drift(df.where("source_rank = 0"), columns).collect()
    assert [r["max_gap"] for r in lone] == [None] * 3
