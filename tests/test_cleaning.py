from connscope.operators.cleaning import deduplicate, missing_cell_count, tag_and_combine
from connscope.schema import FEATURE_COLUMNS, RECORD_COLUMNS
from connscope.sources.raw import MissingColumnError

import pytest
from pyspark.sql import functions as F


def _raw(spark, rows, labeled=True):
    cols = ["rec_id", "batch_id"] + FEATURE_COLUMNS + (["class"] if labeled else [])
    full = []
    for r in rows:
        base = {c: "0" for c in cols}
        base["batch_id"] = 0
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    schema = ", ".join(f"{c} {'bigint' if c in ('rec_id', 'batch_id') else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def test_first_copy_kept_and_case_matters(spark):
    labeled = _raw(spark, [
        {"rec_id": 5, "protocol_type": "tcp", "class": "normal"},
        {"rec_id": 2, "protocol_type": "tcp", "class": "normal"},
        {"rec_id": 3, "protocol_type": "TCP", "class": "normal"},
        {"rec_id": 4, "protocol_type": "tcp", "class": "normal", "duration": "0.0"},
    ])
    unlabeled = _raw(spark, [{"rec_id": 1, "protocol_type": "tcp"}], labeled=False)
    kept = deduplicate(tag_and_combine(labeled, unlabeled))
    ids = sorted(r["rec_id"] for r in kept.collect())
    # rec 5 repeats rec 2; 'TCP' and '0.0' differ as text; the unlabeled copy differs by class.
    assert ids == [1, 2, 3, 4]


def test_missing_tokens_are_equal_and_counted(spark):
    labeled = _raw(spark, [
        {"rec_id": 1, "hot": "NA", "class": "anomaly"},
        {"rec_id": 2, "hot": None, "class": "anomaly"},
        {"rec_id": 3, "hot": "?", "class": "anomaly"},
    ])
    unlabeled = _raw(spark, [], labeled=False)
    kept = deduplicate(tag_and_combine(labeled, unlabeled))
    assert sorted(r["rec_id"] for r in kept.collect()) == [1, 3]
    row = missing_cell_count(kept).first()
    assert (row["rows"], row["missing_cells"]) == (2, 1)


def test_unlabeled_class_replaced(spark):
    labeled = _raw(spark, [{"rec_id": 1, "class": None}])
    unlabeled = _raw(spark, [{"rec_id": 2}], labeled=False).withColumn("class", F.lit("anomaly"))
    rows = {r["rec_id"]: r["class"] for r in tag_and_combine(labeled, unlabeled).collect()}
    assert rows == {1: None, 2: "unlabeled"}


def test_missing_required_column_is_named(spark):
    labeled = _raw(spark, [{"rec_id": 1, "class": "normal"}]).drop("urgent")
    unlabeled = _raw(spark, [], labeled=False)
    with pytest.raises(MissingColumnError, match="urgent"):
        tag_and_combine(labeled, unlabeled)


def test_record_columns_are_42():
    assert len(RECORD_COLUMNS) == 42
