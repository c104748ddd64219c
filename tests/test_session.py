from connscope.plans.pipeline import partitions_for
from connscope.session import wide_row_settings


def test_partitions_fit_into_memory(spark):
    assert 100_000_000 / partitions_for(spark, 100_000_000) <= 500_000


def test_wide_row_settings_are_put_back(spark):
    names = ["spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions", "spark.sql.codegen.hugeMethodLimit"]
    before = [spark.conf.get(n, None) for n in names]
    with wide_row_settings(spark, 50):
        assert [spark.conf.get(n) for n in names] == ["50", "50", "8000"]
    assert [spark.conf.get(n, None) for n in names] == before
