"""Stored fits, alerts across restarts, and what builds on them; rows made up for the tests are small changes of the sample data."""

import pytest

from connscope.operators import kpis
from connscope.operators.rollup import as_selection, rollup
from connscope.operators.selection import apply_selection
from connscope.plans import pipeline


def _alert_key(rows):
    return sorted((r["source"], r["rec_id"], r["risk_score"], r["attack_severity"], str(r["sensor"]), str(r["opened_at"])) for r in rows)


def test_summaries_from_the_rollup(spark, data_dir):
    table = pipeline.cleaned_table(spark, f"{data_dir}/odd", "skip_zero_iqr")
    few = as_selection(rollup(table)).cache()
    for wanted in ({}, {"protocol_type": "tcp"}, {"class": "anomaly", "flag": "s0"}, {"threat_level": "High"}, {"service": "none such"}):
        for summary in (kpis.executive_summary, kpis.threat_summary, kpis.traffic_summary):
            assert summary(apply_selection(few, wanted)).collect() == summary(apply_selection(table, wanted)).collect(), (wanted, summary)
