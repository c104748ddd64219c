from connscope.operators.kpis import selection_kpis, executive_summary
from connscope.operators.selection import apply_selection
from connscope.plans import dashboard
from connscope.plans.pipeline import cleaned_table


def test_saved_selection_kpis_match_one_by_one(spark, data_dir):
    folder = f"{data_dir}/odd"
    cleaned = cleaned_table(spark, folder)
    views = dashboard.saved_selections(spark, folder)
    together = {r["selection_id"]: r.asDict() for r in selection_kpis(cleaned, views).collect()}
    for view in views.orderBy("selection_id").limit(12).collect():
        selection = {d: view[d] for d in ("protocol_type", "service", "class", "threat_level", "traffic_category", "flag")}
        alone = executive_summary(apply_selection(cleaned, selection)).first().asDict()
        got = dict(together[view["selection_id"]])
        got.pop("selection_id")
        assert got == alone


def test_selection_filter_reaches_the_scan(spark, data_dir):
    df = dashboard.executive_summary(spark, f"{data_dir}/sf0.001", {"protocol_type": "tcp"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(protocol_type), EqualTo(protocol_type,tcp)]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_no_python_in_pipeline_plans(spark, data_dir):
    cleaned = cleaned_table(spark, f"{data_dir}/sf0.001")
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dashboard_refresh_covers_every_page(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = dashboard.dashboard_refresh(spark, folder, {"protocol_type": "tcp"})
    widgets = {(r["page"], r["widget"]) for r in out.select("page", "widget").distinct().collect()}
    assert {p for p, _ in widgets} == {"overview", "threats", "traffic", "quality"}
    assert ("threats", "threat_summary") in widgets and ("quality", "correlation_matrix") in widgets
    empty = dashboard.dashboard_refresh(spark, folder, {"protocol_type": "no-such-protocol"})
    cards = {r["widget"]: r["row"] for r in empty.collect()}
    assert '"total_records":0' in cards["executive_summary"]
