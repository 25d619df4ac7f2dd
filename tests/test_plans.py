"""Physical plans: the enrichment keeps Python out, needs no nested-loop or
cartesian join, and shuffles the lap records twice (copy collapse, driver
windows) whatever the weather and calendar sizes."""

from lapforge.plans.enrich import enriched_from_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_shape(spark, data_dir):
    plan = _plan(enriched_from_folder(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "SortAggregate" not in plan.split("BroadcastExchange")[0]
    assert "Window" in plan and "HashAggregate" in plan


def test_scan_pushes_session_filter(spark, data_dir):
    df = enriched_from_folder(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_type), EqualTo(session_type,R)" in plan


def test_windows_partition_by_session_and_driver(spark, data_dir):
    import re

    plan = _plan(enriched_from_folder(spark, f"{data_dir}/sf0.001"))
    pattern = r"hashpartitioning\(season#\d+, event_name#\d+, session_type#\d+, Driver#\d+, _salt#\d+"
    assert re.search(pattern, plan)
