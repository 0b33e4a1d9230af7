"""Physical plans keep the properties the jobs rely on at scale."""

from shoprec.jobs import events, ids
from shoprec.plans.monthly import monthly_ratings
from shoprec import tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_only_the_needed_columns(spark, sf001):
    plan = plan_of(events.project_events(spark, sf001))
    assert "ReadSchema: struct<event_time:timestamp,event_type:string,product_id:bigint,user_id:bigint>" in plan


def test_month_minima_are_broadcast_and_views_pre_aggregated(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(monthly_ratings(tables.shop_events(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan  # only the one-row-per-month minima
    assert "SortMergeJoin" in plan  # purchases to view counts: never broadcast by force
    assert "partial_count" in plan and "partial_min" in plan


def test_no_python_in_the_hot_path(spark, sf001):
    for job in (events.ratings_from_views, events.source_summary, ids.offset_ids, ids.id_range_check):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
