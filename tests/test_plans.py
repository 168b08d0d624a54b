"""The physical plans have the shape the queries are written for."""

from loomstat.plans import actions


def plan_text(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_category_ranking_is_one_scan_without_python(spark, sf001):
    plan = plan_text(actions.category_top10(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_session_ranking_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(actions.category_top_sessions(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_dedup_aggregates_partially_before_exchange(spark, sf001):
    df = actions.typed_actions(spark.read.parquet(f"{sf001}/action_log.parquet"))
    plan = plan_text(df)
    # map-side HashAggregate below the hash exchange on the line text
    assert plan.count("HashAggregate") >= 2 and "hashpartitioning(text" in plan
