"""Physical plans: built-in expressions only, pushed-down scans, broadcast stop list, partial top-k."""

from __future__ import annotations

from tallyflow.plans import campaigns, ratings, search, stations, transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_udfs_or_cartesian_products(spark, tiny):
    jobs = [search.word_frequency_job, campaigns.keyword_cost_job, ratings.top_rated_job,
            search.sliding_top_words_job, stations.station_minimum_job]
    for job in jobs:
        plan = _formatted(job(spark, tiny))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (job.__name__, banned)


def test_stop_list_is_broadcast(spark, tiny):
    plan = _formatted(campaigns.keyword_cost_job(spark, tiny))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_filter_and_columns_reach_the_scan(spark, tiny):
    plan = _formatted(stations.station_minimum_job(spark, tiny))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    for f in ("IsNotNull(kind)", "EqualTo(kind,TMIN)", "IsNotNull(value)"):
        assert f in pushed
    assert "ReadSchema: struct<station:string,kind:string,value:double>" in plan


def test_spend_is_summed_per_card_before_the_join(spark, tiny):
    plan = transactions.member_spend_job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(k for k, line in enumerate(plan) if "Join" in line)
    assert any("Aggregate [card_id" in line for line in plan[join:])


def test_ratings_aggregate_before_join_and_partially(spark, tiny):
    plan = _formatted(ratings.top_rated_job(spark, tiny))
    assert plan.count("HashAggregate") >= 2
    assert plan.index("HashAggregate") < plan.rindex("Join") or "partial_" in plan


def test_top_words_limit_each_window_before_the_shuffle(spark, tiny):
    plan = _formatted(search.sliding_top_words_job(spark, tiny))
    assert "WindowGroupLimit" in plan
