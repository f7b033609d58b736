"""Plan shape of every batch job: no Cartesian products or nested-loop joins, no Python
evaluation, filters reaching the Parquet scan, and only needed columns read."""

import inspect

import pytest

from candlewick.plans import analytics, ingest

BATCH_JOBS = [f for m in (ingest, analytics) for name, f in inspect.getmembers(m, inspect.isfunction)
              if f.__module__ == m.__name__ and not name.startswith("_")
              and list(inspect.signature(f).parameters) == ["spark", "root"]]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_pairwise_join_and_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from candlewick.sources.tables import read_table

    rows = read_table(spark, sf001, "kline_1m_data")
    plan = _plan(rows.where((F.col("interval") == "1m") & F.col("symbol").isNotNull()).select("symbol", "starttime"))
    assert "EqualTo(interval,1m)" in plan and "IsNotNull(symbol)" in plan
    assert "ReadSchema: struct<symbol:string,interval:string,starttime:timestamp>" in plan
    plan = _plan(analytics.closed_candles(spark, sf001))
    assert "EqualTo(isKlineClosed,true)" in plan
    plan = _plan(analytics.feed_latency_stats(spark, sf001))
    assert "ReadSchema: struct<update_id:bigint,symbol:string,eventtime:timestamp,transactiontime:timestamp>" in plan
