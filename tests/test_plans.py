"""Physical plans of the batch jobs: no Python in built-in operators, no full-size
input gathered into one partition, filters and columns pushed into the scans."""

from __future__ import annotations

import re

import pytest

from tests.test_jobs_match_sql import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def static_plans(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", previous)


@pytest.mark.parametrize("job", [job for job, _ in CASES], ids=[job.__name__ for job, _ in CASES])
def test_batch_plan_shape(spark, sf001, static_plans, job):
    plan = executed_plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "HashAggregate" in below, f"single partition over raw rows:\n{plan}"


def test_scans_read_only_needed_columns(spark, sf001, static_plans):
    from streamlytics.plans import keyed, traffic

    plan = executed_plan(keyed.filter_values_above(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(v\), GreaterThan\(v,3\)\]", plan), plan
    plan = executed_plan(traffic.signal_line_parse(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,received_at:timestamp,line:string>" in plan
    plan = executed_plan(keyed.key_totals(spark, sf001))
    assert "ReadSchema: struct<k:bigint,v:bigint>" in plan and "partial_sum" in plan
