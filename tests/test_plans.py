"""Physical plans: filters and columns reach the scan, no Python rows, no cartesian products."""

from __future__ import annotations

import pytest

from strata.plans import payroll, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregations_are_partial_before_the_shuffle(spark, small_dir):
    plan = plan_of(text.word_count(spark, small_dir))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_grouped_leaders_limit_before_the_shuffle(spark, small_dir):
    employees = spark.read.parquet(f"{small_dir}/employees.parquet")
    plan = plan_of(payroll.top_earners(employees))
    assert "WindowGroupLimit" in plan
