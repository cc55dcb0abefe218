"""Groupings of many lines: what is added up before a join, and how rows are dealt to tasks."""

import pytest

from strata.operators import joins
from strata.plans import checks, customers, gold, profile, reports


@pytest.mark.parametrize("report", [reports.sales_by_country_year, reports.gender_marital_sales_cube,
                                    reports.customer_age_band_sales, profile.approx_distinct_customers_by_country])
def test_lines_are_added_up_before_customers_are_joined(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [customer_key" in plan.split("Join", 1)[1]


@pytest.mark.parametrize("query", [
    checks.repeated_sales_lines, reports.order_totals,
    lambda spark, folder: customers.rfm_measures(gold.star_schema(spark, folder).fact_sales)])
def test_rows_are_dealt_before_keys_that_seldom_repeat_are_grouped(spark, sf001, query, monkeypatch):
    want = sorted(map(str, query(spark, sf001).collect()))
    monkeypatch.setattr(joins, "GROUPED_ROWS", 1_000)
    dealt = query(spark, sf001)
    assert "RepartitionByExpression" in dealt._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, dealt.collect())) == want
