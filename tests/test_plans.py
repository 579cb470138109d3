"""Plan checks: built-in expressions only, no Cartesian products of large sides,
no single-partition window over people."""

import os

import pytest

from marketlens.plans import catalogue, delivery, people, sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sales.monthly_revenue_job, sales.state_market_share_job, people.customer_ltv_job, people.seller_ranking_job,
    catalogue.co_purchase_pairs_job, catalogue.review_by_category_job, delivery.late_delivery_by_seller_state_job,
    people.rfm_segments_job,
])
def test_no_python_evaluation_or_cartesian(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = sales.monthly_revenue_job(spark, os.path.join(data_dir, "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), Not(In(order_status, [canceled,unavailable]))" in text


def test_customer_tiles_avoid_single_partition_window(spark, data_dir):
    plan = _plan(people.customer_rfm_table_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "ntile" not in plan.lower()
