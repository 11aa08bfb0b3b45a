"""Physical plans: no cartesian products, nested-loop joins or row-at-a-time Python UDFs.

Scans must read only the columns a job uses: the reports read a handful of staged
columns, never the whole row.
"""

from __future__ import annotations

import pytest

from starmart import queries as Q

BATCH_QUERIES = [
    "dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date",
    "fact_sales", "report_top10_products", "report_revenue_by_category", "report_top10_customers",
    "report_customers_by_country", "report_monthly_trends", "report_quarterly_avg_order",
    "report_top5_stores", "report_top5_suppliers", "report_rating_vs_sales", "landing_ingest",
    "landing_rejects", "landing_file_summary", "late_sales", "landing_resends", "conform_staged",
    "check_primary_key", "check_unique", "check_foreign_keys", "key_conflicts", "duplicate_sales",
    "staged_profile", "price_mismatches", "sale_outside_product_life",
    "category_variants", "report_top10_sellers", "top_products_per_category",
    "store_share_of_country", "monthly_revenue_growth", "revenue_rollup_by_period",
    "pet_match_revenue", "store_monthly_revenue", "returns_by_category", "sales_by_weekday",
    "calendar_dates", "customer_rfm", "customer_cohorts", "product_pairs", "revenue_reconciliation",
    "product_price_history", "approx_distinct_customers_by_month",
    "approx_total_quantiles_by_category", "heavy_hitter_products", "sample_sales_by_category",
    
    "demand_forecast",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_forbidden_operators(spark, tiny, name):
    plan = _plan(getattr(Q, name)(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


@pytest.mark.parametrize("name", ["report_revenue_by_category", "report_rating_vs_sales",
                                  "report_customers_by_country", "returns_by_category"])
def test_report_scans_read_only_needed_columns(spark, tiny, name):
    plan = _plan(getattr(Q, name)(spark, tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
        assert len(read) <= 4, f"{name} reads {read}"
        assert not any(c.startswith("product_description") for c in read)
