"""Analytics over the star and over staged sales, against reference SQL."""

from __future__ import annotations

import pytest

from starmart import queries as Q
from starmart.plans import analytics as A
from tests.oracle import assert_same_rows

ANALYTICS_SQL = {
    "report_top10_sellers": A.TOP10_SELLERS_SQL,
    "top_products_per_category": A.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "store_share_of_country": A.STORE_SHARE_OF_COUNTRY_SQL,
    "monthly_revenue_growth": A.MONTHLY_REVENUE_GROWTH_SQL,
    "revenue_rollup_by_period": A.REVENUE_ROLLUP_BY_PERIOD_SQL,
    "pet_match_revenue": A.PET_MATCH_REVENUE_SQL,
    "store_monthly_revenue": A.STORE_MONTHLY_REVENUE_SQL,
    "returns_by_category": A.RETURNS_BY_CATEGORY_SQL,
    "sales_by_weekday": A.SALES_BY_WEEKDAY_SQL,
    "customer_rfm": A.CUSTOMER_RFM_SQL,
    "customer_cohorts": A.CUSTOMER_COHORTS_SQL,
    "product_pairs": A.PRODUCT_PAIRS_SQL,
    "product_basket_lift": A.PRODUCT_BASKET_LIFT_SQL,
    "calendar_dates": A.CALENDAR_DATES_SQL,
}


@pytest.mark.parametrize("name", list(ANALYTICS_SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_analytics_match_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(Q, name)(spark, data), data, ANALYTICS_SQL[name])


def test_rollup_levels_add_up(spark, small):
    rows = Q.revenue_rollup_by_period(spark, small).collect()
    total = [r for r in rows if r.level == "total"][0]
    for level in ("year", "quarter", "month"):
        part = [r for r in rows if r.level == level]
        assert sum(r.sales for r in part) == total.sales
        assert abs(sum(r.total_revenue for r in part) - total.total_revenue) < 0.01


def test_store_shares_sum_to_one(spark, small):
    shares = {}
    for r in Q.store_share_of_country(spark, small).collect():
        if r.share is not None:
            shares[r.country] = shares.get(r.country, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())
