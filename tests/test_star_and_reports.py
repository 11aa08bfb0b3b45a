"""Star tables and the nine reports against reference SQL, plus row order and properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import queries as Q
from starmart.plans import reports as R
from starmart.plans import star as S
from tests.oracle import assert_same_rows

STAR_SQL = {
    "dim_customer": S.DIM_CUSTOMER_SQL,
    "dim_seller": S.DIM_SELLER_SQL,
    "dim_product": S.DIM_PRODUCT_SQL,
    "dim_store": S.DIM_STORE_SQL,
    "dim_supplier": S.DIM_SUPPLIER_SQL,
    "dim_date": S.DIM_DATE_SQL,
    "fact_sales": S.FACT_SALES_SQL,
}

REPORT_SQL = {
    "report_top10_products": R.REPORT_TOP10_PRODUCTS_SQL,
    "report_revenue_by_category": R.REPORT_REVENUE_BY_CATEGORY_SQL,
    "report_top10_customers": R.REPORT_TOP10_CUSTOMERS_SQL,
    "report_customers_by_country": R.REPORT_CUSTOMERS_BY_COUNTRY_SQL,
    "report_monthly_trends": R.REPORT_MONTHLY_TRENDS_SQL,
    "report_quarterly_avg_order": R.REPORT_QUARTERLY_AVG_ORDER_SQL,
    "report_top5_stores": R.REPORT_TOP5_STORES_SQL,
    "report_top5_suppliers": R.REPORT_TOP5_SUPPLIERS_SQL,
    "report_rating_vs_sales": R.REPORT_RATING_VS_SALES_SQL,
}


@pytest.mark.parametrize("name", list(STAR_SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_star_table_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(Q, name)(spark, data), data, STAR_SQL[name])


@pytest.mark.parametrize("name", list(REPORT_SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(Q, name)(spark, data), data, REPORT_SQL[name])


def test_reports_come_sorted(spark, small):
    rev = Q.report_revenue_by_category(spark, small).collect()
    assert [r.total_revenue for r in rev] == sorted((r.total_revenue for r in rev), reverse=True)
    months = [(r.year, r.month) for r in Q.report_monthly_trends(spark, small).collect()]
    assert months == sorted(months)
    top = Q.report_top10_products(spark, small).collect()
    assert [r.total_units_sold for r in top] == sorted((r.total_units_sold for r in top), reverse=True)


def test_keys_dense_and_repeatable_across_partitionings(spark, small):
    st = Q.staged(spark, small)
    one = sorted(tuple(r) for r in S.dim_store(st.repartition(1)).collect())
    many = sorted(tuple(r) for r in S.dim_store(st.repartition(13)).collect())
    assert one == many
    ids = sorted(r[0] for r in one)
    assert ids == list(range(1, len(ids) + 1))


def test_category_revenue_adds_up_to_fact(spark, small):
    fact_total = Q.fact_sales(spark, small).where(F.col("product_id").isNotNull()) \
        .agg(F.sum("total_price")).first()[0]
    rev = sum(r.total_revenue for r in Q.report_revenue_by_category(spark, small).collect())
    assert abs(float(fact_total) - rev) < 0.01
