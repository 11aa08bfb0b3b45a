"""The repurchase forecast: outcomes by plain Python, no look ahead, and a lower error than a constant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.repurchase import forecast_error, repurchase_forecast
from starmart.queries import staged


def test_outcomes_match_the_sales(spark, odd):
    sales = staged(spark, odd)
    bought = [
        (r.sale_customer_id, r.sale_date) for r in sales.select("sale_customer_id", "sale_date", "sale_quantity").collect()
        if None not in tuple(r) and r.sale_quantity > 0
    ]
    cutoff = max(d for _, d in bought) - dt.timedelta(days=90)
    got = {r.customer_id: r for r in repurchase_forecast(sales).collect()}
    assert set(got) == {c for c, d in bought if d <= cutoff}
    assert {c for c, r in got.items() if r.bought_again} == {c for c, d in bought if d > cutoff} & set(got)
    assert all(0 <= r.probability <= 1 for r in got.values())


def test_later_sales_do_not_change_the_forecast(spark, small):
    sales, cutoff = staged(spark, small), dt.date(2023, 6, 30)
    whole, known = (
        {r.customer_id: r.probability for r in repurchase_forecast(s, cutoff).collect()}
        for s in (sales, sales.where(F.col("sale_date") <= F.lit(cutoff)))
    )
    assert whole == known


def test_error_is_below_that_of_a_constant(spark, small):
    for cutoff in (None, dt.date(2023, 3, 31), dt.date(2023, 7, 31)):
        found = forecast_error(repurchase_forecast(staged(spark, small), cutoff)).first()
        assert found.customers > 1000 and found.error < found.error_of_share, found


def test_without_sales(spark, small):
    assert repurchase_forecast(staged(spark, small).where("false")).count() == 0
