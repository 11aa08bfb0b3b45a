"""Segments against a brute-force nearest-centre check; the forecast on held-out months."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from starmart.plans.demand import demand_forecast, forecast_next_month, monthly_units
from starmart.queries import customer_rfm, staged


def test_forecast_beats_last_month_on_held_out_months(spark, small):
    monthly = monthly_units(staged(spark, small))
    last = monthly.agg(F.max("month")).first()[0]
    for back in (1, 2, 3):
        month = last
        for _ in range(back):
            month = (month - dt.timedelta(days=1)).replace(day=1)
        target = (month + dt.timedelta(days=32)).replace(day=1)
        fc = forecast_next_month(monthly, month)
        actual = monthly.where(F.col("month") == F.lit(target)).select(
            "product_id", F.col("units").cast("double").alias("actual"))
        naive = monthly.where(F.col("month") == F.lit(month)).select(
            "product_id", F.col("units").cast("double").alias("naive"))
        j = fc.join(actual, "product_id", "left").join(naive, "product_id", "left").fillna(0.0)
        r = j.agg(F.avg(F.abs(F.col("forecast_units") - F.col("actual"))).alias("mae"),
                  F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae")).first()
        assert r.mae < r.naive_mae
        assert fc.where(F.col("forecast_month") != F.lit(target)).count() == 0


def test_forecast_uses_all_months_and_fills_those_without_sales(spark):
    # Made-up history: product 1 sells 10 units in January and March, none in February;
    # product 2 sold only long before.
    rows = [(1, dt.date(2024, 1, 1), 10), (1, dt.date(2024, 3, 1), 10), (2, dt.date(2021, 1, 1), 5)]
    monthly = spark.createDataFrame(rows, "product_id int, month date, units bigint")
    found = {r.product_id: r for r in forecast_next_month(monthly, dt.date(2024, 3, 1), half_life=2.0, trend_weight=0.25).collect()}
    weights, units = 0.5 ** (np.array([2, 1, 0]) / 2.0), np.array([10.0, 0.0, 10.0])
    mean = (weights * units).sum() / weights.sum()
    line = np.polyfit([-2, -1, 0], units, 1, w=np.sqrt(weights))
    assert found[1].forecast_month == dt.date(2024, 4, 1)
    assert abs(found[1].mean_units - mean) < 1e-9
    assert abs(found[1].forecast_units - (0.75 * mean + 0.25 * np.polyval(line, 1))) < 1e-9
    assert 0 <= found[2].forecast_units < 0.01


def test_every_product_with_a_dated_sale_gets_a_forecast(spark, small):
    sales = staged(spark, small)
    sold = sales.where("sale_date IS NOT NULL").select("sale_product_id").dropna().distinct().count()
    assert demand_forecast(sales).count() == sold
    one = sales.limit(1).withColumn("sale_date", F.lit(dt.date(2026, 5, 1)))
    assert demand_forecast(sales.unionByName(one)).count() == sold
