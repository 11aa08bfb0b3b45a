"""Next-month demand per product from its monthly units sold.

Every product with a dated sale gets a forecast from its whole history: the months from
its first sale to the last month with sales, those without sales counted as zero. A
month's weight halves every `half_life` months of age. The forecast blends the weighted
mean with the weighted linear trend. Both follow from sums over the months with sales,
so every product is fitted in one grouped aggregation with map-side partial results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIFE_MONTHS = 3.0
TREND_WEIGHT = 0.1


def monthly_units(staged: DataFrame) -> DataFrame:
    """Units sold per (product, calendar month) over staged sales with a product and a date."""
    return (
        staged.where(F.col("sale_product_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy(F.col("sale_product_id").alias("product_id"),
                 F.trunc("sale_date", "month").alias("month"))
        .agg(F.sum(F.coalesce(F.col("sale_quantity").cast("bigint"), F.lit(0))).alias("units"))
    )


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))


def forecast_next_month(monthly: DataFrame, last_month: dt.date, half_life: float = HALF_LIFE_MONTHS,
                        trend_weight: float = TREND_WEIGHT) -> DataFrame:
    """Forecast units for the month after `last_month` from all months up to it.

    forecast = (1 - trend_weight) * mean + trend_weight * trend, where trend is the
    weighted least-squares line one month ahead; negative forecasts become zero.
    """
    def weight(age: Column) -> Column:
        return F.pow(F.lit(0.5 ** (1 / half_life)), age)

    age = _months_between(F.lit(last_month), F.col("month"))
    sums = monthly.where(F.col("month") <= F.lit(last_month)).withColumn("age", age).groupBy("product_id").agg(
        F.sum(weight(F.col("age")) * F.col("units")).alias("y"),
        F.sum(-F.col("age") * weight(F.col("age")) * F.col("units")).alias("ty"),
        F.max("age").alias("oldest"),
        F.sum("units").cast("bigint").alias("total_units"),
    )

    def over_months(power: int) -> Column:
        """Sum of weight * time ** power over all months of the product, sold in or not."""
        months = F.sequence(F.lit(0), F.col("oldest"))
        return F.aggregate(months, F.lit(0.0), lambda total, a: total + weight(a) * F.pow(-a, F.lit(power)))

    fit = sums.withColumns({"w": over_months(0), "t": over_months(1), "tt": over_months(2)})
    spread = F.col("w") * F.col("tt") - F.col("t") * F.col("t")
    slope = F.when(F.col("oldest") > 0, (F.col("w") * F.col("ty") - F.col("t") * F.col("y")) / spread).otherwise(0.0)
    fit = fit.withColumn("mean", F.col("y") / F.col("w")).withColumn("slope", slope)
    trend = F.col("mean") + F.col("slope") * (1 - F.col("t") / F.col("w"))
    blend = (1 - trend_weight) * F.col("mean") + trend_weight * trend
    return fit.select(
        F.col("product_id").cast("int").alias("product_id"),
        F.add_months(F.lit(last_month), 1).alias("forecast_month"),
        F.greatest(blend, F.lit(0.0)).alias("forecast_units"),
        F.col("mean").alias("mean_units"),
        F.col("slope").alias("trend_per_month"),
        "total_units",
    )


def demand_forecast(staged: DataFrame) -> DataFrame:
    """Next month's units per product, from the months up to the last month with sales."""
    monthly = monthly_units(staged)
    last = monthly.agg(F.max("month")).first()[0]
    return forecast_next_month(monthly, last or dt.date(1970, 1, 1))
