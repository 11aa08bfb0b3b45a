"""Estimates over the sales fact: distinct buyers, quantiles, heavy hitters, samples.

Each estimate is built from mergeable partial states, so a hot month, category or
product is reduced on the map side and never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import lookup

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14

# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Estimated distinct non-null customers per (year, month) with sales.

    One HLL sketch is built per sale date (a partial aggregation), only those per-date
    sketches meet the date dimension, and they are unioned per month.
    """
    per_date = (
        fact.where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sketch"))
    )
    dates = date.select("date_id", "year", "month")
    return (
        lookup(per_date, dates, ["date_id"], "inner")
        .groupBy("year", "month")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        .select(
            "year",
            "month",
            F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers"),
        )
    )


def approx_total_quantiles_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of sale totals per product category, exact n.

    The quantile summaries merge across partitions, so the per-category aggregation
    is map-side combined like a sum.
    """
    joined = lookup(
        fact.where(F.col("product_id").isNotNull()).select("product_id", "total_price"),
        product.select("product_id", "category"),
        ["product_id"],
        "inner",
    )
    return joined.groupBy("category").agg(
        F.count("total_price").alias("n"),
        F.percentile_approx("total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "category",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all units sold.

    Units per product come from an exact partial aggregation: its output has one row
    per product, far smaller than the fact, so no sketch is needed and the reported
    units carry no estimation error. The grand total is one number.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("approx_units"))
    )
    total = per_product.agg(F.sum("approx_units")).first()[0]
    if not total:
        return per_product.where(F.lit(False)).withColumn("share", F.lit(None).cast("double"))
    return per_product.where(F.col("approx_units") >= F.lit(min_share * total)).select(
        "product_id", "approx_units", (F.col("approx_units") / F.lit(float(total))).alias("share")
    )


def bernoulli_keep(key: str, fraction: float, seed: int) -> F.Column:
    """True for a fixed pseudo-random `fraction` of key values, the same for a given seed.

    The choice hashes the key with the seed, so it depends neither on partitioning nor
    on task retries: a lost executor recomputes exactly the same sample.
    """
    scale = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale)) < F.lit(int(fraction * scale))


def sample_sales_by_category(
    fact: DataFrame, product: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Fact rows kept independently with probability `fraction`, with their category.

    Independent draws per row are a proportional stratified sample of every category,
    null category included; the filter runs before the lookup, so only sampled rows
    reach the join.
    """
    kept = fact.where(F.col("product_id").isNotNull() & bernoulli_keep("sale_id", fraction, seed))
    joined = lookup(kept, product.select("product_id", "category"), ["product_id"], "inner")
    return joined.select(
        "sale_id", "category", "customer_id", "seller_id", "product_id", "store_id",
        "supplier_id", "date_id", "quantity", "total_price", "unit_price",
    )
