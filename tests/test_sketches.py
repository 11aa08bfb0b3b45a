"""Estimates within their error bounds, checked against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart import queries as Q


def _star(spark, data):
    return Q._star_for(spark, data, {"dim_product", "dim_date"})


def test_distinct_customers_within_five_percent(spark, small):
    t = _star(spark, small)
    exact = {
        (r.year, r.month): r.n
        for r in t["fact_sales"].join(t["dim_date"], "date_id")
        .groupBy("year", "month").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    got = {(r.year, r.month): r.approx_customers
           for r in Q.approx_distinct_customers_by_month(spark, small).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, small):
    t = _star(spark, small)
    values = {}
    for r in t["fact_sales"].join(t["dim_product"], "product_id") \
            .where(F.col("total_price").isNotNull()).select("category", "total_price").collect():
        values.setdefault(r.category, []).append(r.total_price)
    got = {r.category: r for r in Q.approx_total_quantiles_by_category(spark, small).collect()}
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_heavy_hitters_complete_and_close(spark, small):
    fact = Q._star_for(spark, small, set())["fact_sales"]
    units = {r.product_id: r.u for r in fact.where("product_id IS NOT NULL AND quantity IS NOT NULL")
             .groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.product_id: r for r in Q.heavy_hitter_products(spark, small).collect()}
    must = {p for p, u in units.items() if u >= 0.01 * total}
    may = {p for p, u in units.items() if u >= 0.009 * total}
    assert must <= set(got) <= may
    for p, r in got.items():
        assert abs(r.approx_units - units[p]) <= 0.001 * total
        assert abs(r.share - r.approx_units / total) < 1e-12


def test_sample_is_repeatable_and_proportional(spark, small):
    a = Q.sample_sales_by_category(spark, small, seed=3)
    b = Q.sample_sales_by_category(spark, small, seed=3)
    rows = a.collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in b.collect())
    ids = [r.sale_id for r in rows]
    assert len(ids) == len(set(ids))
    t = Q._star_for(spark, small, {"dim_product"})
    sizes = {r.category: r.n for r in t["fact_sales"].join(t["dim_product"], "product_id")
             .groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {}
    for r in rows:
        kept[r.category] = kept.get(r.category, 0) + 1
    for cat, n in sizes.items():
        k = kept.get(cat, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    fact = {tuple(r) for r in Q.fact_sales(spark, small).where(F.col("sale_id").isin(ids)).collect()}
    assert {tuple(r[i] for i in [0, 2, 3, 4, 5, 6, 7, 8, 9, 10]) for r in rows} == fact
