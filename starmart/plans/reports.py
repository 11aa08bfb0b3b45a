"""The nine sales reports over the star schema.

Every report inner-joins the fact to one dimension and aggregates. To keep the
shuffle small and immune to hot keys, the fact is first aggregated per foreign key
(a partial, map-side-combined aggregation), and only those per-key totals are joined
to the dimension and rolled up to the report's groups. Sums stay exact decimals until
the final cast to double; means are rounded exactly from sum and count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import exact_mean, full_name
from starmart.plans.star import STAR_TABLES_SQL

# Report names in publishing order.
REPORT_NAMES = [
    "report_top10_products",
    "report_revenue_by_category",
    "report_top10_customers",
    "report_customers_by_country",
    "report_monthly_trends",
    "report_quarterly_avg_order",
    "report_top5_stores",
    "report_top5_suppliers",
    "report_rating_vs_sales",
]

# Count columns: never null, whatever the data.
COUNT_COLUMNS = {"total_sales", "purchases_count", "customer_count", "total_orders",
                 "orders_count", "product_count"}


def _totals() -> list[F.Column]:
    return [
        F.sum("total_price").alias("_revenue"),
        F.count(F.lit(1)).alias("_sales"),
        F.count("total_price").alias("_priced"),
        F.sum("quantity").cast("bigint").alias("_units"),
        F.sum("unit_price").alias("_unit_sum"),
        F.count("unit_price").alias("_unit_n"),
    ]


def per_key_totals(fact: DataFrame, key: str) -> DataFrame:
    """Fact totals per non-null foreign key: revenue, sales, priced sales, units, unit prices.

    A table that `totals_by_each_key` made is taken as it is.
    """
    if "_revenue" in fact.columns:
        return fact.where(F.col("_key") == key).select(F.col("_value").alias(key), *[c for c in fact.columns if c not in ("_key", "_value")])
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(*_totals())


def totals_by_each_key(fact: DataFrame, keys: list[str]) -> DataFrame:
    """The totals for every value of every key, in one pass over the fact."""
    measures = ["total_price", "quantity", "unit_price"]
    long = fact.select(*measures, *[F.col(k).cast("long") for k in keys]).unpivot(measures, keys, "_key", "_value")
    return long.where(F.col("_value").isNotNull()).groupBy("_key", "_value").agg(*_totals())


def rollup(keyed: DataFrame, groups: list) -> DataFrame:
    """Combine per-key totals into report groups."""
    return keyed.groupBy(*groups).agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_sales").alias("_sales"),
        F.sum("_priced").alias("_priced"),
        F.sum("_units").cast("bigint").alias("_units"),
        F.sum("_unit_sum").alias("_unit_sum"),
        F.sum("_unit_n").alias("_unit_n"),
        F.count(F.lit(1)).alias("_keys"),
    )


def revenue() -> F.Column:
    return F.col("_revenue").cast("double")


def mean_check() -> F.Column:
    return exact_mean("_revenue", "_priced")


def _dim_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    # Per-key totals are at most one row per dimension key, so this join moves little.
    totals = per_key_totals(fact, key)
    return totals.withColumn(key, F.col(key).cast(dim.schema[key].dataType)).join(dim, key, "inner")


def report_top10_products(fact: DataFrame, product: DataFrame) -> DataFrame:
    j = _dim_join(fact, product, "product_id")
    return j.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        "brand",
        F.col("_units").alias("total_units_sold"),
        revenue().alias("total_revenue"),
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").alias("reviews_count"),
    ).orderBy(F.desc_nulls_last("total_units_sold"), F.asc("product_id")).limit(10)


def report_revenue_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    g = rollup(_dim_join(fact, product, "product_id"), ["category"])
    return g.select(
        "category",
        revenue().alias("total_revenue"),
        F.col("_sales").alias("total_sales"),
        mean_check().alias("avg_sale_price"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"))


def report_top10_customers(fact: DataFrame, customer: DataFrame) -> DataFrame:
    j = _dim_join(fact, customer, "customer_id")
    return j.select(
        "customer_id",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "country",
        revenue().alias("total_spent"),
        F.col("_sales").alias("purchases_count"),
        mean_check().alias("avg_check"),
    ).orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")).limit(10)


def report_customers_by_country(fact: DataFrame, customer: DataFrame) -> DataFrame:
    # After the per-customer step each buying customer is one row, so counting rows
    # counts distinct customers without a distinct aggregation.
    g = rollup(_dim_join(fact, customer, "customer_id"), ["country"])
    return g.select(
        "country",
        F.col("_keys").alias("customer_count"),
        revenue().alias("total_revenue"),
        mean_check().alias("avg_check"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("country"))


def report_monthly_trends(fact: DataFrame, date: DataFrame) -> DataFrame:
    g = rollup(_dim_join(fact, date, "date_id"), ["year", "month", "month_name"])
    return g.select(
        "year",
        "month",
        "month_name",
        F.col("_sales").alias("total_orders"),
        revenue().alias("total_revenue"),
        F.col("_units").alias("units_sold"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def report_quarterly_avg_order(fact: DataFrame, date: DataFrame) -> DataFrame:
    g = rollup(_dim_join(fact, date, "date_id"), ["year", "quarter"])
    return g.select(
        "year",
        "quarter",
        mean_check().alias("avg_order_size"),
        revenue().alias("total_revenue"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("quarter"))


def report_top5_stores(fact: DataFrame, store: DataFrame) -> DataFrame:
    j = _dim_join(fact, store, "store_id")
    return j.select(
        "store_id",
        F.col("name").alias("store_name"),
        "city",
        "country",
        revenue().alias("total_revenue"),
        F.col("_sales").alias("orders_count"),
        mean_check().alias("avg_check"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc("store_id")).limit(5)


def report_top5_suppliers(fact: DataFrame, supplier: DataFrame) -> DataFrame:
    j = _dim_join(fact, supplier, "supplier_id")
    return j.select(
        "supplier_id",
        F.col("name").alias("supplier_name"),
        "country",
        revenue().alias("total_revenue"),
        exact_mean("_unit_sum", "_unit_n").alias("avg_product_price"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc("supplier_id")).limit(5)


def report_rating_vs_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    j = _dim_join(fact, product, "product_id").withColumn(
        "rating_bucket", F.round(F.col("rating"), 0).cast("double")
    )
    g = rollup(j, ["rating_bucket"])
    return g.select(
        "rating_bucket",
        F.col("_keys").alias("product_count"),
        revenue().alias("total_revenue"),
        mean_check().alias("avg_revenue_per_sale"),
    ).orderBy(F.desc_nulls_last("rating_bucket"))


@dataclass(frozen=True)
class ReportSpec:
    name: str
    dimension: str
    fact_key: str
    build: object


REPORTS = {
    "report_top10_products": ReportSpec("report_top10_products", "dim_product", "product_id", report_top10_products),
    "report_revenue_by_category": ReportSpec("report_revenue_by_category", "dim_product", "product_id", report_revenue_by_category),
    "report_top10_customers": ReportSpec("report_top10_customers", "dim_customer", "customer_id", report_top10_customers),
    "report_customers_by_country": ReportSpec("report_customers_by_country", "dim_customer", "customer_id", report_customers_by_country),
    "report_monthly_trends": ReportSpec("report_monthly_trends", "dim_date", "date_id", report_monthly_trends),
    "report_quarterly_avg_order": ReportSpec("report_quarterly_avg_order", "dim_date", "date_id", report_quarterly_avg_order),
    "report_top5_stores": ReportSpec("report_top5_stores", "dim_store", "store_id", report_top5_stores),
    "report_top5_suppliers": ReportSpec("report_top5_suppliers", "dim_supplier", "supplier_id", report_top5_suppliers),
    "report_rating_vs_sales": ReportSpec("report_rating_vs_sales", "dim_product", "product_id", report_rating_vs_sales),
}


# Dimension columns each report reads; source-id dimensions are built with only these.
REPORT_COLUMNS = {
    "report_top10_products": ["product_id", "name", "category", "brand", "rating", "reviews"],
    "report_revenue_by_category": ["product_id", "category"],
    "report_top10_customers": ["customer_id", "first_name", "last_name", "email", "country"],
    "report_customers_by_country": ["customer_id", "country"],
    "report_rating_vs_sales": ["product_id", "rating"],
    "report_top5_stores": ["store_id", "name", "city", "country"],
    "report_top5_suppliers": ["supplier_id", "name", "country"],
}


def build_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    spec = REPORTS[name]
    return spec.build(tables["fact_sales"], tables[spec.dimension])


# Reference SQL (DuckDB) of the nine reports, each over the star tables of
# `STAR_TABLES_SQL`. Means are rounded to 6 decimals as the reports round them.
REPORT_TOP10_PRODUCTS_SQL = STAR_TABLES_SQL + """
SELECT p.product_id, p.name AS product_name, p.category, p.brand,
       CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       CAST(p.rating AS DOUBLE) AS avg_rating, p.reviews AS reviews_count
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.product_id, p.name, p.category, p.brand, p.rating, p.reviews
ORDER BY total_units_sold DESC NULLS LAST, p.product_id LIMIT 10
"""

REPORT_REVENUE_BY_CATEGORY_SQL = STAR_TABLES_SQL + """
SELECT p.category, CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       count(*) AS total_sales, round(avg(f.total_price), 6) AS avg_sale_price
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.category
"""

REPORT_TOP10_CUSTOMERS_SQL = STAR_TABLES_SQL + """
SELECT c.customer_id, concat_ws(' ', c.first_name, c.last_name) AS full_name, c.email, c.country,
       CAST(sum(f.total_price) AS DOUBLE) AS total_spent, count(*) AS purchases_count,
       round(avg(f.total_price), 6) AS avg_check
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.country
ORDER BY total_spent DESC NULLS LAST, c.customer_id LIMIT 10
"""

REPORT_CUSTOMERS_BY_COUNTRY_SQL = STAR_TABLES_SQL + """
SELECT c.country, count(DISTINCT c.customer_id) AS customer_count,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue, round(avg(f.total_price), 6) AS avg_check
FROM fact_sales f JOIN dim_customer c USING (customer_id)
GROUP BY c.country
"""

REPORT_MONTHLY_TRENDS_SQL = STAR_TABLES_SQL + """
SELECT d.year, d.month, d.month_name, count(*) AS total_orders,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold
FROM fact_sales f JOIN dim_date d USING (date_id)
GROUP BY d.year, d.month, d.month_name
"""

REPORT_QUARTERLY_AVG_ORDER_SQL = STAR_TABLES_SQL + """
SELECT d.year, d.quarter, round(avg(f.total_price), 6) AS avg_order_size,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_date d USING (date_id)
GROUP BY d.year, d.quarter
"""

REPORT_TOP5_STORES_SQL = STAR_TABLES_SQL + """
SELECT s.store_id, s.name AS store_name, s.city, s.country,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue, count(*) AS orders_count,
       round(avg(f.total_price), 6) AS avg_check
FROM fact_sales f JOIN dim_store s USING (store_id)
GROUP BY s.store_id, s.name, s.city, s.country
ORDER BY total_revenue DESC NULLS LAST, s.store_id LIMIT 5
"""

REPORT_TOP5_SUPPLIERS_SQL = STAR_TABLES_SQL + """
SELECT s.supplier_id, s.name AS supplier_name, s.country,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       round(avg(f.unit_price), 6) AS avg_product_price
FROM fact_sales f JOIN dim_supplier s USING (supplier_id)
GROUP BY s.supplier_id, s.name, s.country
ORDER BY total_revenue DESC NULLS LAST, s.supplier_id LIMIT 5
"""

REPORT_RATING_VS_SALES_SQL = STAR_TABLES_SQL + """
SELECT CAST(round(p.rating, 0) AS DOUBLE) AS rating_bucket,
       count(DISTINCT p.product_id) AS product_count,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       round(avg(f.total_price), 6) AS avg_revenue_per_sale
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY 1
"""
