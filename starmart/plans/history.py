"""Dated histories: customer contacts, product prices and store contacts, and the sales tied to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import money, trimmed
from starmart.operators.asof import as_of
from starmart.operators.keys import dense_index, lookup
from starmart.operators.runs import runs_history
from starmart.plans.warehouse import lowest_key_per_natural_key


def dim_customer_scd2(staged: DataFrame) -> DataFrame:
    """Type-2 history of each customer's e-mail (trimmed, lower-cased) and country."""
    rows = staged.where(
        F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull()
        & F.col("customer_email").isNotNull() & F.col("customer_country").isNotNull()
    ).select(
        F.col("sale_customer_id").alias("customer_id"),
        "sale_date",
        "id",
        F.lower(trimmed("customer_email")).alias("email"),
        F.col("customer_country").alias("country"),
    )
    h = runs_history(rows, "customer_id", "sale_date", "id", ["email", "country"], "version")
    return h.select(
        "customer_id", "version", "email", "country", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def product_price_history(staged: DataFrame) -> DataFrame:
    """Price periods per product from the unit prices charged, rounded to cents."""
    rows = staged.where(
        F.col("sale_product_id").isNotNull() & F.col("sale_date").isNotNull()
        & F.col("product_price").isNotNull()
    ).select(
        F.col("sale_product_id").alias("product_id"),
        "sale_date",
        "id",
        money("product_price", "unit price").alias("price"),
    )
    h = runs_history(rows, "product_id", "sale_date", "id", ["price"], "period")
    return h.select("product_id", "period", "price", "valid_from", "valid_to",
                    F.col("rows").alias("sales"))


def store_history(wh_store: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of every store's phone and e-mail, from dated records of the store register.

    Each warehouse row is its store's first version. Register records hold a store's whole
    data from their day on and may be entered late and out of order; of several for one
    day, the one entered last counts. Records without name, city or day are ignored. A
    record whose phone and e-mail equal those before it opens no version. Stores that the
    warehouse lacks get the next free ids in the order of name and city. Location, state
    and country keep no history: all versions show the latest.
    """
    place, contact, keys = ["location", "state", "country"], ["phone", "email"], ["name", "city"]
    records = updates.dropna(subset=[*keys, "updated_on"]).groupBy(*keys, "updated_on").agg(
        F.max_by(F.struct(*place, *contact), "update_id").alias("r")
    ).select(*keys, "updated_on", "r.*")
    known = lowest_key_per_natural_key(wh_store, "store_id", keys)
    last = wh_store.agg(F.coalesce(F.max("store_id"), F.lit(0))).first()[0]
    fresh = dense_index(lookup(records.select(*keys).distinct(), known, keys, "left_anti"), keys, "store_id", start=last + 1)
    keyed = lookup(records, known.unionByName(fresh.select(*known.columns)), keys, "inner")

    # Before any record stands the warehouse's row.
    start = F.lit("0001-01-01").cast("date")
    rows = wh_store.select("store_id", start.alias("day"), *contact).unionByName(
        keyed.select("store_id", F.col("updated_on").alias("day"), *contact)
    )
    versions = runs_history(rows.withColumn("entry", F.lit(0)), "store_id", "day", "entry", contact, "version")
    latest = keyed.groupBy("store_id").agg(F.max_by(F.struct(*place), "updated_on").alias("now"))
    stores = wh_store.select("store_id", *keys, F.struct(*place).alias("given")).unionByName(
        fresh.select("store_id", *keys, F.lit(None).cast("struct<location: string, state: string, country: string>").alias("given"))
    )
    stores = stores.join(latest, "store_id", "left").select("store_id", *keys, F.coalesce("now", "given").alias("at"))
    return versions.join(stores, "store_id").select(
        F.col("store_id").cast("bigint"), F.col("version").cast("int"), "name", "at.location", "city", "at.state", "at.country",
        *contact, F.when(F.col("valid_from") > start, F.col("valid_from")).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def fact_sales_as_of(staged: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Every sale with the versions of its customer and store that were valid on its day.

    `customers` and `stores` are the histories that `dim_customer_scd2` and `store_history`
    return. A store is found by its exact name and city; of several ids the lowest counts.
    A sale without a date, or from before the first version, keeps its ids without versions.
    """
    ids = lowest_key_per_natural_key(stores, "store_id", ["name", "city"])
    sales = staged.select(
        F.col("id").alias("sale_id"), "sale_date", F.col("sale_customer_id").alias("customer_id"),
        F.col("store_name").alias("name"), F.col("store_city").alias("city"), F.col("sale_product_id").alias("product_id"),
        F.col("sale_quantity").alias("quantity"), money("sale_total_price", "sale total").alias("total_price"),
    )
    sales = lookup(sales, ids, ["name", "city"], "left")
    sales = as_of(sales, stores, "store_id", "sale_date", "valid_from", {"version": "store_version"})
    sales = as_of(sales, customers, "customer_id", "sale_date", "valid_from", {"version": "customer_version", "country": "customer_country"})
    return sales.select(
        "sale_id", "sale_date", "customer_id", "customer_version", "customer_country", "store_id", "store_version",
        "product_id", "quantity", "total_price",
    )


# Reference SQL (DuckDB, over a view named staged_sales) of the histories drawn from sales: a row
# opens a version when its values differ from the previous row of the same key.
DIM_CUSTOMER_SCD2_SQL = """
WITH rows AS (
  SELECT sale_customer_id AS customer_id, sale_date, id,
         lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS email,
         customer_country AS country
  FROM staged_sales
  WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
    AND customer_email IS NOT NULL AND customer_country IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(email) OVER w = email AND lag(country) OVER w = country THEN 0 ELSE 1 END AS opens
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date, id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY sale_date, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked),
versions AS (
  SELECT customer_id, version, min(email) AS email, min(country) AS country, min(sale_date) AS valid_from
  FROM numbered GROUP BY customer_id, version)
SELECT customer_id, CAST(version AS INTEGER) AS version, email, country, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM versions
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH rows AS (
  SELECT sale_product_id AS product_id, sale_date, id,
         CAST(round(product_price, 2) AS DECIMAL(10,2)) AS price
  FROM staged_sales
  WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL AND product_price IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(price) OVER w = price THEN 0 ELSE 1 END AS opens
  FROM rows WINDOW w AS (PARTITION BY product_id ORDER BY sale_date, id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY product_id ORDER BY sale_date, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM marked),
periods AS (
  SELECT product_id, period, min(price) AS price, min(sale_date) AS valid_from, count(*) AS sales
  FROM numbered GROUP BY product_id, period)
SELECT product_id, CAST(period AS INTEGER) AS period, price, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, sales
FROM periods
"""
