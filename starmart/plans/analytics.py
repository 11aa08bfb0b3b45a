"""Analytical queries over the star schema and staged sales.

As in the reports, the fact is reduced per foreign key before it meets a dimension,
so hot products, stores or customers never concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import calendar_attributes, day_name, exact_mean, full_name, money
from starmart.plans.reports import per_key_totals, report_monthly_trends, rollup
from starmart.plans.star import STAR_TABLES_SQL
from starmart.session import materialize


def _revenue() -> F.Column:
    return F.col("_revenue").cast("double")


def report_top10_sellers(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Ten sellers with the most revenue, with sales and units."""
    j = per_key_totals(fact, "seller_id").join(seller, "seller_id")
    return j.select(
        "seller_id",
        full_name("first_name", "last_name").alias("full_name"),
        "country",
        _revenue().alias("total_revenue"),
        F.col("_sales").alias("sales"),
        F.col("_units").alias("units"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc("seller_id")).limit(10)


def top_products_per_category(fact: DataFrame, product: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products of each category.

    The rank filter lets Spark cut each category to k rows per task before the
    shuffle (a window group limit), so a category with most products stays cheap.
    """
    j = per_key_totals(fact, "product_id").join(product, "product_id")
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("_revenue"), F.asc("product_id"))
    return (
        j.select("category", "product_id", F.col("name").alias("product_name"), "_revenue")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "product_name", _revenue().alias("total_revenue"))
    )


def store_share_of_country(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Each store's revenue and its share of its country's store revenue."""
    j = per_key_totals(fact, "store_id").join(store, "store_id")
    per_country = j.groupBy("country").agg(F.sum("_revenue").alias("_country"))
    out = j.join(per_country, j["country"].eqNullSafe(per_country["country"])).drop(per_country["country"])
    share = F.when(
        F.col("_revenue").isNotNull() & F.col("_country").isNotNull() & (F.col("_country") != 0),
        F.col("_revenue").cast("double") / F.col("_country").cast("double"),
    )
    return out.select(
        "store_id",
        F.col("name").alias("store_name"),
        "country",
        _revenue().alias("total_revenue"),
        F.col("_country").cast("double").alias("country_revenue"),
        share.alias("share"),
    )


def monthly_revenue_growth(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Month-over-month revenue change; the previous calendar month is looked up by key."""
    m = report_monthly_trends(fact, date).select("year", "month", "total_revenue")
    prev = m.select(
        # The month after (year, month) is the one this row is "previous" for.
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("total_revenue").alias("previous_revenue"),
    )
    growth = F.when(
        F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0),
        (F.col("total_revenue") - F.col("previous_revenue")) / F.col("previous_revenue"),
    )
    return (
        m.join(prev, ["year", "month"], "left")
        .select("year", "month", "total_revenue", "previous_revenue", growth.alias("growth"))
        .orderBy("year", "month")
    )


def revenue_rollup_by_period(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue and sales by month, quarter, year and overall, in one table (a rollup)."""
    keyed = per_key_totals(fact, "date_id").join(date, "date_id")
    r = keyed.rollup("year", "quarter", "month").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_sales").cast("bigint").alias("sales"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
        .when(F.col("_g") == 3, "year").otherwise("total")
    )
    return r.select(
        level.alias("level"), "year", "quarter", "month", _revenue().alias("total_revenue"), "sales"
    )


def pet_match_revenue(fact: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Sales, revenue and buyers by the buyer's pet type and the product's pet category."""
    pairs = (
        fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_sales"), F.sum("total_price").alias("_revenue"))
    )
    j = pairs.join(customer.select("customer_id", "pet_type"), "customer_id").join(
        product.select("product_id", "pet_category"), "product_id"
    )
    # A customer is counted once per group: reduce to (group, customer) first.
    per_cust = j.groupBy("pet_type", "pet_category", "customer_id").agg(
        F.sum("_sales").alias("_sales"), F.sum("_revenue").alias("_revenue")
    )
    return per_cust.groupBy("pet_type", "pet_category").agg(
        F.sum("_sales").cast("bigint").alias("sales"),
        F.sum("_revenue").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("customers"),
    )


def store_monthly_revenue(fact: DataFrame, store: DataFrame, date: DataFrame) -> DataFrame:
    """Revenue, sales and units per store and calendar month."""
    per = (
        fact.where(F.col("store_id").isNotNull() & F.col("date_id").isNotNull())
        .groupBy("store_id", "date_id")
        .agg(
            F.sum("total_price").alias("_revenue"),
            F.count(F.lit(1)).alias("_sales"),
            F.sum("quantity").alias("_units"),
        )
    )
    j = per.join(store.select("store_id"), "store_id").join(date.select("date_id", "year", "month"), "date_id")
    return j.groupBy("store_id", "year", "month").agg(
        F.sum("_revenue").cast("double").alias("total_revenue"),
        F.sum("_sales").cast("bigint").alias("sales"),
        F.sum("_units").cast("bigint").alias("units"),
    )


def returns_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Return lines (negative quantity), units returned and refunds per category."""
    per = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_all"),
            F.count_if(F.col("quantity") < 0).alias("_lines"),
            F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))).alias("_units"),
            F.sum(F.when(F.col("quantity") < 0, F.col("total_price"))).alias("_refund"),
        )
    )
    g = per.join(product.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("_all").alias("_all"),
        F.sum("_lines").alias("return_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_refund").alias("_refund"),
    )
    return g.where(F.col("return_lines") > 0).select(
        "category",
        F.col("return_lines").cast("bigint"),
        (-F.col("_units")).cast("bigint").alias("units_returned"),
        (-F.col("_refund")).cast("double").alias("refunded"),
        (F.col("return_lines") / F.col("_all")).cast("double").alias("return_rate"),
    )


def sales_by_weekday(fact: DataFrame, date: DataFrame) -> DataFrame:
    """Sales, revenue and mean sale value per day of the week (1 = Sunday)."""
    g = rollup(per_key_totals(fact, "date_id").join(date, "date_id"), ["day_of_week"])
    return g.select(
        "day_of_week",
        day_name(F.date_add(F.lit("2023-12-30").cast("date"), F.col("day_of_week"))).alias("day_name"),
        F.col("_sales").alias("sales"),
        _revenue().alias("total_revenue"),
        exact_mean("_revenue", "_priced").alias("avg_sale"),
    ).orderBy("day_of_week")


def calendar_dates(staged: DataFrame, date: DataFrame) -> DataFrame:
    """Every day from the first to the last sale date, with calendar attributes.

    The day range is generated by `spark.range` over the span, so it is spread over
    tasks like any other table; observed dates and their keys come from dim_date.
    """
    spark = staged.sparkSession
    bounds = staged.agg(
        F.unix_date(F.min("sale_date")).alias("lo"), F.unix_date(F.max("sale_date")).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        days = spark.range(0).select(F.lit(None).cast("date").alias("full_date"))
    else:
        days = spark.range(bounds["lo"], bounds["hi"] + 1).select(
            F.date_from_unix_date(F.col("id").cast("int")).alias("full_date")
        )
    known = date.where(F.col("full_date").isNotNull()).select("full_date", "date_id")
    out = days.join(known, "full_date", "left").withColumns(calendar_attributes("full_date"))
    return out.select(
        "full_date", "day", "month", "year", "quarter", "month_name", "day_of_week",
        F.col("date_id").isNotNull().alias("has_sales"), "date_id",
    )


def customer_rfm(staged: DataFrame) -> DataFrame:
    """Recency, frequency and money per customer as of the latest sale date."""
    rows = staged.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per = rows.groupBy(F.col("sale_customer_id").alias("customer_id")).agg(
        F.max("sale_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.round("sale_total_price", 2)).cast("double").alias("monetary"),
    )
    # The reference date is one value, computed by a global max aggregation.
    ref = rows.agg(F.max("sale_date")).first()[0]
    return per.select(
        "customer_id",
        "last_purchase",
        F.datediff(F.lit(ref).cast("date"), "last_purchase").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_cohorts(staged: DataFrame) -> DataFrame:
    """Customers active per month since their first purchase month, with retention."""
    rows = staged.where(F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull())
    active = rows.select(
        F.col("sale_customer_id").alias("customer_id"),
        F.trunc("sale_date", "month").alias("month"),
    ).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counts = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


BASKET = ["_h", "sale_customer_id", "sale_date", "store_name", "store_city"]


def basket_items(staged: DataFrame) -> DataFrame:
    """The distinct products of every basket: what one customer bought on one day in one store."""
    return (
        staged.where(
            F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull()
            & F.col("store_name").isNotNull() & F.col("store_city").isNotNull()
            & F.col("sale_product_id").isNotNull()
        )
        .select(
            F.xxhash64("sale_customer_id", "sale_date", "store_name", "store_city").alias("_h"),
            "sale_customer_id", "sale_date", "store_name", "store_city",
            F.col("sale_product_id").alias("product"),
        )
        .distinct()
    )


def _pairs_with_support(items: DataFrame, min_baskets: int) -> DataFrame:
    """Pairs in at least `min_baskets` baskets, with the baskets of each product alone."""
    support = items.groupBy("product").agg(F.count(F.lit(1)).alias("support"))
    a = items.select(*BASKET, F.col("product").alias("product_a"))
    b = items.select(*BASKET, F.col("product").alias("product_b"))
    pairs = (
        a.join(b, BASKET)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    sa = support.select(F.col("product").alias("product_a"), F.col("support").alias("support_a"))
    sb = support.select(F.col("product").alias("product_b"), F.col("support").alias("support_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b")


def product_pairs(staged: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Product pairs bought together in at least `min_baskets` baskets."""
    return _pairs_with_support(basket_items(staged), min_baskets).select(
        "product_a", "product_b", "baskets", "support_a", "support_b",
        (F.col("baskets") / F.col("support_a")).cast("double").alias("confidence"),
    )


def product_basket_lift(staged: DataFrame) -> DataFrame:
    """Every product pair bought together, with its support, confidence both ways and lift.

    A lift above 1 means that the two are bought together more often than if customers
    chose them independently. Baskets of a single product count in all shares.
    """
    items = materialize(basket_items(staged))
    total = F.lit(items.select(*BASKET).distinct().count()).cast("double")
    together, a, b = (F.col(c).cast("double") for c in ("baskets", "support_a", "support_b"))
    return _pairs_with_support(items, 1).select(
        "product_a", "product_b", "baskets",
        (together / total).alias("support"),
        (together / a).alias("confidence_ab"),
        (together / b).alias("confidence_ba"),
        ((together / total) / ((a / total) * (b / total))).alias("lift"),
    )


REVENUE_REPORT_KEYS = {
    "report_revenue_by_category": ("product_id", "dim_product"),
    "report_customers_by_country": ("customer_id", "dim_customer"),
    "report_monthly_trends": ("date_id", "dim_date"),
    "report_quarterly_avg_order": ("date_id", "dim_date"),
    "report_rating_vs_sales": ("product_id", "dim_product"),
}

REPORT_GROUPS = {
    "report_revenue_by_category": ["category"],
    "report_customers_by_country": ["country"],
    "report_monthly_trends": ["year", "month", "month_name"],
    "report_quarterly_avg_order": ["year", "quarter"],
    "report_rating_vs_sales": ["rating_bucket"],
}


def revenue_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Check each revenue report adds up to the fact revenue of the rows it covers."""
    fact = tables["fact_sales"]
    # Fact-wide totals are a handful of scalars from one aggregation pass.
    totals = fact.agg(
        F.sum("total_price").alias("fact_revenue"),
        *[F.sum(F.when(F.col(k).isNotNull(), F.col("total_price"))).alias(f"_cov_{k}")
          for k in ("product_id", "customer_id", "date_id")],
    ).first().asDict()
    rows = None
    for name, (key, dim_name) in REVENUE_REPORT_KEYS.items():
        dim = tables[dim_name]
        if name == "report_rating_vs_sales":
            dim = dim.withColumn("rating_bucket", F.round("rating", 0).cast("double"))
        groups = rollup(per_key_totals(fact, key).join(dim, key), REPORT_GROUPS[name])
        rep = groups.agg(F.sum("_revenue").alias("report_revenue")).select(
            F.lit(name).alias("report_name"), "report_revenue"
        )
        rep = rep.select(
            "report_name", "report_revenue",
            F.lit(totals[f"_cov_{key}"]).cast("decimal(38,2)").alias("covered_revenue"),
            F.lit(totals["fact_revenue"]).cast("decimal(38,2)").alias("fact_revenue"),
        )
        rows = rep if rows is None else rows.unionByName(rep)
    return rows.select(
        "report_name",
        F.col("report_revenue").cast("decimal(38,2)").alias("report_revenue"),
        F.col("covered_revenue").cast("decimal(38,2)").alias("covered_revenue"),
        F.col("fact_revenue").cast("decimal(38,2)").alias("fact_revenue"),
        F.coalesce(
            F.col("report_revenue") == F.col("covered_revenue"),
            F.col("report_revenue").isNull() & F.col("covered_revenue").isNull(),
        ).alias("matches"),
    )


# Reference SQL (DuckDB) of the analytics over the star, each over the star tables of
# `STAR_TABLES_SQL`, and over staged_sales directly for the customer views.
TOP10_SELLERS_SQL = STAR_TABLES_SQL + """
SELECT s.seller_id, concat_ws(' ', s.first_name, s.last_name) AS full_name, s.country,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue, count(*) AS sales,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_seller s USING (seller_id)
GROUP BY s.seller_id, s.first_name, s.last_name, s.country
ORDER BY total_revenue DESC NULLS LAST, s.seller_id LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_TABLES_SQL + """
SELECT category, CAST(rnk AS INTEGER) AS rank, product_id, product_name, total_revenue FROM (
  SELECT p.category, p.product_id, p.name AS product_name,
         CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
         row_number() OVER (PARTITION BY p.category
                            ORDER BY sum(f.total_price) DESC NULLS LAST, p.product_id) AS rnk
  FROM fact_sales f JOIN dim_product p USING (product_id)
  GROUP BY p.category, p.product_id, p.name)
WHERE rnk <= 3
"""

STORE_SHARE_OF_COUNTRY_SQL = STAR_TABLES_SQL + """
SELECT store_id, store_name, country, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(country_rev AS DOUBLE) AS country_revenue,
       CASE WHEN country_rev = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / CAST(country_rev AS DOUBLE) END AS share
FROM (
  SELECT s.store_id, s.name AS store_name, s.country, sum(f.total_price) AS rev,
         sum(sum(f.total_price)) OVER (PARTITION BY s.country) AS country_rev
  FROM fact_sales f JOIN dim_store s USING (store_id)
  GROUP BY s.store_id, s.name, s.country)
"""

MONTHLY_REVENUE_GROWTH_SQL = STAR_TABLES_SQL + """,
monthly AS (
  SELECT d.year, d.month, sum(f.total_price) AS rev
  FROM fact_sales f JOIN dim_date d USING (date_id) GROUP BY d.year, d.month)
SELECT m.year, m.month, CAST(m.rev AS DOUBLE) AS total_revenue,
       CAST(p.rev AS DOUBLE) AS previous_revenue,
       CASE WHEN p.rev = 0 THEN NULL
            ELSE (CAST(m.rev AS DOUBLE) - CAST(p.rev AS DOUBLE)) / CAST(p.rev AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

REVENUE_ROLLUP_BY_PERIOD_SQL = STAR_TABLES_SQL + """,
dated AS (SELECT d.year, d.quarter, d.month, f.total_price FROM fact_sales f JOIN dim_date d USING (date_id))
SELECT 'month' AS level, year, quarter, month, CAST(sum(total_price) AS DOUBLE) AS total_revenue, count(*) AS sales
FROM dated GROUP BY year, quarter, month
UNION ALL
SELECT 'quarter', year, quarter, NULL, CAST(sum(total_price) AS DOUBLE), count(*) FROM dated GROUP BY year, quarter
UNION ALL
SELECT 'year', year, NULL, NULL, CAST(sum(total_price) AS DOUBLE), count(*) FROM dated GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(total_price) AS DOUBLE), count(*) FROM dated
"""

PET_MATCH_REVENUE_SQL = STAR_TABLES_SQL + """
SELECT c.pet_type, p.pet_category, count(*) AS sales, CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.customer_id) AS customers
FROM fact_sales f JOIN dim_customer c USING (customer_id) JOIN dim_product p USING (product_id)
GROUP BY c.pet_type, p.pet_category
"""

STORE_MONTHLY_REVENUE_SQL = STAR_TABLES_SQL + """
SELECT f.store_id, d.year, d.month, CAST(sum(f.total_price) AS DOUBLE) AS total_revenue,
       count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_store s USING (store_id) JOIN dim_date d USING (date_id)
GROUP BY f.store_id, d.year, d.month
"""

RETURNS_BY_CATEGORY_SQL = STAR_TABLES_SQL + """
SELECT p.category, count(*) FILTER (WHERE f.quantity < 0) AS return_lines,
       CAST(-sum(f.quantity) FILTER (WHERE f.quantity < 0) AS BIGINT) AS units_returned,
       CAST(-sum(f.total_price) FILTER (WHERE f.quantity < 0) AS DOUBLE) AS refunded,
       CAST(count(*) FILTER (WHERE f.quantity < 0) AS DOUBLE) / count(*) AS return_rate
FROM fact_sales f JOIN dim_product p USING (product_id)
GROUP BY p.category
HAVING count(*) FILTER (WHERE f.quantity < 0) > 0
"""

SALES_BY_WEEKDAY_SQL = STAR_TABLES_SQL + """
SELECT d.day_of_week, dayname(d.full_date) AS day_name, count(*) AS sales,
       CAST(sum(f.total_price) AS DOUBLE) AS total_revenue, round(avg(f.total_price), 6) AS avg_sale
FROM fact_sales f JOIN dim_date d USING (date_id)
GROUP BY d.day_of_week, dayname(d.full_date)
"""

CUSTOMER_RFM_SQL = """
WITH rows AS (SELECT * FROM staged_sales WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT sale_customer_id AS customer_id, max(sale_date) AS last_purchase,
       CAST(datediff('day', max(sale_date), (SELECT max(sale_date) FROM rows)) AS INTEGER) AS recency_days,
       count(*) AS frequency,
       CAST(sum(CAST(round(sale_total_price, 2) AS DECIMAL(10,2))) AS DOUBLE) AS monetary
FROM rows GROUP BY sale_customer_id
"""

CUSTOMER_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT sale_customer_id AS customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM staged_sales WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER)
         AS months_since,
       count(*) AS active_customers, s.cohort_size,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size
"""

REVENUE_RECONCILIATION_SQL = STAR_TABLES_SQL + """,
covered AS (
  SELECT sum(total_price) AS fact_revenue,
         sum(total_price) FILTER (WHERE product_id IS NOT NULL) AS by_product,
         sum(total_price) FILTER (WHERE customer_id IS NOT NULL) AS by_customer,
         sum(total_price) FILTER (WHERE date_id IS NOT NULL) AS by_date
  FROM fact_sales),
reported AS (
  SELECT 'report_revenue_by_category' AS report_name, 'product' AS dim,
         (SELECT sum(f.total_price) FROM fact_sales f JOIN dim_product USING (product_id)) AS rev
  UNION ALL SELECT 'report_customers_by_country', 'customer',
         (SELECT sum(f.total_price) FROM fact_sales f JOIN dim_customer USING (customer_id))
  UNION ALL SELECT 'report_monthly_trends', 'date',
         (SELECT sum(f.total_price) FROM fact_sales f JOIN dim_date USING (date_id))
  UNION ALL SELECT 'report_quarterly_avg_order', 'date',
         (SELECT sum(f.total_price) FROM fact_sales f JOIN dim_date USING (date_id))
  UNION ALL SELECT 'report_rating_vs_sales', 'product',
         (SELECT sum(f.total_price) FROM fact_sales f JOIN dim_product USING (product_id)))
SELECT r.report_name, CAST(r.rev AS DECIMAL(38,2)) AS report_revenue,
       CAST(CASE r.dim WHEN 'product' THEN c.by_product WHEN 'customer' THEN c.by_customer
            ELSE c.by_date END AS DECIMAL(38,2)) AS covered_revenue,
       CAST(c.fact_revenue AS DECIMAL(38,2)) AS fact_revenue,
       r.rev IS NOT DISTINCT FROM CASE r.dim WHEN 'product' THEN c.by_product
            WHEN 'customer' THEN c.by_customer ELSE c.by_date END AS matches
FROM reported r, covered c
"""

PRODUCT_PAIRS_SQL = """
WITH items AS (
  SELECT DISTINCT sale_customer_id AS c, sale_date AS d, store_name AS s, store_city AS t,
         sale_product_id AS p
  FROM staged_sales
  WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL AND store_name IS NOT NULL
    AND store_city IS NOT NULL AND sale_product_id IS NOT NULL),
support AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.c = b.c AND a.d = b.d AND a.s = b.s AND a.t = b.t AND a.p < b.p
  GROUP BY a.p, b.p HAVING count(*) >= 2)
SELECT product_a, product_b, baskets, sa.n AS support_a, sb.n AS support_b,
       CAST(baskets AS DOUBLE) / sa.n AS confidence
FROM pairs JOIN support sa ON sa.p = product_a JOIN support sb ON sb.p = product_b
"""

PRODUCT_BASKET_LIFT_SQL = """
WITH items AS (
  SELECT DISTINCT sale_customer_id AS c, sale_date AS d, store_name AS s, store_city AS t,
         sale_product_id AS p
  FROM staged_sales
  WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL AND store_name IS NOT NULL
    AND store_city IS NOT NULL AND sale_product_id IS NOT NULL),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM (SELECT DISTINCT c, d, s, t FROM items)),
support AS (SELECT p, CAST(count(*) AS DOUBLE) AS n FROM items GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.c = b.c AND a.d = b.d AND a.s = b.s AND a.t = b.t AND a.p < b.p
  GROUP BY a.p, b.p)
SELECT product_a, product_b, baskets, baskets / total.n AS support,
       baskets / sa.n AS confidence_ab, baskets / sb.n AS confidence_ba,
       (baskets / total.n) / ((sa.n / total.n) * (sb.n / total.n)) AS lift
FROM pairs JOIN support sa ON sa.p = product_a JOIN support sb ON sb.p = product_b CROSS JOIN total
"""

CALENDAR_DATES_SQL = STAR_TABLES_SQL + """,
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(sale_date) AS TIMESTAMP), CAST(max(sale_date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS full_date
  FROM staged_sales)
SELECT days.full_date, CAST(day(days.full_date) AS INTEGER) AS day,
       CAST(month(days.full_date) AS INTEGER) AS month, CAST(year(days.full_date) AS INTEGER) AS year,
       CAST(quarter(days.full_date) AS INTEGER) AS quarter, monthname(days.full_date) AS month_name,
       CAST(dayofweek(days.full_date) + 1 AS INTEGER) AS day_of_week,
       d.date_id IS NOT NULL AS has_sales, d.date_id
FROM days LEFT JOIN dim_date d ON d.full_date = days.full_date
"""
