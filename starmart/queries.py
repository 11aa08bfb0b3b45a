"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per name (`staged_sales.parquet`,
`landing_files.parquet`, `wh_store.parquet`, `wh_supplier.parquet`). Every function
returns a DataFrame; the jobs that store tables write them under the session's
warehouse folder (see `starmart.session.default_warehouse`).
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics as A
from starmart.plans import pipeline as P
from starmart.plans import warehouse as W
from starmart.plans import demand as DM
from starmart.plans import exports as X
from starmart.plans import history as H
from starmart.plans import loads as Ld
from starmart.plans import landing_jobs as L
from starmart.plans import quality as Qa
from starmart.plans import recommendations as Rc
from starmart.plans import report_changes as RC
from starmart.plans import reports as R
from starmart.plans import repurchase as Rp
from starmart.plans import sketches as Sk
from starmart.plans import star as S
from starmart.session import default_warehouse, table_path
from starmart.sinks import reports as RS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_sales")


# ---------------------------------------------------------------- star tables

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_customer(staged(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_seller(staged(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_product(staged(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_store(staged(spark, data_dir))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_supplier(staged(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_date(staged(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    st = staged(spark, data_dir)
    return S.fact_sales(st, S.dim_store(st, S.STORE_LOOKUP_COLUMNS),
                        S.dim_supplier(st, S.SUPPLIER_LOOKUP_COLUMNS), S.dim_date(st))


def _star_for(
    spark: SparkSession, data_dir: str, dims: set[str], columns: dict[str, list[str]] | None = None
) -> dict[str, DataFrame]:
    return _star_of(staged(spark, data_dir), dims, columns)


def _star_of(st: DataFrame, dims: set[str], columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """The fact with only the key lookups the caller needs, plus those dimensions.

    `columns` names, per source-id dimension, the columns the caller reads, so that
    the scan of staged sales reads no others.
    """
    columns = dict(columns or {})
    # The fact's lookups read these columns of the keyed dimensions.
    for dim, needed in (("dim_store", S.STORE_LOOKUP_COLUMNS), ("dim_supplier", S.SUPPLIER_LOOKUP_COLUMNS)):
        if dim in columns:
            columns[dim] = list(dict.fromkeys(needed + columns[dim]))
    builders = {"dim_customer": S.dim_customer, "dim_seller": S.dim_seller, "dim_product": S.dim_product,
                "dim_store": S.dim_store, "dim_supplier": S.dim_supplier}
    tables = {d: S.dim_date(st) if d == "dim_date" else builders[d](st, columns.get(d)) for d in dims}
    tables["fact_sales"] = S.fact_sales(
        st, tables.get("dim_store"), tables.get("dim_supplier"), tables.get("dim_date")
    )
    return tables


# ---------------------------------------------------------------- reports

def report_top10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most units sold, with revenue, rating and reviews."""
    return R.build_report(
        "report_top10_products",
        _star_for(spark, data_dir, {"dim_product"}, {"dim_product": R.REPORT_COLUMNS["report_top10_products"]}),
    )


def report_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, sales and mean sale value per product category."""
    return R.build_report(
        "report_revenue_by_category",
        _star_for(spark, data_dir, {"dim_product"}, {"dim_product": R.REPORT_COLUMNS["report_revenue_by_category"]}),
    )


def report_top10_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers who spent the most, with contact, purchases and mean check."""
    return R.build_report(
        "report_top10_customers",
        _star_for(spark, data_dir, {"dim_customer"}, {"dim_customer": R.REPORT_COLUMNS["report_top10_customers"]}),
    )


def report_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers, revenue and mean check per customer country."""
    return R.build_report(
        "report_customers_by_country",
        _star_for(spark, data_dir, {"dim_customer"}, {"dim_customer": R.REPORT_COLUMNS["report_customers_by_country"]}),
    )


def report_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and units per calendar month with sales."""
    return R.build_report("report_monthly_trends", _star_for(spark, data_dir, {"dim_date"}))


def report_quarterly_avg_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale value and revenue per calendar quarter."""
    return R.build_report("report_quarterly_avg_order", _star_for(spark, data_dir, {"dim_date"}))


def report_top5_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stores with the most revenue, with sales and mean check."""
    return R.build_report(
        "report_top5_stores",
        _star_for(spark, data_dir, {"dim_store"}, {"dim_store": R.REPORT_COLUMNS["report_top5_stores"]}),
    )


def report_top5_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five suppliers with the most revenue, with their mean unit price."""
    return R.build_report(
        "report_top5_suppliers",
        _star_for(spark, data_dir, {"dim_supplier"},
                  {"dim_supplier": R.REPORT_COLUMNS["report_top5_suppliers"]}),
    )


def report_rating_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, revenue and mean sale value per whole-number rating."""
    return R.build_report(
        "report_rating_vs_sales",
        _star_for(spark, data_dir, {"dim_product"}, {"dim_product": R.REPORT_COLUMNS["report_rating_vs_sales"]}),
    )


# ---------------------------------------------------------------- landing files

def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _parsed(spark: SparkSession, data_dir: str) -> L.ParsedLanding:
    return L.parse_landing(landing(spark, data_dir))


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landing_ingest(_parsed(spark, data_dir))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landing_rejects(_parsed(spark, data_dir))


def landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landing_file_summary(landing(spark, data_dir), _parsed(spark, data_dir))


def late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.late_sales(_parsed(spark, data_dir))


def landing_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.landing_resends(landing(spark, data_dir))


# ---------------------------------------------------------------- data quality

def _wh(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def conform_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.conform_staged(staged(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.check_primary_key(
        staged(spark, data_dir), _wh(spark, data_dir, "wh_store"), _wh(spark, data_dir, "wh_supplier")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.check_unique(_wh(spark, data_dir, "wh_store"), _wh(spark, data_dir, "wh_supplier"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.check_foreign_keys(
        staged(spark, data_dir), _wh(spark, data_dir, "wh_store"), _wh(spark, data_dir, "wh_supplier")
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.key_conflicts(staged(spark, data_dir))


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.duplicate_sales(staged(spark, data_dir))


def staged_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.staged_profile(staged(spark, data_dir))


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.price_mismatches(staged(spark, data_dir))


def sale_outside_product_life(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.sale_outside_product_life(staged(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qa.category_variants(staged(spark, data_dir))


# ---------------------------------------------------------------- analytics

def report_top10_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_seller"},
                  {"dim_seller": ["seller_id", "first_name", "last_name", "country"]})
    return A.report_top10_sellers(t["fact_sales"], t["dim_seller"])


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_product"}, {"dim_product": ["product_id", "name", "category"]})
    return A.top_products_per_category(t["fact_sales"], t["dim_product"])


def store_share_of_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_store"}, {"dim_store": ["store_id", "name", "country"]})
    return A.store_share_of_country(t["fact_sales"], t["dim_store"])


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_date"})
    return A.monthly_revenue_growth(t["fact_sales"], t["dim_date"])


def revenue_rollup_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_date"})
    return A.revenue_rollup_by_period(t["fact_sales"], t["dim_date"])


def pet_match_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_customer", "dim_product"},
                  {"dim_customer": ["customer_id", "pet_type"], "dim_product": ["product_id", "pet_category"]})
    return A.pet_match_revenue(t["fact_sales"], t["dim_customer"], t["dim_product"])


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_store", "dim_date"}, {"dim_store": ["store_id"]})
    return A.store_monthly_revenue(t["fact_sales"], t["dim_store"], t["dim_date"])


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_product"}, {"dim_product": ["product_id", "category"]})
    return A.returns_by_category(t["fact_sales"], t["dim_product"])


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_date"})
    return A.sales_by_weekday(t["fact_sales"], t["dim_date"])


def calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    st = staged(spark, data_dir)
    return A.calendar_dates(st, S.dim_date(st))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_rfm(staged(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_cohorts(staged(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.product_pairs(staged(spark, data_dir))


def product_basket_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.product_basket_lift(staged(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_product", "dim_customer", "dim_date"},
                  {"dim_product": ["product_id", "category", "rating"],
                   "dim_customer": ["customer_id", "country"]})
    return A.revenue_reconciliation(t)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.product_price_history(staged(spark, data_dir))


# ---------------------------------------------------------------- estimates

def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_date"})
    return Sk.approx_distinct_customers_by_month(t["fact_sales"], t["dim_date"])


def approx_total_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_product"}, {"dim_product": ["product_id", "category"]})
    return Sk.approx_total_quantiles_by_category(t["fact_sales"], t["dim_product"])


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sk.heavy_hitter_products(_star_for(spark, data_dir, set())["fact_sales"])


def sample_sales_by_category(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    t = _star_for(spark, data_dir, {"dim_product", "dim_store", "dim_supplier", "dim_date"},
                  {"dim_product": ["product_id", "category"], "dim_store": ["store_id"],
                   "dim_supplier": ["supplier_id"]})
    return Sk.sample_sales_by_category(t["fact_sales"], t["dim_product"], seed=seed)


# ---------------------------------------------------------------- customers


# ---------------------------------------------------------------- exports

def staged_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the staged sales as CSV files into a new folder under the warehouse folder."""
    folder = table_path(default_warehouse(spark), f"exports/staged-{uuid.uuid4().hex}")
    return X.export_staged_csv(staged(spark, data_dir), folder)


# ---------------------------------------------------------------- warehouse loads


def _load_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in ("staged_sales", "landing_files", "wh_store", "wh_supplier")]


def publish_report_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column types of the nine reports, which an empty selection of sales is enough to tell."""
    none = staged(spark, data_dir).limit(0)
    tables = _star_of(none, {"dim_product", "dim_customer", "dim_date", "dim_store", "dim_supplier"})
    reports = {name: R.build_report(name, tables) for name in R.REPORT_NAMES}
    return RS.report_schema_table(spark, reports)


# ---------------------------------------------------------------- pipelines


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.demand_forecast(staged(spark, data_dir))
