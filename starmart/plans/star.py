"""Star-schema builders: six dimensions and the sales fact from staged sales.

Each builder is a DataFrame -> DataFrame function. Source-id dimensions keep the
whole lowest-id staged row of each id; store, supplier and date dimensions get
dense generated keys in natural-key order, repeatable for the same input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import calendar_attributes, money, rating
from starmart.operators.keys import dense_index, first_row_by, lookup


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension drawn from staged columns: key columns, attributes and renames."""

    name: str
    natural_key: list[str]
    attributes: list[str]
    rename: dict[str, str]
    generated_key: str | None = None
    drop_null_keys: bool = False


CUSTOMER = DimensionSpec(
    "dim_customer",
    ["sale_customer_id"],
    ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
     "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
     "customer_pet_breed"],
    {"sale_customer_id": "customer_id", "customer_first_name": "first_name",
     "customer_last_name": "last_name", "customer_age": "age", "customer_email": "email",
     "customer_country": "country", "customer_postal_code": "postal_code",
     "customer_pet_type": "pet_type", "customer_pet_name": "pet_name",
     "customer_pet_breed": "pet_breed"},
    drop_null_keys=True,
)

SELLER = DimensionSpec(
    "dim_seller",
    ["sale_seller_id"],
    ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
     "seller_postal_code"],
    {"sale_seller_id": "seller_id", "seller_first_name": "first_name",
     "seller_last_name": "last_name", "seller_email": "email", "seller_country": "country",
     "seller_postal_code": "postal_code"},
    drop_null_keys=True,
)

PRODUCT = DimensionSpec(
    "dim_product",
    ["sale_product_id"],
    ["product_name", "product_category", "product_price", "product_quantity",
     "product_weight", "product_color", "product_size", "product_brand", "product_material",
     "product_description", "product_rating", "product_reviews", "product_release_date",
     "product_expiry_date", "pet_category"],
    {"sale_product_id": "product_id", "product_name": "name", "product_category": "category",
     "product_price": "price", "product_quantity": "quantity", "product_weight": "weight",
     "product_color": "color", "product_size": "size", "product_brand": "brand",
     "product_material": "material", "product_description": "description",
     "product_rating": "rating", "product_reviews": "reviews",
     "product_release_date": "release_date", "product_expiry_date": "expiry_date",
     "pet_category": "pet_category"},
    drop_null_keys=True,
)

STORE = DimensionSpec(
    "dim_store",
    ["store_name", "store_city"],
    ["store_location", "store_state", "store_country", "store_phone", "store_email"],
    {"store_name": "name", "store_location": "location", "store_city": "city",
     "store_state": "state", "store_country": "country", "store_phone": "phone",
     "store_email": "email"},
    generated_key="store_id",
)

SUPPLIER = DimensionSpec(
    "dim_supplier",
    ["supplier_name"],
    ["supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
     "supplier_city", "supplier_country"],
    {"supplier_name": "name", "supplier_contact": "contact", "supplier_email": "email",
     "supplier_phone": "phone", "supplier_address": "address", "supplier_city": "city",
     "supplier_country": "country"},
    generated_key="supplier_id",
)

# Output column order of each dimension.
COLUMN_ORDER = {
    "dim_customer": ["customer_id", "first_name", "last_name", "age", "email", "country",
                     "postal_code", "pet_type", "pet_name", "pet_breed"],
    "dim_seller": ["seller_id", "first_name", "last_name", "email", "country", "postal_code"],
    "dim_product": ["product_id", "name", "category", "price", "quantity", "weight", "color",
                    "size", "brand", "material", "description", "rating", "reviews",
                    "release_date", "expiry_date", "pet_category"],
    "dim_store": ["store_id", "name", "location", "city", "state", "country", "phone", "email"],
    "dim_supplier": ["supplier_id", "name", "contact", "email", "phone", "address", "city",
                     "country"],
    "dim_date": ["date_id", "full_date", "day", "month", "year", "quarter", "month_name",
                 "day_of_week"],
}

FACT_COLUMNS = ["sale_id", "customer_id", "seller_id", "product_id", "store_id",
                "supplier_id", "date_id", "quantity", "total_price", "unit_price"]


def build_dimension(
    staged: DataFrame, spec: DimensionSpec, columns: list[str] | None = None
) -> DataFrame:
    """Project, keep the lowest-id row per natural key, rename, and add a key if asked.

    `columns` (output names) limits the attributes carried. The winning row's values
    travel packed together through the aggregation, where the optimizer cannot drop
    unused ones, so a caller that needs few columns should name them: the scan then
    reads only those.
    """
    attributes = spec.attributes
    if columns is not None:
        attributes = [a for a in spec.attributes if spec.rename[a] in columns]
    src = staged
    if spec.drop_null_keys:
        src = src.where(F.col(spec.natural_key[0]).isNotNull())
    dim = first_row_by(src, spec.natural_key, "id", attributes)
    dim = dim.select(*[F.col(c).alias(spec.rename[c]) for c in spec.natural_key + attributes])
    if spec.generated_key:
        dim = dense_index(dim, [spec.rename[c] for c in spec.natural_key], spec.generated_key)
    return dim.select(*[c for c in COLUMN_ORDER[spec.name] if c in dim.columns])


def dim_customer(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return build_dimension(staged, CUSTOMER, columns)


def dim_seller(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return build_dimension(staged, SELLER, columns)


def dim_product(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Products with amounts at warehouse precision; an amount that does not fit fails."""
    dim = build_dimension(staged, PRODUCT, columns)
    fixed = {"price": money("price", "product price"), "weight": money("weight", "product weight"),
             "rating": rating("rating")}
    return dim.withColumns({c: e for c, e in fixed.items() if c in dim.columns}).select(
        *[c for c in COLUMN_ORDER["dim_product"] if c in dim.columns]
    )


def dim_store(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return build_dimension(staged, STORE, columns)


def dim_supplier(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return build_dimension(staged, SUPPLIER, columns)


# Columns the fact's key lookups read. Generated keys depend only on the natural key,
# so dimensions built with just these give the fact the same keys as full ones.
STORE_LOOKUP_COLUMNS = ["store_id", "name", "city"]
SUPPLIER_LOOKUP_COLUMNS = ["supplier_id", "name"]


def dim_date(staged: DataFrame) -> DataFrame:
    """Observed sale dates (null included) with calendar attributes and dense keys."""
    dates = staged.select(F.col("sale_date").alias("full_date")).distinct()
    dates = dense_index(dates, ["full_date"], "date_id")
    return dates.withColumns(calendar_attributes("full_date")).select(*COLUMN_ORDER["dim_date"])


def fact_sales(
    staged: DataFrame,
    store: DataFrame | None,
    supplier: DataFrame | None,
    date: DataFrame | None,
) -> DataFrame:
    """One fact row per staged row, with generated keys looked up from the dimensions.

    Null natural keys never match, so such sales keep a null key. The lookups are
    broadcast when the dimension is small enough, which also removes the skew of hot
    stores from the join. A dimension passed as None is not looked up and its key is
    left null, for callers that only need some of the keys.
    """
    s = staged.select(
        F.col("id").alias("sale_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_name", "store_city", "supplier_name", "sale_date",
        F.col("sale_quantity").alias("quantity"),
        money("sale_total_price", "sale total").alias("total_price"),
        money("product_price", "unit price").alias("unit_price"),
    )
    st = None if store is None else store.select("store_id", F.col("name").alias("store_name"), F.col("city").alias("store_city"))
    sp = None if supplier is None else supplier.select("supplier_id", F.col("name").alias("supplier_name"))
    dt = None if date is None else date.select("date_id", F.col("full_date").alias("sale_date"))
    out = s
    for dim, cols, key in ((store, st, "store_id"), (supplier, sp, "supplier_id"), (date, dt, "date_id")):
        if dim is None:
            out = out.withColumn(key, F.lit(None).cast("bigint"))
        else:
            out = lookup(out, cols, [c for c in cols.columns if c != key])
    return out.select(*FACT_COLUMNS)


# Reference SQL (DuckDB, over a view named staged_sales) for the star tables. A prefix
# of common table expressions: first rows per source id, the keyed dimensions and the
# fact, with the same survivor rule, key order and rounding as the builders above.
STAR_TABLES_SQL = """
WITH
first_customer AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_customer_id ORDER BY id) AS rn
                 FROM staged_sales WHERE sale_customer_id IS NOT NULL) WHERE rn = 1),
dim_customer AS (
  SELECT sale_customer_id AS customer_id, customer_first_name AS first_name,
         customer_last_name AS last_name, customer_age AS age, customer_email AS email,
         customer_country AS country, customer_postal_code AS postal_code,
         customer_pet_type AS pet_type, customer_pet_name AS pet_name,
         customer_pet_breed AS pet_breed
  FROM first_customer),
first_seller AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_seller_id ORDER BY id) AS rn
                 FROM staged_sales WHERE sale_seller_id IS NOT NULL) WHERE rn = 1),
dim_seller AS (
  SELECT sale_seller_id AS seller_id, seller_first_name AS first_name,
         seller_last_name AS last_name, seller_email AS email, seller_country AS country,
         seller_postal_code AS postal_code
  FROM first_seller),
first_product AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_product_id ORDER BY id) AS rn
                 FROM staged_sales WHERE sale_product_id IS NOT NULL) WHERE rn = 1),
dim_product AS (
  SELECT sale_product_id AS product_id, product_name AS name, product_category AS category,
         CAST(round(product_price, 2) AS DECIMAL(10,2)) AS price, product_quantity AS quantity,
         CAST(round(product_weight, 2) AS DECIMAL(10,2)) AS weight, product_color AS color,
         product_size AS size, product_brand AS brand, product_material AS material,
         product_description AS description,
         CAST(round(product_rating, 1) AS DECIMAL(3,1)) AS rating, product_reviews AS reviews,
         product_release_date AS release_date, product_expiry_date AS expiry_date,
         pet_category
  FROM first_product),
first_store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_name, store_city ORDER BY id) AS rn
                 FROM staged_sales) WHERE rn = 1),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS BIGINT)
           AS store_id,
         store_name AS name, store_location AS location, store_city AS city,
         store_state AS state, store_country AS country, store_phone AS phone,
         store_email AS email
  FROM first_store),
first_supplier AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name ORDER BY id) AS rn
                 FROM staged_sales) WHERE rn = 1),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_name NULLS FIRST) AS BIGINT) AS supplier_id,
         supplier_name AS name, supplier_contact AS contact, supplier_email AS email,
         supplier_phone AS phone, supplier_address AS address, supplier_city AS city,
         supplier_country AS country
  FROM first_supplier),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date NULLS FIRST) AS BIGINT) AS date_id,
         full_date,
         CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
         CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
         monthname(full_date) AS month_name, CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week
  FROM (SELECT DISTINCT sale_date AS full_date FROM staged_sales)),
fact_sales AS (
  SELECT s.id AS sale_id, s.sale_customer_id AS customer_id, s.sale_seller_id AS seller_id,
         s.sale_product_id AS product_id, st.store_id, sp.supplier_id, d.date_id,
         s.sale_quantity AS quantity,
         CAST(round(s.sale_total_price, 2) AS DECIMAL(10,2)) AS total_price,
         CAST(round(s.product_price, 2) AS DECIMAL(10,2)) AS unit_price
  FROM staged_sales s
  LEFT JOIN dim_store st ON s.store_name = st.name AND s.store_city = st.city
  LEFT JOIN dim_supplier sp ON s.supplier_name = sp.name
  LEFT JOIN dim_date d ON s.sale_date = d.full_date)
"""

DIM_CUSTOMER_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_customer"
DIM_SELLER_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_seller"
DIM_PRODUCT_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_product"
DIM_STORE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_store"
DIM_SUPPLIER_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_supplier"
DIM_DATE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_date"
FACT_SALES_SQL = STAR_TABLES_SQL + "SELECT * FROM fact_sales"
