"""Column layouts shared by the staged table, the landing files and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)
STAGED_DECIMAL = T.DecimalType(38, 18)

# The 49 staged sale columns in their stored order, with their types. Landing CSV
# records carry the same fields, in the same order, after the record number.
STAGED_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", STAGED_DECIMAL),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", STAGED_DECIMAL),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", STAGED_DECIMAL),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", STAGED_DECIMAL),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

STAGED_COLUMNS = [name for name, _ in STAGED_FIELDS]

STAGED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(n, t, True) for n, t in STAGED_FIELDS]
)

# Attribute groups of the entities that the staged rows repeat on every sale.
CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type",
    "customer_pet_name", "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_quantity",
    "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "pet_category",
]
STORE_ATTRS = [
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
]
SUPPLIER_ATTRS = [
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

LANDING_FIELD_COUNT = 1 + len(STAGED_FIELDS)
