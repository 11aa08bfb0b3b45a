"""Data-quality jobs over staged sales and the warehouse dimensions.

They find what a load must not silently accept: broken keys, natural keys held by
several rows, references to missing dimension rows, conflicting attributes under one
source id, re-sent copies of sales, totals that disagree with price and quantity,
and spelling variants of one category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import money, rating, row_fingerprint, trimmed
from starmart.operators.keys import lookup
from starmart.schema import CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STAGED_COLUMNS, STAGED_SCHEMA
from starmart.session import materialize

# The filter of copied rows has 2**20 words of 64 bits.
FILTER_WORD_BITS = 20


class ValidationError(Exception):
    """Raised when a load finds key or constraint violations."""


def conform_staged(staged: DataFrame) -> DataFrame:
    """Staged amounts at decimal(10,2) and ratings at decimal(3,1); overflow fails the job."""
    return staged.select(
        "id",
        money("product_price", "product price").alias("product_price"),
        money("sale_total_price", "sale total").alias("sale_total_price"),
        money("product_weight", "product weight").alias("product_weight"),
        rating("product_rating").alias("product_rating"),
    )


def _key_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def unique_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Null keys and keys on more than one row, with their number of rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        F.lit(f"{table}.{key}").alias("key_name"),
        _key_text(key).alias("key_value"),
        "occurrences",
    )


def null_key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One row per key column holding nulls, with the number of null rows."""
    counts = df.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    stacked = counts.unpivot([], keys, "key", "occurrences")
    return stacked.where(F.col("occurrences") > 0).select(
        F.concat(F.lit(f"{table}."), F.col("key")).alias("key_name"),
        F.lit(None).cast("string").alias("key_value"),
        F.col("occurrences").cast("bigint"),
    )


def check_primary_key(staged: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame) -> DataFrame:
    """Violations of the keys the warehouse relies on; no rows means all keys pass."""
    return (
        unique_key_violations(staged, "staged_sales", "id")
        .unionByName(unique_key_violations(wh_store, "wh_store", "store_id"))
        .unionByName(unique_key_violations(wh_supplier, "wh_supplier", "supplier_id"))
        .unionByName(
            null_key_violations(
                staged, "staged_sales", ["sale_customer_id", "sale_seller_id", "sale_product_id"]
            )
        )
    )


def require_no_violations(violations: DataFrame, what: str) -> None:
    """Fail a load when a check finds anything."""
    found = violations.limit(5).collect()
    if found:
        raise ValidationError(f"{what}: {[r.asDict() for r in found]}")


def check_unique(wh_store: DataFrame, wh_supplier: DataFrame) -> DataFrame:
    """Natural keys held by more than one row; null keys never conflict."""
    stores = (
        wh_store.where(F.col("name").isNotNull() & F.col("city").isNotNull())
        .groupBy("name", "city")
        .agg(F.sort_array(F.collect_list("store_id")).alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.lit("wh_store").alias("table_name"), "name", "city", "ids")
    )
    suppliers = (
        wh_supplier.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sort_array(F.collect_list("supplier_id")).alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.lit("wh_supplier").alias("table_name"), "name",
                F.lit(None).cast("string").alias("city"), "ids")
    )
    return stores.unionByName(suppliers)


def check_foreign_keys(staged: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame) -> DataFrame:
    """Store and supplier references of staged sales that no dimension row holds.

    References are first reduced to one row per referenced value (a partial
    aggregation), so only distinct values meet the dimension.
    """
    stores = (
        staged.where(F.col("store_name").isNotNull() & F.col("store_city").isNotNull())
        .groupBy(F.col("store_name").alias("name"), F.col("store_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("sales"), F.min("id").alias("first_id"))
    )
    missing_stores = lookup(stores, wh_store.select("name", "city").distinct(), ["name", "city"], "left_anti")
    suppliers = (
        staged.where(F.col("supplier_name").isNotNull())
        .groupBy(F.col("supplier_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("sales"), F.min("id").alias("first_id"))
    )
    missing_suppliers = lookup(suppliers, wh_supplier.select("name").distinct(), ["name"], "left_anti")
    return missing_stores.select(
        F.lit("store").alias("kind"), "name", "city", "sales", "first_id"
    ).unionByName(
        missing_suppliers.select(
            F.lit("supplier").alias("kind"), "name", F.lit(None).cast("string").alias("city"),
            "sales", "first_id",
        )
    )


ENTITIES = {
    "customer": ("sale_customer_id", CUSTOMER_ATTRS),
    "seller": ("sale_seller_id", SELLER_ATTRS),
    "product": ("sale_product_id", PRODUCT_ATTRS),
}


def key_conflicts(staged: DataFrame) -> DataFrame:
    """(entity, source id, attribute) whose staged rows hold more than one value.

    Each entity's distinct attribute rows are taken first, which collapses the many
    identical repeats of one id on the map side; only those are unpivoted and counted.
    Null is a value; decimals compare by value (one scale), text exactly.
    """
    out = None
    for entity, (key, attrs) in ENTITIES.items():
        rows = staged.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("rows")
        )
        distinct = staged.where(F.col(key).isNotNull()).select(
            key, *[F.col(a).cast("string").alias(a) for a in attrs]
        ).distinct()
        values = distinct.unpivot([key], attrs, "attribute", "value").distinct()
        conflicts = (
            values.groupBy(key, "attribute")
            .agg(F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("distinct_values") > 1)
            .join(rows, key)
            .select(
                F.lit(entity).alias("entity"),
                F.col(key).alias("source_id"),
                "attribute",
                "distinct_values",
                "rows",
            )
        )
        out = conflicts if out is None else out.unionByName(conflicts)
    return out


def _with_copy_marks(staged: DataFrame) -> DataFrame:
    """Staged rows with `_copied`: false only for rows that no other row repeats.

    A Bloom filter of the fingerprints that occur more than once decides. It has a fixed
    number of bits, so it can be broadcast whatever the table's size; a row marked by
    chance is compared in full with the others and found to be alone.
    """
    rows = staged.withColumn("_fp", row_fingerprint(STAGED_COLUMNS))
    repeated = rows.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    word, bit = F.expr(f"shiftrightunsigned(_fp, {64 - FILTER_WORD_BITS})"), F.expr("cast(_fp & 63 as int)")
    marks = materialize(
        repeated.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    )
    tested = rows.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    copied = F.coalesce(F.getbit("_marks", bit) == 1, F.lit(False))
    return tested.select("id", *STAGED_COLUMNS, copied.alias("_copied"))


def duplicate_sales(staged: DataFrame) -> DataFrame:
    """Groups of staged rows equal in every column but id: first id, copies, all ids."""
    return (
        _with_copy_marks(staged).where("_copied").groupBy(*STAGED_COLUMNS)
        .agg(
            F.min("id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("copies") > 1)
        .select("first_id", "copies", "ids")
    )


def staged_dedup(staged: DataFrame) -> DataFrame:
    """Staged rows with re-sent copies removed: the lowest id of each copy group stays."""
    rows = _with_copy_marks(staged)
    kept = rows.where("_copied").groupBy(*STAGED_COLUMNS).agg(F.min("id").alias("id"))
    return rows.where("NOT _copied").drop("_copied").unionByName(kept)


def staged_profile(staged: DataFrame) -> DataFrame:
    """Per column: type name, rows, nulls and exact distinct non-null values.

    All columns are unpivoted into (column, value) pairs in one scan; a partial
    aggregation on the pairs removes repeats before the shuffle, so a column with few
    values costs almost nothing.
    """
    cols = staged.columns
    types = {f.name: f.dataType.simpleString() for f in staged.schema.fields}
    pairs = staged.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )
    columns = staged.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column_name string, data_type string")
    return columns.join(prof, "column_name", "left").fillna(0, ["rows", "null_count", "distinct_count"]).select(
        "column_name", "data_type", "rows", "null_count", "distinct_count"
    )


def price_mismatches(staged: DataFrame) -> DataFrame:
    """Sales whose rounded total differs from quantity times rounded unit price."""
    unit = money("product_price", "unit price")
    total = money("sale_total_price", "sale total")
    base = staged.where(
        F.col("sale_quantity").isNotNull() & F.col("product_price").isNotNull()
        & F.col("sale_total_price").isNotNull()
    ).select(
        "id",
        F.col("sale_quantity").alias("quantity"),
        unit.alias("unit_price"),
        total.alias("total_price"),
    )
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(21,2)")
    return (
        base.withColumn("expected", expected)
        .withColumn("difference", (F.col("total_price") - F.col("expected")).cast("decimal(22,2)"))
        .where(F.col("difference") != 0)
        .select("id", "quantity", "unit_price", "total_price", "expected", "difference")
    )


def sale_outside_product_life(staged: DataFrame) -> DataFrame:
    """Sales dated before the product's release or after its expiry (the row's own dates)."""
    before = F.col("sale_date") < F.col("product_release_date")
    after = F.col("sale_date") > F.col("product_expiry_date")
    issue = F.when(before, F.lit("before_release")).when(after, F.lit("after_expiry"))
    return (
        staged.where(F.col("sale_date").isNotNull())
        .select(
            "id",
            F.col("sale_product_id").alias("product_id"),
            "sale_date",
            F.col("product_release_date").alias("release_date"),
            F.col("product_expiry_date").alias("expiry_date"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def normalized_text(c: str) -> F.Column:
    """Text trimmed of surrounding white space and lower-cased."""
    return F.lower(trimmed(c))


def category_variants(staged: DataFrame) -> DataFrame:
    """Product categories spelled in several ways that differ only in case or spaces."""
    spellings = (
        staged.where(F.col("product_category").isNotNull())
        .groupBy(F.col("product_category").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalized_text("spelling"))
    )
    multi = (
        spellings.groupBy("normalized").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").select("normalized")
    )
    return spellings.join(multi, "normalized").select("normalized", "spelling", "rows")


# Reference SQL (DuckDB) of the checks, over views named like the input tables.
_ALL_BUT_ID = ", ".join(STAGED_COLUMNS)

CHECK_PRIMARY_KEY_SQL = """
SELECT 'staged_sales.id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM staged_sales GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'wh_store.store_id', CAST(store_id AS VARCHAR), count(*)
FROM wh_store GROUP BY store_id HAVING store_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'wh_supplier.supplier_id', CAST(supplier_id AS VARCHAR), count(*)
FROM wh_supplier GROUP BY supplier_id HAVING supplier_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'staged_sales.sale_customer_id', NULL, count(*) FROM staged_sales
WHERE sale_customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'staged_sales.sale_seller_id', NULL, count(*) FROM staged_sales
WHERE sale_seller_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'staged_sales.sale_product_id', NULL, count(*) FROM staged_sales
WHERE sale_product_id IS NULL HAVING count(*) > 0
"""

CHECK_UNIQUE_SQL = """
SELECT 'wh_store' AS table_name, name, city, list(store_id ORDER BY store_id) AS ids
FROM wh_store WHERE name IS NOT NULL AND city IS NOT NULL
GROUP BY name, city HAVING count(*) > 1
UNION ALL
SELECT 'wh_supplier', name, NULL, list(supplier_id ORDER BY supplier_id)
FROM wh_supplier WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'store' AS kind, s.store_name AS name, s.store_city AS city, count(*) AS sales, min(s.id) AS first_id
FROM staged_sales s
WHERE s.store_name IS NOT NULL AND s.store_city IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_store w WHERE w.name = s.store_name AND w.city = s.store_city)
GROUP BY s.store_name, s.store_city
UNION ALL
SELECT 'supplier', s.supplier_name, NULL, count(*), min(s.id)
FROM staged_sales s
WHERE s.supplier_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_supplier w WHERE w.name = s.supplier_name)
GROUP BY s.supplier_name
"""

DUPLICATE_SALES_SQL = f"""
SELECT min(id) AS first_id, count(*) AS copies, list(id ORDER BY id) AS ids
FROM staged_sales GROUP BY {_ALL_BUT_ID} HAVING count(*) > 1
"""

STAGED_DEDUP_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_ALL_BUT_ID} ORDER BY id) AS rn FROM staged_sales)
WHERE rn = 1
"""

PRICE_MISMATCHES_SQL = """
SELECT id, quantity, unit_price, total_price, expected,
       CAST(total_price - expected AS DECIMAL(22,2)) AS difference
FROM (
  SELECT id, sale_quantity AS quantity,
         CAST(round(product_price, 2) AS DECIMAL(10,2)) AS unit_price,
         CAST(round(sale_total_price, 2) AS DECIMAL(10,2)) AS total_price,
         CAST(sale_quantity * CAST(round(product_price, 2) AS DECIMAL(10,2)) AS DECIMAL(21,2)) AS expected
  FROM staged_sales
  WHERE sale_quantity IS NOT NULL AND product_price IS NOT NULL AND sale_total_price IS NOT NULL)
WHERE total_price <> expected
"""

SALE_OUTSIDE_PRODUCT_LIFE_SQL = """
SELECT id, sale_product_id AS product_id, sale_date, product_release_date AS release_date,
       product_expiry_date AS expiry_date,
       CASE WHEN sale_date < product_release_date THEN 'before_release' ELSE 'after_expiry' END AS issue
FROM staged_sales
WHERE sale_date IS NOT NULL
  AND (sale_date < product_release_date OR sale_date > product_expiry_date)
"""

CATEGORY_VARIANTS_SQL = """
WITH spellings AS (
  SELECT lower(trim(product_category)) AS normalized, product_category AS spelling, count(*) AS rows
  FROM staged_sales WHERE product_category IS NOT NULL GROUP BY product_category)
SELECT normalized, spelling, rows FROM spellings
WHERE normalized IN (SELECT normalized FROM spellings GROUP BY normalized HAVING count(*) > 1)
"""

CONFORM_STAGED_SQL = """
SELECT id, CAST(round(product_price, 2) AS DECIMAL(10,2)) AS product_price,
       CAST(round(sale_total_price, 2) AS DECIMAL(10,2)) AS sale_total_price,
       CAST(round(product_weight, 2) AS DECIMAL(10,2)) AS product_weight,
       CAST(round(product_rating, 1) AS DECIMAL(3,1)) AS product_rating
FROM staged_sales
"""


def _conflict_branch(entity: str, key: str, attr: str) -> str:
    distinct = f"count(DISTINCT {attr}) + max(CASE WHEN {attr} IS NULL THEN 1 ELSE 0 END)"
    return (
        f"SELECT '{entity}' AS entity, {key} AS source_id, '{attr}' AS attribute, "
        f"{distinct} AS distinct_values, count(*) AS rows FROM staged_sales "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING {distinct} > 1"
    )


KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    _conflict_branch(entity, key, attr)
    for entity, (key, attrs) in ENTITIES.items()
    for attr in attrs
)

STAGED_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) AS rows, count(*) - count({f.name}) AS null_count, "
    f"count(DISTINCT {f.name}) AS distinct_count FROM staged_sales"
    for f in STAGED_SCHEMA.fields
)
