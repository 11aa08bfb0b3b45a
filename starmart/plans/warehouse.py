"""Incremental warehouse loads: dimension upserts that keep keys, and new fact rows.

A full rebuild renumbers the store and supplier dimensions; these jobs instead merge
what staged sales show into the existing warehouse dimensions, so keys already in use
never change, and key new sales against those dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import money
from starmart.operators.keys import dense_index, first_row_by, lookup

STORE_UPSERT = {
    "id": "store_id",
    "keys": {"store_name": "name", "store_city": "city"},
    "attrs": {"store_location": "location", "store_state": "state", "store_country": "country",
              "store_phone": "phone", "store_email": "email"},
    "order": ["store_id", "name", "location", "city", "state", "country", "phone", "email"],
}

SUPPLIER_UPSERT = {
    "id": "supplier_id",
    "keys": {"supplier_name": "name"},
    "attrs": {"supplier_contact": "contact", "supplier_email": "email", "supplier_phone": "phone",
              "supplier_address": "address", "supplier_city": "city",
              "supplier_country": "country"},
    "order": ["supplier_id", "name", "contact", "email", "phone", "address", "city", "country"],
}


def _max_key(df: DataFrame, key: str) -> int:
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def lowest_key_per_natural_key(dim: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """For each non-null natural key of a dimension, its lowest generated key."""
    present = dim
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def upsert_dimension(staged: DataFrame, current: DataFrame, spec: dict) -> DataFrame:
    """Merge the entities of staged sales into a dimension, keeping its keys.

    Each natural key seen in staged sales takes the attributes of its lowest-id staged
    row. A key already in the dimension updates its lowest-keyed row; a new one gets
    the next free key, in ascending natural-key order. `change` tells what happened
    to each row: 'inserted', 'updated' or 'unchanged'.
    """
    id_col, keys, attrs = spec["id"], list(spec["keys"].values()), list(spec["attrs"].values())
    src = staged
    for k in spec["keys"]:
        src = src.where(F.col(k).isNotNull())
    incoming = first_row_by(src, list(spec["keys"]), "id", list(spec["attrs"])).select(
        *[F.col(s).alias(t) for s, t in {**spec["keys"], **spec["attrs"]}.items()]
    )
    targets = lowest_key_per_natural_key(current, id_col, keys)
    matched = lookup(incoming, targets, keys, "left")
    updates = matched.where(F.col(id_col).isNotNull()).select(
        id_col, F.lit(True).alias("_hit"), *[F.col(a).alias(f"_new_{a}") for a in attrs]
    )
    fresh = matched.where(F.col(id_col).isNull()).drop(id_col)
    inserted = dense_index(fresh, keys, id_col, start=_max_key(current, id_col) + 1).withColumn(
        "change", F.lit("inserted")
    )
    merged = lookup(current.select(*spec["order"]), updates, [id_col], "left")
    hit = F.col("_hit").isNotNull()
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"_new_{a}"))
    kept = merged.select(
        id_col,
        *keys,
        *[F.when(hit, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.when(hit & differs, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"),
    )
    return kept.select(*spec["order"], "change").unionByName(
        inserted.select(*spec["order"], "change")
    )


def dim_store_upsert(staged: DataFrame, wh_store: DataFrame) -> DataFrame:
    """The warehouse store dimension with the stores of staged sales merged in."""
    return upsert_dimension(staged, wh_store, STORE_UPSERT)


def dim_supplier_upsert(staged: DataFrame, wh_supplier: DataFrame) -> DataFrame:
    """The warehouse supplier dimension with the suppliers of staged sales merged in."""
    return upsert_dimension(staged, wh_supplier, SUPPLIER_UPSERT)


def number_new_sales(records: DataFrame, first_id: int) -> DataFrame:
    """Give landing records staged row ids first_id, first_id+1, ... in load order.

    Load order is arrival time, then file name, then record number, which is total
    because file names are unique.
    """
    return dense_index(records, ["arrived_at", "file_name", "record_no"], "id", start=first_id)


def next_staged_id(staged: DataFrame) -> int:
    return _max_key(staged, "id") + 1


def fact_sales_incremental(
    new_sales: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame
) -> DataFrame:
    """Fact rows for numbered new sales, keyed against the existing warehouse dimensions.

    `new_sales` holds landing records with their new staged `id`. A store or supplier
    key is the lowest warehouse key with exactly that natural key; a null or unknown
    natural key leaves it null.
    """
    stores = lowest_key_per_natural_key(wh_store, "store_id", ["name", "city"]).select(
        F.col("name").alias("store_name"), F.col("city").alias("store_city"), "store_id"
    )
    suppliers = lowest_key_per_natural_key(wh_supplier, "supplier_id", ["name"]).select(
        F.col("name").alias("supplier_name"), "supplier_id"
    )
    keyed = lookup(new_sales, stores, ["store_name", "store_city"], "left")
    keyed = lookup(keyed, suppliers, ["supplier_name"], "left")
    return keyed.select(
        F.col("id").alias("sale_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        F.col("store_id").cast("bigint"),
        F.col("supplier_id").cast("bigint"),
        "sale_date",
        F.col("sale_quantity").alias("quantity"),
        money("sale_total_price", "sale total").alias("total_price"),
        money("product_price", "unit price").alias("unit_price"),
        "file_name",
        "record_no",
    )


def _upsert_sql(spec: dict, table: str) -> str:
    """Reference SQL (DuckDB) of `upsert_dimension` for one dimension spec."""
    id_col = spec["id"]
    src_keys, keys = list(spec["keys"]), list(spec["keys"].values())
    attrs = list(spec["attrs"].values())
    renames = ", ".join(f"{s} AS {t}" for s, t in {**spec["keys"], **spec["attrs"]}.items())
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in src_keys)
    on = " AND ".join(f"t.{k} = i.{k}" for k in keys)
    hit = "m._hit IS NOT NULL"
    new_vals = ", ".join(f"CASE WHEN {hit} THEN m.{a} ELSE w.{a} END AS {a}" for a in attrs)
    differs = " OR ".join(f"w.{a} IS DISTINCT FROM m.{a}" for a in attrs)
    order = ", ".join(spec["order"])
    return f"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(src_keys)} ORDER BY id) AS rn
                 FROM staged_sales WHERE {not_null}) WHERE rn = 1),
incoming AS (SELECT {renames} FROM firsts),
targets AS (
  SELECT {", ".join(keys)}, min({id_col}) AS {id_col} FROM {table}
  WHERE {" AND ".join(f"{k} IS NOT NULL" for k in keys)} GROUP BY {", ".join(keys)}),
matched AS (SELECT t.{id_col}, TRUE AS _hit, i.* FROM incoming i JOIN targets t ON {on}),
kept AS (
  SELECT w.{id_col}, {", ".join(f"w.{k}" for k in keys)}, {new_vals},
         CASE WHEN {hit} AND ({differs}) THEN 'updated' ELSE 'unchanged' END AS change
  FROM {table} w LEFT JOIN matched m ON w.{id_col} = m.{id_col}),
inserted AS (
  SELECT CAST((SELECT max({id_col}) FROM {table})
              + row_number() OVER (ORDER BY {", ".join(f"i.{k}" for k in keys)}) AS BIGINT) AS {id_col},
         i.*, 'inserted' AS change
  FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE {on}))
SELECT {order}, change FROM kept
UNION ALL
SELECT {order}, change FROM inserted
"""


DIM_STORE_UPSERT_SQL = _upsert_sql(STORE_UPSERT, "wh_store")
DIM_SUPPLIER_UPSERT_SQL = _upsert_sql(SUPPLIER_UPSERT, "wh_supplier")
