"""Dimension upserts, the incremental fact and the report schema against plain Python."""

from __future__ import annotations

import pytest
from starmart.plans.warehouse import dim_store_upsert, dim_supplier_upsert
from starmart.queries import (
    _wh,
    landing_ingest,
    publish_report_schema,
    staged,
)
from starmart.sinks.reports import UnsupportedType, create_table_sql, target_type
from pyspark.sql import types as T

STORE_ATTRS = ["location", "state", "country", "phone", "email"]


def _expected_store_upsert(staged_rows, wh_rows):
    first = {}
    for r in sorted(staged_rows, key=lambda r: r["id"]):
        key = (r["store_name"], r["store_city"])
        if None in key or key in first:
            continue
        first[key] = {a: r[f"store_{a}"] for a in STORE_ATTRS}
    lowest = {}
    for r in wh_rows:
        key = (r["name"], r["city"])
        if None not in key and (key not in lowest or r["store_id"] < lowest[key]):
            lowest[key] = r["store_id"]
    out = {}
    for r in wh_rows:
        row = dict(r)
        key = (r["name"], r["city"])
        row["change"] = "unchanged"
        if None not in key and lowest.get(key) == r["store_id"] and key in first:
            new = first[key]
            if any(new[a] != r[a] for a in STORE_ATTRS):
                row["change"] = "updated"
            row.update(new)
        out[r["store_id"]] = row
    next_id = max(r["store_id"] for r in wh_rows) + 1
    for key in sorted(k for k in first if k not in lowest):
        out[next_id] = {"store_id": next_id, "name": key[0], "city": key[1], **first[key],
                        "change": "inserted"}
        next_id += 1
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_store_upsert_matches_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    st, wh = staged(spark, data), _wh(spark, data, "wh_store")
    expected = _expected_store_upsert(
        [r.asDict() for r in st.select("id", "store_name", "store_city",
                                       *[f"store_{a}" for a in STORE_ATTRS]).collect()],
        [r.asDict() for r in wh.collect()],
    )
    got = {r.store_id: r.asDict() for r in dim_store_upsert(st, wh).collect()}
    assert got == expected
    assert {"inserted", "unchanged"} <= {r["change"] for r in got.values()}


def test_supplier_upsert_keeps_keys_and_reruns_clean(spark, small):
    st, wh = staged(spark, small), _wh(spark, small, "wh_supplier")
    merged = dim_supplier_upsert(st, wh)
    rows = merged.collect()
    ids = [r.supplier_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.supplier_id for r in wh.collect()} <= set(ids)
    again = dim_supplier_upsert(st, merged.drop("change")).collect()
    assert {r.change for r in again} == {"unchanged"}
    assert {r.supplier_id: r.asDict() for r in again} == {
        r.supplier_id: {**r.asDict(), "change": "unchanged"} for r in rows
    }


def test_report_schema_types(spark, tiny):
    rows = publish_report_schema(spark, tiny).collect()
    assert len({r.report_name for r in rows}) == 9
    by = {(r.report_name, r.column_name): r for r in rows}
    assert by[("report_revenue_by_category", "total_sales")].target_type == "Int64"
    assert by[("report_revenue_by_category", "total_revenue")].target_type == "Nullable(Float64)"
    assert by[("report_top10_products", "product_id")].target_type == "Nullable(Int32)"
    assert by[("report_top10_products", "product_id")].position == 1


def test_target_types_refuse_unknown():
    assert target_type(T.DecimalType(10, 2), "x") == "Nullable(Decimal(10,2))"
    assert target_type(T.ShortType(), "orders_count") == "Int16"
    with pytest.raises(UnsupportedType):
        target_type(T.ArrayType(T.IntegerType()), "x")
    ddl = create_table_sql("r", T.StructType([T.StructField("a", T.LongType())]))
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS default.r") and "`a` Nullable(Int64)" in ddl
