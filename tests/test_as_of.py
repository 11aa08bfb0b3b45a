"""Sales tied to the versions of their day, monthly loads taken back, and changed report figures."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import history as H
from starmart.plans.report_changes import report_changes
from starmart.queries import read_table, staged

START = dt.date.min


def last_version(versions, day):
    """Of (valid_from, version, ...) the one with the highest version that began by the day."""
    known = [v for v in versions if day is not None and (v[0] or START) <= day]
    return max(known, key=lambda v: v[1]) if known else (None, None, None)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_sales_as_of_their_day(spark, request, folder):
    data = request.getfixturevalue(folder)
    sales = staged(spark, data)
    customers = H.dim_customer_scd2(sales)
    stores = H.store_history(read_table(spark, data, "wh_store"), read_table(spark, data, "store_updates"))
    of_customer, of_store, ids = {}, {}, {}
    for r in customers.collect():
        of_customer.setdefault(r.customer_id, []).append((r.valid_from, r.version, r.country))
    for r in stores.collect():
        of_store.setdefault(r.store_id, []).append((r.valid_from, r.version))
        if None not in (r.name, r.city):
            ids[r.name, r.city] = min(r.store_id, ids.get((r.name, r.city), r.store_id))
    expected = []
    for r in sales.collect():
        store = ids.get((r.store_name, r.store_city))
        _, version, country = last_version(of_customer.get(r.sale_customer_id, []), r.sale_date)
        expected.append((r.id, r.sale_date, r.sale_customer_id, version, country, store,
                         last_version(of_store.get(store, []), r.sale_date)[1], r.sale_product_id, r.sale_quantity))
    found = H.fact_sales_as_of(sales, customers, stores).collect()
    assert sorted(tuple(r)[:9] for r in found) == sorted(expected, key=lambda r: r[0])


def test_changed_figures(spark):
    """All figures are made up for the test."""

    def reports(countries, stores):
        return {
            "report_customers_by_country": spark.createDataFrame(countries, "country string, customer_count long, total_revenue double, avg_check double"),
            "report_top5_stores": spark.createDataFrame(stores, "store_id long, store_name string, city string, total_revenue double"),
        }

    before = reports([("Chad", 1, 5.0, 5.0), (None, 2, 6.0, 3.0), ("Peru", 1, 1.0, 1.0)], [(1, "Paws", "Lima", 9.0), (2, "Paws", None, 8.0)])
    after = reports([("Chad", 1, 5.0, 5.0), (None, 3, 6.0, 2.0), ("Cuba", 1, None, None)], [(7, "Paws", "Lima", 9.0), (2, "Paws", "Rome", 8.0)])
    assert {tuple(r) for r in report_changes(before, after).collect()} == {
        ("report_customers_by_country", None, None, "changed", 6.0, 6.0),
        ("report_customers_by_country", "Peru", None, "removed", 1.0, None),
        ("report_customers_by_country", "Cuba", None, "added", None, None),
        ("report_top5_stores", "Paws", None, "removed", 8.0, None),
        ("report_top5_stores", "Paws", "Rome", "added", None, 8.0),
    }
