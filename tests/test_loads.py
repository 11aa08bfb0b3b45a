"""The warehouse load, store history, customer master and recommendations against plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from starmart.plans import history as H
from starmart.queries import landing_ingest, staged


def cents(x):
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


def store_versions(stores, updates):
    ids = {}
    for r in sorted(stores, key=lambda r: r.store_id):
        if None not in (r.name, r.city):
            ids.setdefault((r.name, r.city), r.store_id)
    records = {}
    for r in sorted(updates, key=lambda r: r.update_id):
        if None not in (r.name, r.city, r.updated_on):
            records[r.name, r.city, r.updated_on] = r
    last = max(r.store_id for r in stores)
    for key in sorted({k[:2] for k in records} - set(ids)):
        ids[key] = last = last + 1
    versions = {r.store_id: [[r, r.phone, r.email, None]] for r in stores}
    latest = {r.store_id: r for r in stores}
    for name, city, day in sorted(records, key=lambda k: k[2]):
        r, store = records[name, city, day], ids[name, city]
        history = versions.setdefault(store, [])
        if not history or (r.phone, r.email) != tuple(history[-1][1:3]):
            history.append([r, r.phone, r.email, day])
        latest[store] = r
    out = set()
    for store, history in versions.items():
        now = latest[store]
        for i, (_, phone, email, start) in enumerate(history):
            end = history[i + 1][3] if i + 1 < len(history) else None
            out.add((store, i + 1, now.name, now.location, now.city, now.state, now.country, phone, email, start, end, end is None))
    return out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_store_history(spark, request, folder):
    data = request.getfixturevalue(folder)
    stores, updates = (spark.read.parquet(f"{data}/{n}.parquet") for n in ("wh_store", "store_updates"))
    found = H.store_history(stores, updates).collect()
    assert {tuple(r) for r in found} == store_versions(stores.collect(), updates.collect()) and len(found) > stores.count()
