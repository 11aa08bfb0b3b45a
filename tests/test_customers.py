"""Entity resolution against a union-find over the same rows, and the component operator."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.queries import staged


def _brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        if email is None:
            continue
        addr = unicodedata.normalize("NFC", email).strip().lower()
        if not addr:
            continue
        if addr in owner:
            a, b = find(cid), find(owner[addr])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[addr] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        for cid in members:
            out[cid] = (min(members), len(members))
    return out


def test_long_chain_is_one_component(spark):
    n = 200
    edges = spark.range(1, n).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    nodes = spark.createDataFrame([(n + 5,)], "node long")
    comp = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert comp == {**{i: 1 for i in range(1, n + 1)}, n + 5: n + 5}
