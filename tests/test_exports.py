"""Exported files load again without loss; exported sales single nobody out."""

from __future__ import annotations

import hashlib
import hmac
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans import exports as X
from starmart.plans.landing_jobs import landing_ingest, parse_landing
from starmart.queries import staged
from starmart.schema import STAGED_COLUMNS, STAGED_SCHEMA
from starmart.sources.folders import read_landing_folder


def _reloaded(spark, folder):
    return landing_ingest(parse_landing(read_landing_folder(spark, folder)))


@pytest.mark.parametrize("table", ["tiny", "odd"])
def test_exported_files_load_again_without_loss(spark, request, workdir, table):
    sales = staged(spark, request.getfixturevalue(table))
    files = X.export_staged_csv(sales, f"{workdir}/out", 300).orderBy("file_name").collect()
    count = sales.count()
    assert [f.records for f in files] == [300] * (count // 300) + [count % 300] * (count % 300 > 0)
    assert [f.first_id for f in files] == sorted(f.first_id for f in files)
    back = _reloaded(spark, f"{workdir}/out")
    assert Counter(map(tuple, back.select(*STAGED_COLUMNS).collect())) == Counter(map(tuple, sales.select(*STAGED_COLUMNS).collect()))
    numbers = {f: sorted(r.id_csv for r in rows) for f, rows in _by_file(back).items()}
    assert numbers == {f.file_name: list(range(1, f.records + 1)) for f in files}


def _by_file(rows):
    found = {}
    for r in rows.select("file_name", "id_csv").collect():
        found.setdefault(r.file_name, []).append(r)
    return found


def test_difficult_values_survive(spark, workdir):
    # Made-up values: quotes, separators, line ends, spaces, accents in two forms, tiny and huge amounts.
    texts = ['say "hi"', "a,b", "x\r\ny\nz\r", "", None, "  padded ", "é", "é", '"', " ﻿", "\\N"]
    amounts = ["0", "0.000000000000000001", "-0.000000100000000000", "99999999999999999999.999999999999999999", "-12.5", None]
    columns = [f"CAST({'NULL' if f.name != 'id' else 'id'} AS {f.dataType.simpleString()}) AS {f.name}" for f in STAGED_SCHEMA]
    rows = spark.createDataFrame(
        [(i, t, amounts[i % len(amounts)]) for i, t in enumerate(texts)], "id long, t string, d string"
    )
    sales = rows.selectExpr(*columns, "t", "d").withColumns(
        {"customer_first_name": F.col("t"), "supplier_country": F.col("t"), "product_price": F.col("d").cast("decimal(38,18)")}
    ).drop("t", "d")
    X.export_staged_csv(sales, f"{workdir}/out", 4)
    back = _reloaded(spark, f"{workdir}/out").select(*STAGED_COLUMNS).collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, sales.select(*STAGED_COLUMNS).collect()))


def test_no_sales_give_no_files(spark, tiny, workdir):
    assert X.export_staged_csv(staged(spark, tiny).where("false"), f"{workdir}/out").count() == 0


def _safe_persons(persons, least):
    """{person: traits} by the same three rounds over all persons in plain Python."""
    shown = {p: list(traits) for p, traits in persons.items()}
    for i in range(3):
        sharing = Counter(map(tuple, shown.values()))
        for traits in shown.values():
            if sharing[tuple(traits)] < least:
                traits[i] = None
    sharing = Counter(map(tuple, shown.values()))
    return {p: tuple(t) for p, t in shown.items() if sharing[tuple(t)] >= least}
