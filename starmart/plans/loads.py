"""Loads of landing files into a versioned warehouse, each file once.

Every load is one change of the warehouse: new rows, logs and counters become visible
together or not at all. Files are known by name. The warehouse keeps the last row id it
handed out, so ids stay unique however the source of staged sales grows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import utc_date
from starmart.operators.keys import dense_index, lookup
from starmart.plans.landing_jobs import ParsedLanding, parse_landing
from starmart.plans.quality import require_no_violations, unique_key_violations
from starmart.plans.warehouse import dim_store_upsert, dim_supplier_upsert, fact_sales_incremental, number_new_sales
from starmart.schema import STAGED_SCHEMA
from starmart.sinks.warehouse import Change, Warehouse
from starmart.sources.landing import record_text

STAGED = "staged_sales"
FACT = "fact_sales"
# One row for each file that was loaded or rejected.
FILE_LOG = "landing_log"
QUARANTINE = "landing_quarantine"
# What each file brought, once its sales are in the fact.
LOAD_LOG = "load_log"
# The tables whose earlier states can be brought back, and the note that names a state.
RESTORABLE = [STAGED, "wh_store", "wh_supplier", FACT]
MONTH = "last month loaded"

STAGED_NAMES = STAGED_SCHEMA.fieldNames()
LAST_ID, LAST_SOURCE_ID, LAST_KEYED_ID = "last staged id", "last staged id of the source", "last staged id in the fact"


def add_source_rows(change: Change, staged: DataFrame) -> None:
    """Store the rows of the staged source that came since the last load.

    They keep their ids unless one of these has been handed out to a landing record since;
    then all of them are numbered anew, in their own order, after the last id.
    """
    last, seen = change.notes.get(LAST_ID, 0), change.notes.get(LAST_SOURCE_ID)
    new = staged if seen is None else staged.where(F.col("id") > seen)
    low, high = new.agg(F.min("id"), F.max("id")).first()
    if low is None and STAGED in change:
        return
    rows = new.select(*STAGED_NAMES, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("record_no"))
    taken = low is not None and seen is not None and low <= last
    if taken:
        rows = dense_index(rows.withColumnRenamed("id", "source_id"), ["source_id"], "id", start=last + 1)
    before = change.rows(STAGED)
    stored = change.append(STAGED, rows.select(*STAGED_NAMES, "file_name", "record_no"))
    require_no_violations(unique_key_violations(stored, STAGED, "id"), "staged row id")
    change.notes[LAST_ID] = last + change.rows(STAGED) - before if taken else int(high or 0)
    change.notes[LAST_SOURCE_ID] = int(high or 0)


def _unknown(change: Change, landing: DataFrame, log: str) -> DataFrame:
    return lookup(landing, change.read(log).select("file_name"), ["file_name"], "left_anti") if log in change else landing


def quarantine(change: Change, landing: DataFrame, parsed: ParsedLanding) -> None:
    """Set rejected files aside with their text and their first bad record as it stands there."""
    rejected = _unknown(change, parsed.rejected, QUARANTINE)
    # Few files are rejected; their names are joined with the bodies, not the other way round.
    found = lookup(landing.select("file_name", "body"), rejected, ["file_name"], "inner")
    change.append(QUARANTINE, found.select(
        "file_name", "arrived_at", "record_no", "reason", record_text(F.col("body"), F.col("record_no")).alias("record_text"), "body",
    ))


def append_landing(change: Change, staged: DataFrame, landing: DataFrame) -> None:
    """Append the records of accepted files not seen before to the stored staged table."""
    add_source_rows(change, staged)
    new = _unknown(change, landing, FILE_LOG)
    if FILE_LOG in change and new.isEmpty():
        return
    parsed = parse_landing(new)
    quarantine(change, new, parsed)
    last = change.notes[LAST_ID]
    rows = number_new_sales(parsed.accepted, last + 1).select(*STAGED_NAMES, "file_name", "record_no")
    before = change.rows(STAGED)
    require_no_violations(unique_key_violations(change.append(STAGED, rows), STAGED, "id"), "staged row id")
    change.notes[LAST_ID] = last + change.rows(STAGED) - before
    change.append(FILE_LOG, parsed.files.select("file_name", "arrived_at", "accepted"))


def staged_append(warehouse: Warehouse, staged: DataFrame, landing: DataFrame) -> DataFrame:
    """The stored staged table after loading the landing files that are new.

    The first load stores the staged source; later ones add what is new in it and the
    records of new accepted files, numbered after the last id by arrival, file name and
    record number. A body delivered again under a new name loads again. Running again, or
    after a stop at any point, gives the same table.
    """
    change = warehouse.change()
    append_landing(change, staged, landing)
    change.commit()
    return warehouse.read(STAGED).select(*STAGED_NAMES)


def file_quarantine(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """All rejected landing files so far; files set aside before stay as they are."""
    change = warehouse.change()
    new = _unknown(change, landing, QUARANTINE)
    quarantine(change, new, parse_landing(new))
    change.commit()
    return warehouse.read(QUARANTINE)


def _unkeyed(change: Change) -> DataFrame:
    """Landing records that are not in the fact yet; ids rise, so files without any are skipped."""
    last = change.notes.get(LAST_KEYED_ID, 0)
    change.notes[LAST_KEYED_ID] = change.notes[LAST_ID]
    return change.read(STAGED).where(F.col("file_name").isNotNull() & (F.col("id") > last))


def append_facts(
    warehouse: Warehouse, staged: DataFrame, landing: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame
) -> DataFrame:
    """The stored fact of all landed sales, after adding those of new files.

    Sales are keyed against the given dimensions when they are added, and stay so.
    """
    change = warehouse.change()
    append_landing(change, staged, landing)
    change.append(FACT, fact_sales_incremental(_unkeyed(change), wh_store, wh_supplier))
    change.commit()
    return warehouse.read(FACT)


def _first_seen(records: DataFrame, order: DataFrame, keys: dict[str, str], known: DataFrame, name: str) -> DataFrame:
    """Per file, how many distinct keys neither the dimension nor an earlier file holds."""
    held = records.dropna(subset=list(keys)).select("file_name", *[F.col(a).alias(b) for a, b in keys.items()]).distinct()
    first = held.join(order, "file_name").groupBy(*keys.values()).agg(F.min(F.struct("arrived_at", "file_name")).alias("first"))
    new = lookup(first, known.select(*keys.values()).distinct(), list(keys.values()), "left_anti")
    return new.groupBy(F.col("first.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias(name))


def warehouse_load(
    warehouse: Warehouse, staged: DataFrame, landing: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame,
    notes: dict[str, str] | None = None,
) -> DataFrame:
    """Bring new landing files into the staged table, both dimensions and the fact at once.

    The given dimensions are those before the first load; from then on the stored ones
    count. Returns one row for each file seen so far: whether it was accepted, and if so
    its sales, their revenue, the stores and suppliers it was the first to name, and its
    sales without a key for either. All tables change together or not at all; `notes` are
    kept with their new version.
    """
    change = warehouse.change()
    change.notes.update(notes or {})
    append_landing(change, staged, landing)
    for name, table in (("wh_store", wh_store), ("wh_supplier", wh_supplier)):
        if name not in change:
            change.replace(name, table)
    new_files = _unknown(change, change.read(FILE_LOG), LOAD_LOG)
    if LOAD_LOG not in change or not new_files.isEmpty():
        records = _unkeyed(change)
        before = {name: change.read(name) for name in ("wh_store", "wh_supplier")}
        stores = change.replace("wh_store", dim_store_upsert(records, before["wh_store"]).drop("change"))
        suppliers = change.replace("wh_supplier", dim_supplier_upsert(records, before["wh_supplier"]).drop("change"))
        fact = change.append(FACT, fact_sales_incremental(records, stores, suppliers))
        for table, name, key in ((stores, "wh_store", "store_id"), (suppliers, "wh_supplier", "supplier_id"), (fact, FACT, "sale_id")):
            require_no_violations(unique_key_violations(table, name, key), f"{name} key")
        sums = fact.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("sales"), F.sum("total_price").cast("decimal(22,2)").alias("revenue"),
            F.count_if(F.col("store_id").isNull()).alias("without_store"),
            F.count_if(F.col("supplier_id").isNull()).alias("without_supplier"),
        )
        counted = new_files.join(sums, "file_name", "left")
        for keys, known, name in (
            ({"store_name": "name", "store_city": "city"}, before["wh_store"], "new_stores"),
            ({"supplier_name": "name"}, before["wh_supplier"], "new_suppliers"),
        ):
            counted = counted.join(_first_seen(records, new_files, keys, known, name), "file_name", "left")
        change.append(LOAD_LOG, counted.select(
            "file_name", "arrived_at", "accepted",
            *[
                F.col(c) if c == "revenue" else F.when(F.col("accepted"), F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
                for c in ("sales", "revenue", "new_stores", "new_suppliers", "without_store", "without_supplier")
            ],
        ))
    change.commit()
    return warehouse.read(LOAD_LOG)


# ---------------------------------------------------------------- loads by month, and back

def monthly_states(warehouse: Warehouse) -> dict[str | None, int]:
    """The latest version that holds each month's state; None is the state before any load."""
    notes = {number: warehouse.version(number)["notes"] for number in warehouse.versions()}
    return {n[MONTH]: number for number, n in notes.items() if MONTH in n}


def _arrival_month() -> Column:
    return F.trunc(utc_date("arrived_at"), "month")


def _months(landing: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in landing.select(_arrival_month()).distinct().collect())


def load_by_month(
    warehouse: Warehouse, staged: DataFrame, landing: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame
) -> None:
    """Load the landing files month by month of their arrival, each month as one state.

    The given tables with an empty fact are the first state. Months that the tables hold
    already are skipped; those undone by `restore_months` are loaded again, with the same
    row ids and keys as before.
    """
    if MONTH not in warehouse.version()["notes"]:
        change = warehouse.change()
        add_source_rows(change, staged)
        stores, suppliers = change.replace("wh_store", wh_store), change.replace("wh_supplier", wh_supplier)
        change.replace(FACT, fact_sales_incremental(_unkeyed(change), stores, suppliers))
        change.notes[MONTH] = None
        change.commit()
    last = warehouse.version()["notes"][MONTH] or ""
    for month in _months(landing):
        if month.isoformat() > last:
            arrived = landing.where(_arrival_month() <= F.lit(month))
            warehouse_load(warehouse, staged, arrived, wh_store, wh_supplier, {MONTH: month.isoformat()})


def restore_months(warehouse: Warehouse, runs: int = 1) -> None:
    """Put all tables back to how they stood before the last `runs` monthly loads."""
    states = monthly_states(warehouse)
    order = sorted(states, key=lambda month: month or "")
    target = order[max(0, len(order) - 1 - runs)]
    if warehouse.version()["notes"][MONTH] != target:
        warehouse.restore(states[target])


def undo_last_load(
    warehouse: Warehouse, staged: DataFrame, landing: DataFrame, wh_store: DataFrame, wh_supplier: DataFrame, runs: int = 1
) -> DataFrame:
    """Load all months that have no state yet, then go back by `runs` monthly loads.

    Returns the rows of every table in every state, counted in the stored tables, and
    whether that state is the restored one. Running again changes nothing.
    """
    if not {None, *(m.isoformat() for m in _months(landing))} <= set(monthly_states(warehouse)):
        load_by_month(warehouse, staged, landing, wh_store, wh_supplier)
    restore_months(warehouse, runs)
    current = warehouse.version()["notes"][MONTH]
    return reduce(DataFrame.unionByName, [
        warehouse.read(name, number).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(month).cast("date").alias("month"), F.lit(name).alias("table_name"), "row_count", F.lit(month == current).alias("is_current")
        )
        for month, number in monthly_states(warehouse).items() for name in RESTORABLE
    ])
