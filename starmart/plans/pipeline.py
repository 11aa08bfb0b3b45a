"""End-to-end jobs: staged sales to the star, star to reports, landing files to everything.

Every job stores its tables in a versioned warehouse and commits them together, after
they are written and checked. A job that fails leaves the tables of the run before it.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.plans import star as S
from starmart.plans.loads import STAGED, STAGED_NAMES, append_landing
from starmart.plans.quality import require_no_violations
from starmart.session import materialize, table_path
from starmart.sinks.reports import report_columns
from starmart.sinks.warehouse import Change, Warehouse, fingerprint

STAR_TABLES = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier",
               "dim_date", "fact_sales"]

DIMENSION_KEYS = {
    "dim_customer": "customer_id", "dim_seller": "seller_id", "dim_product": "product_id",
    "dim_store": "store_id", "dim_supplier": "supplier_id", "dim_date": "date_id",
}


def row_counts(spark: SparkSession, counts: dict[str, int], name_col: str) -> DataFrame:
    """One row per table. Rows given as a list would start a Python worker on every core."""
    rows = [F.struct(F.lit(name).alias(name_col), F.lit(n).cast("bigint").alias("row_count")) for name, n in counts.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- star

def validate_star(tables: dict[str, DataFrame]) -> None:
    """Fail when a dimension key is null or repeated, a date repeats, or a fact key dangles.

    The fact is read once: its six keys are reduced together to their distinct values, and
    only those meet the dimensions.
    """
    keys = None
    for dim, key in [*DIMENSION_KEYS.items(), ("dim_date", "full_date")]:
        column = F.unix_date(key) if key == "full_date" else F.col(key)
        part = tables[dim].select(F.lit(key).alias("key_name"), column.cast("long").alias("key_value"))
        keys = part if keys is None else keys.unionByName(part)
    counts = materialize(keys.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("rows")))
    missing = F.col("key_value").isNull() & (F.col("key_name") != "full_date")  # sales may lack a date
    require_no_violations(counts.where((F.col("rows") > 1) | missing), "dimension keys")
    names = list(DIMENSION_KEYS.values())
    used = tables["fact_sales"].select(*[F.col(k).cast("long") for k in names]).unpivot([], names, "key_name", "key_value")
    used = used.where(F.col("key_value").isNotNull()).distinct()
    require_no_violations(used.join(counts, ["key_name", "key_value"], "left_anti"), "keys of fact_sales without a dimension row")


def _store_star(change: Change, staged: DataFrame) -> None:
    """Store and check the seven tables, dimensions first; the fact looks up stored keys."""
    builders = {"dim_customer": S.dim_customer, "dim_seller": S.dim_seller, "dim_product": S.dim_product,
                "dim_store": S.dim_store, "dim_supplier": S.dim_supplier, "dim_date": S.dim_date}
    stored = change.replace_all({name: partial(build, staged) for name, build in builders.items()})
    fact = S.fact_sales(staged, stored["dim_store"], stored["dim_supplier"], stored["dim_date"])
    stored["fact_sales"] = change.replace("fact_sales", fact)
    validate_star(stored)


def build_star(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build, check and store the seven star tables; one row count per stored table."""
    change = warehouse.change()
    _store_star(change, staged)
    change.commit_derived("the star", fingerprint(staged))
    return row_counts(staged.sparkSession, {n: change.rows(n) for n in STAR_TABLES}, "table_name")


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The tables of the last build that finished."""
    return {name: warehouse.read(name) for name in STAR_TABLES}


def current_star(staged: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """The stored star of `staged`, built first unless it is there already."""
    now = fingerprint(staged)
    if now is None or warehouse.version()["notes"].get("sources of the star") != now:
        build_star(staged, warehouse)
    return read_star(warehouse)


# ---------------------------------------------------------------- reports

def _store_reports(change: Change, star: dict[str, DataFrame]) -> None:
    """Compute the nine reports from totals that one pass over the fact gives."""
    totals = materialize(R.totals_by_each_key(star["fact_sales"], sorted({r.fact_key for r in R.REPORTS.values()})))
    reports = {name: R.build_report(name, {**star, "fact_sales": totals}) for name in R.REPORT_NAMES}
    for name, df in reports.items():  # a type that the report store lacks fails before anything is written
        report_columns(name, df.schema)
    change.replace_all({name: lambda df=df: df for name, df in reports.items()})


def build_reports(star: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Compute the nine reports over the star and store each under its name."""
    change = warehouse.change()
    _store_reports(change, star)
    change.commit_derived("the reports")
    return row_counts(warehouse.spark, {n: change.rows(n) for n in R.REPORT_NAMES}, "report_name")


# ---------------------------------------------------------------- everything

def warehouse_folder(base: str, source: str) -> str:
    """A folder under `base` for one source location."""
    return table_path(base, hashlib.sha1(source.encode("utf-8")).hexdigest()[:12])


def csv_to_reports(staged: DataFrame, landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append landing files, rebuild the star over the result, publish the nine reports.

    Every step commits its own version and raises on failure, so no later step runs after
    one fails. A star or report is built again only if the table behind it has changed.
    Returns the row count of every stored table.
    """
    change = warehouse.change()
    append_landing(change, staged, landing)
    change.commit()
    for source, last, store in ((STAGED, STAR_TABLES[-1], _store_star), (STAR_TABLES[-1], R.REPORT_NAMES[-1], _store_reports)):
        change = warehouse.change()
        now = change.record["tables"][source]["parts"]
        if last not in change or change.notes.get(f"{source} behind {last}") != now:
            store(change, change.read(STAGED).select(*STAGED_NAMES) if source == STAGED else read_star(warehouse))
            change.notes[f"{source} behind {last}"] = now
            change.commit()
    return row_counts(warehouse.spark, {n: change.rows(n) for n in [STAGED, *STAR_TABLES, *R.REPORT_NAMES]}, "table_name")
