"""Command line: run a warehouse job over a folder of input tables.

    python -m starmart build_star --input /data/sales --warehouse /wh
    python -m starmart build_reports --input /data/sales --warehouse /wh
    python -m starmart staged_append --input /data/sales --warehouse /wh
    python -m starmart csv_to_reports --input /data/sales --warehouse /wh

The input folder holds staged_sales.parquet and landing_files.parquet. Row counts of
the stored tables are printed. Spark settings come from spark-submit or the
environment; the checkpoint folder must be shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart.plans import loads as L
from starmart.plans import pipeline as P
from starmart.session import with_scale_settings, table_path
from starmart.sinks.warehouse import Warehouse

JOBS = ["build_star", "build_reports", "staged_append", "csv_to_reports"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description="Run a retail warehouse job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="folder with the input Parquet tables")
    parser.add_argument("--warehouse", required=True, help="folder where tables are stored")
    args = parser.parse_args(argv)

    spark = with_scale_settings(SparkSession.builder.appName(f"starmart-{args.job}")).getOrCreate()
    staged = spark.read.parquet(table_path(args.input, "staged_sales.parquet"))
    landing = spark.read.parquet(table_path(args.input, "landing_files.parquet"))
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "build_star":
        out = P.build_star(staged, warehouse)
    elif args.job == "build_reports":
        out = P.build_reports(P.read_star(warehouse), warehouse)
    elif args.job == "staged_append":
        L.staged_append(warehouse, staged, landing)
        out = P.row_counts(spark, {"staged_sales": warehouse.rows()["staged_sales"]}, "table_name")
    else:
        out = P.csv_to_reports(staged, landing, warehouse)
    out.show(truncate=False)


if __name__ == "__main__":
    main()
