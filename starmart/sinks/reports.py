"""Publishing reports: target column types and table definitions for a column store.

A report table is created from the report's own schema. Integer, floating, boolean,
text, date, timestamp and decimal columns map to the target's types; any other type
is refused rather than guessed. Columns are declared nullable unless they are counts,
which are never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Count columns of the reports: never null, whatever the data.
COUNT_COLUMNS = {"total_sales", "purchases_count", "customer_count", "total_orders",
                 "orders_count", "product_count"}

# Spark type -> target column type of the report store.
_SIMPLE_TYPES = [
    (T.ByteType, "Int8"),
    (T.ShortType, "Int16"),
    (T.IntegerType, "Int32"),
    (T.LongType, "Int64"),
    (T.FloatType, "Float32"),
    (T.DoubleType, "Float64"),
    (T.BooleanType, "Bool"),
    (T.StringType, "String"),
    (T.DateType, "Date"),
    (T.TimestampType, "DateTime"),
]


class UnsupportedType(TypeError):
    """A report column has a type the report store cannot hold."""


def target_type(dtype: T.DataType, column: str) -> str:
    """The report store's type for a column, wrapped as Nullable unless it is a count."""
    base = None
    if isinstance(dtype, T.DecimalType):
        base = f"Decimal({dtype.precision},{dtype.scale})"
    else:
        for spark_type, name in _SIMPLE_TYPES:
            if type(dtype) is spark_type:
                base = name
                break
    if base is None:
        raise UnsupportedType(f"column {column} has type {dtype.simpleString()}")
    return base if column in COUNT_COLUMNS else f"Nullable({base})"


def report_columns(name: str, schema: T.StructType) -> list[tuple[str, str, int, str]]:
    """(report, column, position from 1, target type) for every column of a report."""
    return [(name, f.name, i, target_type(f.dataType, f.name))
            for i, f in enumerate(schema.fields, start=1)]


def report_schema_table(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    """The target column types of every report, from the reports' schemas (no data is read)."""
    rows = [r for name, df in reports.items() for r in report_columns(name, df.schema)]
    return spark.createDataFrame(
        rows, "report_name string, column_name string, position int, target_type string"
    )


def create_table_sql(table: str, schema: T.StructType, database: str = "default") -> str:
    """CREATE TABLE IF NOT EXISTS text for a report in the column store (MergeTree, no sort key)."""
    if "." not in table:
        table = f"{database}.{table}"
    cols = ",\n  ".join(f"`{f.name}` {target_type(f.dataType, f.name)}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {table} (\n  {cols}\n) ENGINE = MergeTree ORDER BY tuple()"
