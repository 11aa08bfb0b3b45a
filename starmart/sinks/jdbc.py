"""Writing star tables and reports to relational databases over JDBC.

Star tables are refreshed in place: their rows are replaced by truncating, so the
table definition, keys and grants stay (optionally cascading to referencing tables,
where the database's Spark dialect supports it). Reports go to a column store whose
generic dialect cannot truncate safely, so the table is created if missing and
emptied with plain statements first, then appended to without transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sinks.reports import create_table_sql


def refresh_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                  cascade: bool = False) -> None:
    """Replace the rows of an existing table, keeping its definition."""
    writer = df.write.option("truncate", "true")
    if cascade:
        writer = writer.option("cascadeTruncate", "true")
    writer.jdbc(url, table, mode="overwrite", properties=properties)


def run_statements(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run DDL statements on the database from the Spark driver (a handful of small statements)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def publish_report(df: DataFrame, url: str, table: str, properties: dict[str, str],
                   database: str = "default") -> None:
    """Create the report table if missing, empty it, and append the report's rows."""
    name = table if "." in table else f"{database}.{table}"
    run_statements(df.sparkSession, url, properties,
                   [create_table_sql(name, df.schema), f"TRUNCATE TABLE {name}"])
    df.write.option("isolationLevel", "NONE").jdbc(url, name, mode="append", properties=properties)
