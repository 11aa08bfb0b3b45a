"""Which published figures differ between two runs of the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What tells the rows of each report apart.
GROUPS = {
    "report_top10_products": ["product_id"],
    "report_revenue_by_category": ["category"],
    "report_top10_customers": ["customer_id"],
    "report_customers_by_country": ["country"],
    "report_monthly_trends": ["year", "month"],
    "report_quarterly_avg_order": ["year", "quarter"],
    "report_top5_stores": ["store_name", "city"],
    "report_top5_suppliers": ["supplier_name"],
    "report_rating_vs_sales": ["rating_bucket"],
}
# Every build of the star numbers these anew.
RENUMBERED = {"store_id", "supplier_id"}


def _figures(reports: dict[str, DataFrame]) -> DataFrame:
    """All rows of all reports in one shape: their group, their revenue and all figures as text."""

    def one(name: str, report: DataFrame) -> DataFrame:
        groups = [
            F.col(c) if isinstance(report.schema[c].dataType, T.StringType) else F.col(c).cast("bigint").cast("string")
            for c in GROUPS[name]
        ]
        revenue = "total_spent" if "total_spent" in report.columns else "total_revenue"
        return report.select(
            F.lit(name).alias("report_name"), groups[0].alias("group_1"),
            (groups[1] if len(groups) > 1 else F.lit(None).cast("string")).alias("group_2"),
            F.struct(
                F.to_json(F.struct(*[c for c in report.columns if c not in RENUMBERED])).alias("figures"),
                F.col(revenue).alias("revenue"),
            ).alias("row"),
        )

    return reduce(DataFrame.unionByName, [one(name, report) for name, report in reports.items()])


def report_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Report rows that were added, removed or changed, with their revenue on both sides.

    Both arguments hold the reports by name. Rows that are equal in all figures are left
    out. A row that drops out of a top list is removed.
    """
    sides = _figures(before).withColumn("now", F.lit(False)).unionByName(_figures(after).withColumn("now", F.lit(True)))
    keys = ["report_name", "group_1", "group_2"]
    pairs = sides.groupBy(*keys).agg(
        F.max(F.when(~F.col("now"), F.col("row"))).alias("old"), F.max(F.when(F.col("now"), F.col("row"))).alias("new")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.where(~F.col("old.figures").eqNullSafe(F.col("new.figures"))).select(
        *keys, change.alias("change"), F.col("old.revenue").alias("revenue_before"), F.col("new.revenue").alias("revenue_after")
    )
