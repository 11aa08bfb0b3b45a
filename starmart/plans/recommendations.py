"""Products to recommend to each customer, learnt from what all customers bought.

Spark's alternating least squares gives every customer and product a short vector from the
matrix of purchases; their product is how well they suit each other.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.best_matches import best_matches
from starmart.session import materialize
from starmart.sinks.warehouse import Warehouse, fingerprint

RECOMMENDED = 5
# Few factors and strong shrinkage did best on purchases left out.
FACTORS, ROUNDS, SHRINKAGE, CONFIDENCE, SEED = 4, 8, 1.0, 1.0, 11


def purchases(staged: DataFrame) -> DataFrame:
    """(customer_id, product_id, times) of all products that customers bought."""
    bought = F.col("sale_customer_id").isNotNull() & F.col("sale_product_id").isNotNull() & (F.col("sale_quantity") > 0)
    return staged.where(bought).groupBy(
        F.col("sale_customer_id").alias("customer_id"), F.col("sale_product_id").alias("product_id")
    ).agg(F.count(F.lit(1)).cast("double").alias("times"))


def fit(bought: DataFrame) -> ALSModel:
    return ALS(
        rank=FACTORS, maxIter=ROUNDS, regParam=SHRINKAGE, alpha=CONFIDENCE, implicitPrefs=True, seed=SEED,
        userCol="customer_id", itemCol="product_id", ratingCol="times",
    ).fit(bought)


def recommend(bought: DataFrame, model: ALSModel | None, most: int = RECOMMENDED) -> DataFrame:
    """The `most` best products for every customer that they have not bought.

    Whoever bought n products finds enough new ones among their n + most best. Customers
    are taken in classes by n, each up to twice as large as the class before, so a few with
    very many purchases do not lengthen the lists of all others.
    """
    if model is None:
        return bought.select("customer_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    digits = F.length(F.bin(F.count(F.lit(1))))
    sizes = bought.groupBy(F.col("customer_id").alias("id")).agg((F.pow(F.lit(2), digits) - 1 + most).cast("long").alias("wanted"))
    listed = best_matches(model.userFactors.join(sizes, "id"), model.itemFactors).toDF("customer_id", "product_id", "score")
    new = listed.join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")


def quality(bought: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """How often a purchase left out is among the recommendations learnt from the others.

    One product of every customer with several is left out, chosen by hash. The share for
    the best-selling products is that of recommending the same ones to everybody.
    """
    pick = F.xxhash64("customer_id", "product_id")
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.min_by("product_id", pick).alias("product_id"))
    left_out = materialize(sizes.where("n > 1").select("customer_id", "product_id"))
    rest = materialize(bought.join(left_out, ["customer_id", "product_id"], "left_anti"))
    hits = recommend(rest, fit(rest), most).join(left_out, ["customer_id", "product_id"]).count() if not rest.isEmpty() else 0
    sellers = rest.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(most)
    popular = left_out.join(F.broadcast(sellers), "product_id").count()
    total = left_out.count()
    rows = [("recommendations", total, hits), ("best-selling products", total, popular)]
    return bought.sparkSession.createDataFrame(rows, "method string, left_out bigint, hits bigint").withColumn(
        "hit_rate", F.expr("try_divide(hits, left_out)")
    )


def product_recommendations(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Store the recommendations for all customers, and beside them their measured quality."""
    change, now = warehouse.change(), fingerprint(staged)
    if now is None or change.notes.get("sources of product_recommendations") != now:
        bought = materialize(purchases(staged))
        found = recommend(bought, fit(bought)) if not bought.isEmpty() else recommend(bought, None)
        change.replace("product_recommendations", found)
        change.replace("recommendation_quality", quality(bought))
        change.commit_derived("product_recommendations", now)
    return warehouse.read("product_recommendations")
