"""How likely each customer is to buy again soon, learnt from what customers did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize
from starmart.sinks.warehouse import Warehouse, fingerprint

WITHIN_DAYS = 90
# Purchases of the last 18 months describe a customer; four earlier days teach the outcomes.
HISTORY_DAYS, PAST_DAYS_LEARNT = 540, 4
# A class of customers counts as if it also held so many with the average outcome.
PRIOR_CUSTOMERS = 20.0


def _as_of(day: Column) -> Column:
    """A customer as known on `day`, and whether they bought in the time after it."""
    date = F.col("sale_date")
    recent = date.between(F.date_sub(day, HISTORY_DAYS - 1), day)
    later = date.between(F.date_add(day, 1), F.date_add(day, WITHIN_DAYS))
    purchases, last = F.count_if(recent), F.max(F.when(date <= day, date))
    return F.struct(
        # Classes grow with the number: 0, 1, 2, 3 and so on apart, large numbers together.
        F.round(4 * F.log2(purchases + 1)).cast("int").alias("often"),
        # Null for customers who had not bought yet.
        F.when(last.isNotNull(), F.least(F.floor(F.datediff(day, last) / WITHIN_DAYS), F.lit(6))).cast("int").alias("since"),
        F.coalesce(F.bool_or(later), F.lit(False)).alias("again"),
    )


def repurchase_forecast(staged: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """The chance that a customer buys within 90 days after `cutoff`, and whether they did.

    Customers are classed by how often and how lately they bought. The share of each class
    that bought again is counted on four earlier days, 90 days apart, so nothing after the
    cutoff enters the estimate; small classes lean on larger ones. All of it comes from one
    pass over the sales. By default the cutoff lies 90 days before the latest purchase.
    """
    bought = staged.where(
        F.col("sale_customer_id").isNotNull() & F.col("sale_date").isNotNull() & (F.col("sale_quantity") > 0)
    )
    if cutoff is None:
        latest = bought.agg(F.max("sale_date")).first()[0]
        cutoff = latest and latest - dt.timedelta(days=WITHIN_DAYS)
    days = [F.date_sub(F.lit(cutoff).cast("date"), WITHIN_DAYS * i) for i in range(PAST_DAYS_LEARNT + 1)]
    customers = materialize(bought.groupBy(F.col("sale_customer_id").alias("customer_id")).agg(
        _as_of(days[0]).alias("now"), F.array(*map(_as_of, days[1:])).alias("before")
    ))
    known = customers.select(F.explode("before").alias("b")).select("b.*").where(F.col("since").isNotNull())
    # At most a few hundred classes, whatever the number of customers.
    classes = materialize(known.groupBy("often", "since").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("again").alias("hits")
    ))
    n, hits = classes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("hits"), F.lit(0))).first()
    by_number = classes.groupBy("often").agg(F.sum("n").alias("wide_n"), F.sum("hits").alias("wide_hits"))

    def share(hits: str, n: str, prior: Column) -> Column:
        counted = F.coalesce(F.col(hits), F.lit(0)) + PRIOR_CUSTOMERS * prior
        return counted / (F.coalesce(F.col(n), F.lit(0)) + PRIOR_CUSTOMERS)

    scored = customers.select("customer_id", "now.*").where(F.col("since").isNotNull())
    return (
        scored.join(F.broadcast(by_number), "often", "left").join(F.broadcast(classes), ["often", "since"], "left")
        .select(
            "customer_id",
            share("hits", "n", share("wide_hits", "wide_n", F.lit((hits + 1) / (n + 2)))).alias("probability"),
            F.col("again").alias("bought_again"),
        )
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast, beside that of giving all the share that bought again."""
    came = F.col("bought_again").cast("double")
    return forecast.agg(
        F.count(F.lit(1)).alias("customers"), F.avg(came).alias("share_bought_again"),
        F.avg(F.pow(F.col("probability") - came, 2)).alias("error"), F.var_pop(came).alias("error_of_share"),
    )


def store_forecast(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Store the forecast, and beside it its error."""
    change, now = warehouse.change(), fingerprint(staged)
    if now is None or change.notes.get("sources of repurchase_forecast") != now:
        change.replace("repurchase_error", forecast_error(change.replace("repurchase_forecast", repurchase_forecast(staged))))
        change.commit_derived("repurchase_forecast", now)
    return warehouse.read("repurchase_forecast")
