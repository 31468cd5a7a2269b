"""Cheap estimates: distinct counts with HyperLogLog++, quantiles with
Greenwald-Khanna summaries, and heavy hitters.  All are mergeable partial
aggregates, so each task keeps a fixed-size sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard error asked of HyperLogLog++; 5% relative error is about
# five standard errors.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _completed():
    return F.col("status") == F.lit("completed")


def distinct_customers_daily(raw_orders: DataFrame) -> DataFrame:
    """Per order day: exact completed orders and estimated distinct customers."""
    rows = raw_orders.where(_completed() & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    return rows.groupBy(F.col("created_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
    )


def order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Per month: completed orders and estimated 50th, 90th and 99th percentile value."""
    rows = facts.where(_completed() & F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return out.select(
        "month_start", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def segment_customers(linked: DataFrame) -> DataFrame:
    """Per city and age group over all completed facts: estimated distinct
    customers and exact revenue."""
    return linked.where(_completed()).groupBy("city", "age_group").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
        F.sum("total_amount").cast(T.DecimalType(18, 2)).alias("revenue"),
    )


def top_products(raw_orders: DataFrame, n: int = 20, min_share: float = 0.005) -> DataFrame:
    """Up to ``n`` products ordered most often, each holding at least
    ``min_share`` of all orders with a product.

    Counts are exact: a grouped count is combined map-side, so each task holds
    one counter per product it sees, and the total is one more aggregate.
    """
    rows = raw_orders.where(F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_orders"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    share_ok = F.col("est_orders") * F.lit(1.0 / min_share) >= F.col("_total")
    # The total is a one-row aggregate; joining it on a constant key is a
    # broadcast of a single row.
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return joined.where(share_ok).orderBy(F.col("est_orders").desc(), F.col("product_id")).limit(n).select(
        "product_id", "est_orders"
    )
