"""Marts: daily revenue, product performance and customer segments.

Each mart is one grouped aggregation over a (pruned) slice of the facts, with
partial aggregation before the shuffle, so a hot product or customer is
combined map-side.  Money sums are exact decimals and averages are the exact
sum divided by the count, rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import exact_mean, pct_of
from salesdock.functions.columns import count_pct, signed

COMPLETED = "completed"


def _status_is(value: str):
    return F.col("status") == F.lit(value)


def revenue_sums(facts: DataFrame) -> DataFrame:
    """Counts and sums of each day with facts, from which its revenue row follows.

    ``facts`` needs ``order_date``, ``status``, ``total_amount``, ``profit`` and
    ``sign``: 1 for a fact to add, -1 for one to take back.  Sums over parts of the
    facts add up to those of all.
    """
    completed = _status_is(COMPLETED)
    measures = {"gross_revenue": F.col("total_amount"), "net_revenue": F.when(completed, F.col("total_amount")),
                "total_profit": F.when(completed, F.col("profit"))}

    def count(condition):
        return F.sum(F.when(condition, F.col("sign")).otherwise(0))

    return facts.groupBy(F.col("order_date").alias("report_date")).agg(
        F.sum("sign").alias("total_orders"),
        count(completed).alias("completed_orders"),
        count(_status_is("cancelled")).alias("cancelled_orders"),
        count(_status_is("pending")).alias("pending_orders"),
        *[F.sum(signed(value)).alias(name) for name, value in measures.items()],
        *[count(value.isNotNull()).alias(f"{name}_values") for name, value in measures.items()],
    )


def daily_revenue(facts: DataFrame, days: DataFrame, schema: T.StructType = schemas.MART_DAILY_REVENUE) -> DataFrame:
    """One row per day of ``days`` (column ``report_date``), days without facts
    included: four zero counts and NULL measures.

    ``facts`` needs ``order_date``, ``status``, ``total_amount`` and ``profit``.
    """
    return revenue_rows(revenue_sums(facts.withColumn("sign", F.lit(1))), days, schema)


def revenue_rows(sums: DataFrame, days: DataFrame, schema: T.StructType = schemas.MART_DAILY_REVENUE) -> DataFrame:
    """The revenue row of each day of ``days`` from its ``revenue_sums``."""
    measures = ("gross_revenue", "net_revenue", "total_profit")
    per_day = sums.withColumns({c: F.when(F.col(f"{c}_values") > 0, F.col(c)) for c in measures}).withColumn(
        "avg_order_value", F.round(F.try_divide(F.col("net_revenue"), F.col("net_revenue_values").cast(T.DecimalType(20, 0))), 2))
    # At most one aggregate row per day of the facts' date span, so the
    # per-day table is bounded by the calendar and is broadcast.
    joined = days.select("report_date").join(F.broadcast(per_day), "report_date", "left")
    counts = ["total_orders", "completed_orders", "cancelled_orders", "pending_orders"]
    out = joined.select(
        "report_date",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
        "gross_revenue", "net_revenue", "total_profit",
        count_pct(F.col("cancelled_orders"), F.col("total_orders")).alias("cancel_rate"),
        "avg_order_value",
    )
    return schemas.conform(out, schema)


def product_performance(linked: DataFrame, schema: T.StructType = schemas.MART_PRODUCT_PERFORMANCE) -> DataFrame:
    """Per day and product, over completed facts: units, revenue, profit, margin.

    ``linked`` carries ``product_name`` and ``category`` from the product
    dimension as it was when the day was loaded.
    """
    grouped = linked.where(_status_is(COMPLETED)).groupBy(
        F.col("order_date").alias("report_date"), "product_id", "product_name", "category"
    ).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").cast(schema["revenue"].dataType).alias("revenue"),
        F.sum("profit").cast(schema["profit"].dataType).alias("profit"),
    )
    out = grouped.withColumn(
        "profit_margin", pct_of(F.col("profit"), F.col("revenue"), limit="999.99")
    )
    return schemas.conform(out, schema)


def customer_segments(linked: DataFrame, schema: T.StructType = schemas.MART_CUSTOMER_SEGMENTS) -> DataFrame:
    """Per day, city and age group, over completed facts: distinct customers,
    orders, exact average order value and revenue.  A NULL city is its own
    segment.  Customers are counted as versions: a customer id with its
    version's ``valid_from``."""
    out = linked.where(_status_is(COMPLETED)).groupBy(
        F.col("order_date").alias("report_date"), "city", "age_group"
    ).agg(
        F.count_distinct("customer_id", "customer_valid_from").alias("total_customers"),
        F.count("order_id").alias("total_orders"),
        exact_mean("total_amount").alias("avg_order_value"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return schemas.conform(out, schema)
