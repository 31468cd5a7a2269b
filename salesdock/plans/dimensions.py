"""Dimensions: calendar, customer versions and products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)

CUSTOMER_ATTRS = ("full_name", "email", "city", "age_group")
PRODUCT_ATTRS = ("name", "category", "cost_price", "sell_price", "margin_pct")


def customer_versions(staged_customers: DataFrame) -> DataFrame:
    """A current version for each valid staged customer, opened on its staging
    day (``created_date``) and left open with 9999-12-31."""
    return staged_customers.where(F.col("is_valid")).select(
        "customer_id", *CUSTOMER_ATTRS,
        F.col("created_date").alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def new_customer_versions(staged_customers: DataFrame, stored_dim: DataFrame) -> DataFrame:
    """Versions to append: valid staged customers with no current stored version."""
    current = stored_dim.where(F.col("is_current")).select("customer_id")
    return customer_versions(staged_customers).join(current, "customer_id", "left_anti")


def product_rows(staged_products: DataFrame, keep_day: bool = False) -> DataFrame:
    """Dimension attributes of valid staged products (type 1: one row per product)."""
    extra = ["created_date"] if keep_day else []
    return staged_products.where(F.col("is_valid")).select("product_id", *PRODUCT_ATTRS, *extra)


def calendar_extension(spark, raw_orders: DataFrame, start=None, end=None) -> DataFrame:
    """Days to add so the calendar ``[start, end]`` covers every order date.

    The extension is the smallest contiguous range holding the calendar and all
    non-NULL order dates; existing days keep their ids and are not returned.
    Only the date span (two values of a one-row aggregate) drives the series.
    """
    from salesdock.functions.calendar import CALENDAR_END, CALENDAR_START, calendar_columns

    start = start or CALENDAR_START
    end = end or CALENDAR_END
    span = raw_orders.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"))
    lo = F.least(F.col("lo"), F.lit(start))
    hi = F.greatest(F.col("hi"), F.lit(end))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("d")
    ).where(~F.col("d").between(F.lit(start), F.lit(end)))
    return days.select(*calendar_columns(F.col("d")))
