"""Staging layer: clean, derive and flag rows with the first failing rule.

Invalid rows are kept with their reason.  Each row is staged once, on the day
of its creation time, for days of the run range; the transforms take the range
so one day is the special case of a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdock import schemas
from salesdock.functions import age_group, first_failing, pct_of, trim_spaces
from salesdock.functions.calendar import CALENDAR_END, CALENDAR_START
from salesdock.operators.keyed import join_parents

ORDER_STATUSES = ("completed", "pending", "cancelled")

# Reasons of the validation rules, in the order they are tested.
MISSING_NAME = "Missing or empty full name"
BAD_EMAIL = "Invalid email format"
BAD_AGE = "Age out of range (16-100)"
BAD_COST = "Invalid cost price"
BAD_SELL = "Invalid sell price"
SELL_BELOW_COST = "Sell price below cost"
BAD_QUANTITY = "Invalid quantity"
BAD_PRICE = "Invalid unit price"
UNKNOWN_STATUS = "Unknown status"
NO_CUSTOMER = "Customer not found"
NO_PRODUCT = "Product not found"

# Largest magnitude a decimal(5,2) margin can hold.
MARGIN_LIMIT = "999.99"


def in_range(day: Column, start: dt.date, end: dt.date) -> Column:
    return day.between(F.lit(start), F.lit(end))


def _flag(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("invalid_reason", reason).withColumn(
        "is_valid", F.col("invalid_reason").isNull()
    )


def customer_rules(name: Column, email: Column, age: Column) -> Column:
    return first_failing([
        (name.isNull() | (name == F.lit("")), MISSING_NAME),
        (~email.contains("@"), BAD_EMAIL),
        ((age < 16) | (age > 100), BAD_AGE),
    ])


def clean_customer(df: DataFrame) -> DataFrame:
    """Trim the name, trim and lower-case the email, band the age, flag."""
    out = df.withColumn("full_name", trim_spaces("full_name")).withColumn(
        "email", F.lower(trim_spaces("email"))
    ).withColumn("age_group", age_group("age"))
    return _flag(out, customer_rules(F.col("full_name"), F.col("email"), F.col("age")))


def stage_customers(
    raw_customers: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
    keep_day: bool = False,
) -> DataFrame:
    """Raw customers created on a day of ``[start, end]``, cleaned and flagged."""
    day = F.to_date("created_at")
    sliced = raw_customers.where(in_range(day, start, end)).withColumn("created_date", day)
    cols = [f.name for f in schemas.STG_CUSTOMERS.fields] + (["created_date"] if keep_day else [])
    return clean_customer(sliced).select(*cols)


def margin_pct(cost: Column, sell: Column) -> Column:
    """``100 * (sell - cost) / sell`` to cents; NULL when it does not fit decimal(5,2)."""
    return pct_of(sell - cost, sell, limit=MARGIN_LIMIT).cast(schemas.PCT)


def product_rules(cost: Column, sell: Column) -> Column:
    return first_failing([
        (cost <= 0, BAD_COST),
        (sell <= 0, BAD_SELL),
        (sell < cost, SELL_BELOW_COST),
    ])


def clean_product(df: DataFrame) -> DataFrame:
    out = df.withColumn("name", trim_spaces("name")).withColumn(
        "margin_pct", margin_pct(F.col("cost_price"), F.col("sell_price"))
    )
    return _flag(out, product_rules(F.col("cost_price"), F.col("sell_price")))


def stage_products(
    raw_products: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
    keep_day: bool = False,
) -> DataFrame:
    """Raw products created on a day of ``[start, end]``, trimmed, with margin, flagged."""
    day = F.to_date("created_at")
    sliced = raw_products.where(in_range(day, start, end)).withColumn("created_date", day)
    cols = [f.name for f in schemas.STG_PRODUCTS.fields] + (["created_date"] if keep_day else [])
    return clean_product(sliced).select(*cols)


def margin_overflows(raw_products: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Staged products whose margin does not fit decimal(5,2) and was stored as NULL,
    with the margin they would have had."""
    day = F.to_date("created_at")
    sliced = raw_products.where(in_range(day, start, end))
    raw_margin = pct_of(F.col("sell_price") - F.col("cost_price"), F.col("sell_price"))
    return sliced.where(F.abs(raw_margin) > F.lit(MARGIN_LIMIT).cast("decimal(5,2)")).select(
        "product_id", "name", "cost_price", "sell_price", raw_margin.cast("decimal(20,2)").alias("margin_pct")
    )


def order_rules(quantity: Column, price: Column, status: Column, customer_known: Column, product_known: Column) -> Column:
    return first_failing([
        (quantity <= 0, BAD_QUANTITY),
        (price <= 0, BAD_PRICE),
        (~status.isin(*ORDER_STATUSES), UNKNOWN_STATUS),
        (~customer_known, NO_CUSTOMER),
        (~product_known, NO_PRODUCT),
    ])


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x unit price in exact decimals; NULL if an operand is NULL or the
    amount does not fit decimal(10,2)."""
    return (quantity * price).try_cast(schemas.MONEY)


def flag_orders(
    orders: DataFrame, customer_ids: DataFrame, product_ids: DataFrame, unknown_customers: DataFrame | None = None,
) -> DataFrame:
    """Derive amount and date, check both references and flag.

    The references are tested against the given parent key sets (one row per
    key) with left joins, so every order is kept.  Where the customer ids of the
    orders that no customer has are at hand (``unknown_customers``, each once), these
    are looked up instead of all customers.
    """
    cust = (customer_ids if unknown_customers is None else unknown_customers).select("customer_id", F.lit(True).alias("_cust_found"))
    prod = product_ids.select(F.col("product_id"), F.lit(True).alias("_prod_known"))
    joined = join_parents(join_parents(orders, cust, "customer_id", "left"), prod, "product_id", "left")
    cust_known = F.col("_cust_found").isNotNull() if unknown_customers is None else F.col("customer_id").isNotNull() & F.col("_cust_found").isNull()
    out = joined.withColumn("total_amount", line_amount(F.col("quantity"), F.col("unit_price")))
    out = out.withColumn("order_date", F.to_date("created_at"))
    return _flag(out, order_rules(
        F.col("quantity"), F.col("unit_price"), F.col("status"),
        cust_known, F.col("_prod_known").isNotNull(),
    ))


def stage_orders(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame,
    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Raw orders of ``[start, end]`` (filtered on the ``created_date`` partition
    column), validated against all raw customers and products, whatever their
    own validity or creation date."""
    sliced = raw_orders.where(in_range(F.col("created_date"), start, end))
    flagged = flag_orders(sliced, raw_customers.select("customer_id"), raw_products.select("product_id"))
    return flagged.select(*[f.name for f in schemas.STG_ORDERS.fields])


def amount_overflows(raw_orders: DataFrame) -> DataFrame:
    """Orders whose amount does not fit ``decimal(10,2)``.  They stay in every
    layer with a NULL amount, which revenue sums leave out; this lists them with
    the amount that they should have had."""
    amount = F.col("quantity") * F.col("unit_price")
    lost = amount.isNotNull() & line_amount(F.col("quantity"), F.col("unit_price")).isNull()
    return raw_orders.where(lost).select("order_id", "customer_id", "quantity", "unit_price", amount.alias("exact_amount"))
