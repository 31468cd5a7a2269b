"""Order facts: valid staged orders linked to a customer, a product and a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdock import schemas
from salesdock.operators.keyed import join_parents

FACT_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "total_amount", "cost_amount", "profit", "status",
)


def _linkable(link_from: Column, order_date: Column, linked_through=None) -> Column:
    """A parent row created on ``link_from`` links orders dated on or after it.

    ``linked_through`` is the last day the stored warehouse had already run
    before this run: a rerun of an earlier day also links parents created up
    to that day, as they are stored by then.
    """
    horizon = order_date if linked_through is None else F.greatest(order_date, F.lit(linked_through))
    return link_from.isNull() | (link_from <= horizon)


def link_orders(
    staged_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    linked_through=None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Link valid staged orders of any status to their dimensions.

    ``customers``: current versions with ``customer_id``, ``customer_key``,
    ``city``, ``age_group``, ``valid_from`` and ``link_from``.  ``products``: ``product_id``,
    ``product_key``, ``name``, ``category``, ``cost_price`` and ``link_from``.
    ``calendar``: ``date_id`` and ``full_date``; its size is bounded by its date
    range, so it is broadcast.  Orders without a linkable parent are dropped, as
    inner joins do.  Cost and profit use the product's cost at load time.
    ``extra`` columns of the orders are kept.
    """
    valid = staged_orders.where(F.col("is_valid"))
    cust = customers.select(
        "customer_id", "customer_key", "city", "age_group",
        F.col("valid_from").alias("customer_valid_from"), F.col("link_from").alias("_c_from"),
    )
    prod = products.select(
        "product_id", "product_key", F.col("name").alias("product_name"), "category",
        "cost_price", F.col("link_from").alias("_p_from"),
    )
    cal = F.broadcast(calendar.select(F.col("date_id").alias("date_key"), F.col("full_date").alias("order_date")))
    # Products first: they are few, so fewer and shorter orders are dealt out to the customers.
    linked = join_parents(valid, prod, "product_id").where(_linkable(F.col("_p_from"), F.col("order_date"), linked_through))
    linked = join_parents(linked, cust, "customer_id").where(_linkable(F.col("_c_from"), F.col("order_date"), linked_through))
    linked = linked.join(cal, "order_date")
    cost = F.col("cost_price") * F.col("quantity")
    return linked.select(
        *[c for c in ("order_id", "customer_id", "product_id", "order_date", "quantity",
                      "unit_price", "total_amount")],
        cost.try_cast(schemas.MONEY).alias("cost_amount"),
        (F.col("total_amount") - cost).try_cast(schemas.MONEY).alias("profit"),
        "status", "customer_key", "product_key", "date_key",
        "city", "age_group", "customer_valid_from", "product_name", "category", *extra,
    )


def natural_facts(linked: DataFrame) -> DataFrame:
    """Fact rows with natural keys in place of surrogates."""
    return linked.select(*FACT_COLUMNS)


def cost_overflows(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Facts whose cost or profit does not fit ``decimal(10,2)``.  They keep a NULL there,
    which sums leave out; this lists them with the values that they should have had."""
    known = join_parents(facts, products.select("product_id", "cost_price"), "product_id")
    cost = F.col("quantity") * F.col("cost_price")
    exact = known.withColumn("exact_cost", cost).withColumn("exact_profit", F.col("quantity") * F.col("unit_price") - cost)
    lost = [F.col(value).isNotNull() & F.col(stored).isNull() for value, stored in (("exact_cost", "cost_amount"), ("exact_profit", "profit"))]
    return exact.where(lost[0] | lost[1]).select("order_id", "product_id", "quantity", "unit_price", "cost_price", "exact_cost", "exact_profit")
