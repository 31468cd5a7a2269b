"""Raw layer: land each feed as one row per natural key, first delivery wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdock import schemas
from salesdock.functions import normalize_id, pack_ids, unpack_ids
from salesdock.operators.dedup import first_delivery
from salesdock.operators.keyed import keys_absent


def normalize_order_ids(feed: DataFrame) -> DataFrame:
    """Order feed rows with order, customer and product ids trimmed and lower-cased."""
    return feed.select(
        *[normalize_id(c).alias(c) if c in ("order_id", "customer_id", "product_id") else F.col(c)
          for c in feed.columns]
    )


def raw_orders(order_feed: DataFrame, keep_load_id: bool = False, stored: DataFrame | None = None, packed: bool = False) -> DataFrame:
    """One row per normalised order_id: the earliest delivery (ingested_at, then
    load_id).  ``created_date`` is the day of ``created_at`` and partitions the
    stored table.  Orders of ``stored`` are left out.  With ``packed`` the ids stay in
    binary form (``pack_ids``)."""
    firsts = first_delivery(pack_ids(normalize_order_ids(order_feed)), "order_id", order_feed.columns)
    if stored is not None:
        firsts = keys_absent(firsts, pack_ids(stored.select("order_id")), ["order_id"])
    firsts = firsts if packed else unpack_ids(firsts)
    out = firsts.withColumn("created_date", F.to_date("created_at"))
    cols = [f.name for f in schemas.RAW_ORDERS.fields] + (["load_id"] if keep_load_id else [])
    return out.select(*cols)


def raw_customers(customer_feed: DataFrame, keep_load_id: bool = False) -> DataFrame:
    """One row per normalised customer_id, first delivery wins; other columns as delivered."""
    feed = customer_feed.withColumn("customer_id", normalize_id("customer_id"))
    cols = [f.name for f in schemas.RAW_CUSTOMERS.fields] + (["load_id"] if keep_load_id else [])
    return first_delivery(feed, "customer_id", customer_feed.columns).select(*cols)


def raw_products(product_feed: DataFrame, keep_load_id: bool = False) -> DataFrame:
    """One row per normalised product_id, first delivery wins; other columns as delivered."""
    feed = product_feed.withColumn("product_id", normalize_id("product_id"))
    cols = [f.name for f in schemas.RAW_PRODUCTS.fields] + (["load_id"] if keep_load_id else [])
    return first_delivery(feed, "product_id", product_feed.columns).select(*cols)
