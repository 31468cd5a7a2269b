"""The whole warehouse as lazy DataFrames over the feeds.

Running the daily chain for every calendar day in order gives the same rows as
one set-based pass in which a dimension row links only orders dated on or
after its own creation day.  ``WarehouseViews`` builds that pass: nothing is
stored, every table is a plan, and Spark prunes what a query does not use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdock import schemas
from salesdock.functions import normalize_id
from salesdock.functions.calendar import CALENDAR_END, CALENDAR_START, calendar
from salesdock.plans import dimensions, facts, ingest, marts, staging
from salesdock.sources.feeds import Feeds


class WarehouseViews:
    """Raw, staging, dimension, fact and mart tables derived from one feed folder."""

    def __init__(self, feeds: Feeds, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
        self.feeds = feeds
        self.spark = feeds.spark
        self.start = start
        self.end = end

    # Raw layer.
    @cached_property
    def raw_orders(self) -> DataFrame:
        return ingest.raw_orders(self.feeds.orders)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return ingest.raw_customers(self.feeds.customers)

    @cached_property
    def raw_products(self) -> DataFrame:
        return ingest.raw_products(self.feeds.products)

    # Staging layer.
    @cached_property
    def stg_customers(self) -> DataFrame:
        """Staged customers with their staging day ``created_date``."""
        return staging.stage_customers(self.raw_customers, self.start, self.end, keep_day=True)

    @cached_property
    def stg_products(self) -> DataFrame:
        """Staged products with their staging day ``created_date``."""
        return staging.stage_products(self.raw_products, self.start, self.end, keep_day=True)

    @cached_property
    def stg_orders(self) -> DataFrame:
        # The reference checks need only the set of normalised parent ids: a
        # distinct over one column, combined map-side, instead of the full
        # first-delivery selection.
        customer_ids = self.feeds.customers.select(normalize_id("customer_id").alias("customer_id")).distinct()
        product_ids = self.feeds.products.select(normalize_id("product_id").alias("product_id")).distinct()
        return staging.stage_orders(self.raw_orders, customer_ids, product_ids, self.start, self.end)

    # Star schema.
    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar(self.spark, self.start, self.end)

    @cached_property
    def dim_customers(self) -> DataFrame:
        """One current version per valid staged customer (no type 2 closing)."""
        return dimensions.customer_versions(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        """Valid staged products with their staging day ``created_date``."""
        return dimensions.product_rows(self.stg_products, keep_day=True)

    @cached_property
    def linked(self) -> DataFrame:
        """Facts with the attributes the marts need, one row per linked order."""
        customers = self.dim_customers.select(
            "customer_id", F.lit(None).cast("bigint").alias("customer_key"), "city", "age_group",
            "valid_from", F.col("valid_from").alias("link_from"),
        )
        products = self.dim_products.select(
            "product_id", F.lit(None).cast("bigint").alias("product_key"), "name", "category",
            "cost_price", F.col("created_date").alias("link_from"),
        )
        return facts.link_orders(self.stg_orders, customers, products, self.dim_date)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.natural_facts(self.linked)

    # Marts.
    @cached_property
    def mart_daily_revenue(self) -> DataFrame:
        days = self.dim_date.select(F.col("full_date").alias("report_date"))
        return marts.daily_revenue(self.fct_orders, days)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return marts.product_performance(self.linked)

    @cached_property
    def mart_customer_segments(self) -> DataFrame:
        return marts.customer_segments(self.linked)

    def staged(self, name: str) -> DataFrame:
        """A staging table in its stored shape (no staging-day column)."""
        table = {"customers": self.stg_customers, "products": self.stg_products, "orders": self.stg_orders}[name]
        schema = {"customers": schemas.STG_CUSTOMERS, "products": schemas.STG_PRODUCTS, "orders": schemas.STG_ORDERS}[name]
        return schemas.conform(table, schema)
