"""Runnable jobs: each takes ``(spark, folder)``, where ``folder`` holds the
feeds as Parquet, and returns the job's result as a DataFrame.

The jobs over the whole history use ``WarehouseViews``, the one-pass
equivalent of running every calendar day in order.  Jobs that exercise the
stored warehouse (reruns, backfills, restarts) live in
``salesdock.plans.scenarios``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.operators import keyed, sampling, surrogate
from salesdock.plans import changes, dimensions, estimates, facts, history, ingest, quality, reports, staging
from salesdock.plans.views import WarehouseViews
from salesdock.sources import text_drop
from salesdock.sources.feeds import Feeds


def views(spark: SparkSession, folder: str) -> WarehouseViews:
    return WarehouseViews(Feeds(spark, folder))


# Raw layer.
def ingest_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders: one row per normalised order id, first delivery wins."""
    return views(spark, folder).raw_orders


def ingest_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers: one row per normalised customer id, first delivery wins."""
    return views(spark, folder).raw_customers


def ingest_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products: one row per normalised product id, first delivery wins."""
    return views(spark, folder).raw_products


# Staging layer.
def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers staged on their sign-up day, cleaned and flagged."""
    return views(spark, folder).staged("customers")


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products staged on their creation day, with margin, flagged."""
    return views(spark, folder).staged("products")


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders staged on their order day, with amount, references checked, flagged."""
    return views(spark, folder).staged("orders")


# Star schema.
def load_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension without surrogate keys: one current version per valid customer."""
    return views(spark, folder).dim_customers


def load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension without surrogate keys: valid staged products."""
    return views(spark, folder).dim_products.drop("created_date")


def load_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts with natural keys in place of surrogates."""
    return views(spark, folder).fct_orders


# Marts.
def mart_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """One revenue row per calendar day."""
    return views(spark, folder).mart_daily_revenue


def mart_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and product: units, revenue, profit and margin of completed orders."""
    return views(spark, folder).mart_product_performance


def mart_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, city and age group: customers, orders, average value and revenue."""
    return views(spark, folder).mart_customer_segments


# Published reports.
def latest_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recent days of the revenue mart, newest first."""
    return reports.latest_days(views(spark, folder).mart_daily_revenue, 5)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product-days with the highest revenue (NULL revenue first)."""
    return reports.top_product_days(views(spark, folder).mart_product_performance, 10)


def top_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The ten segment-days with the highest revenue (NULL revenue first)."""
    return reports.top_segment_days(views(spark, folder).mart_customer_segments, 10)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Facts rolled up to calendar months."""
    return reports.monthly_revenue(views(spark, folder).fct_orders)


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per day of week."""
    return reports.weekday_revenue(views(spark, folder).fct_orders)


def category_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Product performance per day and category."""
    return reports.category_daily(views(spark, folder).mart_product_performance)


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net revenue with month-to-date and year-to-date totals."""
    return reports.running_totals(views(spark, folder).mart_daily_revenue)


def revenue_moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day order and net revenue sums."""
    return reports.moving_average_7d(views(spark, folder).mart_daily_revenue)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the highest completed revenue in each category."""
    v = views(spark, folder)
    return reports.top_products_per_category(v.mart_product_performance, v.dim_products, 5)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: completed orders, revenue, profit, average, first and last day."""
    return reports.customer_lifetime_value(views(spark, folder).fct_orders)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Completed sales by month, category, city and age group, with all subtotals."""
    return reports.sales_cube(views(spark, folder).linked)


def next_products_bought(spark: SparkSession, folder: str) -> DataFrame:
    """The five products that buyers of each product most often order next."""
    v = views(spark, folder)
    return reports.next_products(v.fct_orders.join(v.raw_orders.select("order_id", "created_at"), "order_id"), 5)


def restated_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Booked revenue of each day against that under the latest status delivered."""
    v = views(spark, folder)
    return reports.restated_revenue(v.fct_orders, ingest.normalize_order_ids(v.feeds.orders))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with the highest completed revenue."""
    v = views(spark, folder)
    return reports.top_customers(reports.customer_lifetime_value(v.fct_orders), v.dim_customers, 20)


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: first-time and returning buyers and their revenue."""
    return reports.new_vs_returning(views(spark, folder).fct_orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase month: members buying again in each later month."""
    return reports.cohort_retention(views(spark, folder).fct_orders)


def cancel_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Cancel rate and volume per month and customer city."""
    return reports.cancel_rate_by_city(views(spark, folder).linked)


def price_deviation_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Prices paid against each product's list price."""
    v = views(spark, folder)
    return reports.price_deviation(v.fct_orders, v.dim_products)


def loss_making_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders sold below cost, with the loss."""
    return reports.loss_making_orders(views(spark, folder).fct_orders)


def segment_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per customer segment and its change from the month before."""
    return reports.segment_month_over_month(views(spark, folder).mart_customer_segments)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers without a completed order in the last 90 days of the data."""
    v = views(spark, folder)
    reference_day = v.fct_orders.agg(F.max("order_date")).first()[0]
    return reports.inactive_customers(v.fct_orders, v.dim_customers, reference_day)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: does the product and segment revenue add up to net revenue?"""
    v = views(spark, folder)
    return reports.mart_reconciliation(v.mart_daily_revenue, v.mart_product_performance, v.mart_customer_segments)


# Data quality.
def margin_overflows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products whose margin percentage overflowed and was stored as NULL."""
    return staging.margin_overflows(views(spark, folder).raw_products)


def amount_overflows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose amount overflowed and was stored as NULL."""
    return staging.amount_overflows(views(spark, folder).raw_orders)


def cost_overflows(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose cost or profit was too large to store, with the exact values."""
    v = views(spark, folder)
    return facts.cost_overflows(v.fct_orders, v.dim_products)


def validation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per table and validation outcome."""
    v = views(spark, folder)
    return quality.validation_reasons(
        {"customers": v.stg_customers, "products": v.stg_products, "orders": v.stg_orders}
    )


def age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers per age band and validity."""
    return quality.age_group_counts(views(spark, folder).stg_customers)


def daily_slice(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Raw orders placed on one day."""
    return quality.daily_slice(views(spark, folder).raw_orders, day)


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw order day: are all raw orders staged?"""
    v = views(spark, folder)
    return quality.staging_reconciliation(v.raw_orders, v.stg_orders)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders at each layer from raw to facts."""
    v = views(spark, folder)
    return quality.layer_counts(v.raw_orders, v.stg_orders, v.fct_orders)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys, repeated keys and orphans of the whole order feed checked as one batch."""
    v = views(spark, folder)
    batch = ingest.normalize_order_ids(v.feeds.orders)
    return quality.order_batch_violations(batch, v.raw_customers, v.raw_products)


def late_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order days that received orders after they were first run."""
    return quality.late_arrivals(ingest.raw_orders(Feeds(spark, folder).orders, keep_load_id=True))


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Later deliveries of an order that differ from the kept one."""
    return quality.redelivery_conflicts(ingest.normalize_order_ids(Feeds(spark, folder).orders))


def unlinked_valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid staged orders that never became facts, with the reason."""
    v = views(spark, folder)
    return quality.unlinked_valid_orders(v.stg_orders, v.dim_customers, v.dim_products)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every feed column."""
    feeds = Feeds(spark, folder)
    parts = [quality.column_profile(name, feeds.read(name)) for name in ("order_feed", "customer_feed", "product_feed")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def calendar_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days to add so the calendar covers every order date."""
    return dimensions.calendar_extension(spark, views(spark, folder).raw_orders)


# Text drops.
def conform_order_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Text order lines cast to the raw order schema, where every field converts."""
    return text_drop.conform_lines(Feeds(spark, folder).order_drop_text)


def order_drop_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Text order lines that do not convert, with the first failing field."""
    return text_drop.quarantine_lines(Feeds(spark, folder).order_drop_text)


# Keyed writes.
def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders of even loads, then the odd loads' rows inserted where absent."""
    feed = ingest.normalize_order_ids(Feeds(spark, folder).orders)
    even = F.pmod(F.col("load_id"), F.lit(2)) == 0
    target = ingest.raw_orders(feed.where(even))
    batch = ingest.raw_orders(feed.where(~even))
    added = keyed.insert_if_absent(target, batch, ["order_id"])
    cols = ["order_id", "status", "unit_price", "ingested_at"]
    return target.select(*cols, F.lit(False).alias("from_batch")).unionByName(
        added.select(*cols, F.lit(True).alias("from_batch"))
    )


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with the change feed merged, every attribute updated."""
    v = views(spark, folder)
    batch = changes.latest_product_states(v.feeds.product_updates)
    return changes.merge_product_changes(v.dim_products, batch)


def upsert_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with the change feed merged, only prices updated."""
    v = views(spark, folder)
    batch = changes.latest_product_states(v.feeds.product_updates)
    return changes.merge_product_changes(v.dim_products, batch, ["cost_price", "sell_price"])


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys assigned load by load: one stable key per customer id."""
    raw = ingest.raw_customers(Feeds(spark, folder).customers, keep_load_id=True)
    firsts = raw.select("customer_id", F.col("load_id").alias("first_load_id"))
    return surrogate.assign_keys_by_batch(firsts, ["customer_id"], "first_load_id", "customer_key", 0)


# Sampling and estimates.
def stratified_order_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About one in a hundred staged orders of every status, reproducibly."""
    staged = views(spark, folder).stg_orders
    sample = sampling.stratified_sample(staged, "order_id", "status", default=fraction, seed=seed)
    return sample.select("order_id", "status", "is_valid", "total_amount")


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per day (HyperLogLog++, 1% standard error)."""
    return estimates.distinct_customers_daily(views(spark, folder).raw_orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and upper percentiles of completed order value per month."""
    return estimates.order_value_quantiles(views(spark, folder).fct_orders)


def approx_segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per city and age group over the whole history."""
    return estimates.segment_customers(views(spark, folder).linked)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The most ordered products of the raw orders."""
    return estimates.top_products(views(spark, folder).raw_orders)


# Customer history (type 2).
def _history(spark: SparkSession, folder: str) -> DataFrame:
    v = views(spark, folder)
    return history.customer_history(v.dim_customers, history.clean_changes(v.feeds.customer_updates, v.dim_customers))


def dim_customers_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions after applying the customer change feed."""
    return _history(spark, folder)


def fct_orders_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with the customer version valid on its order date."""
    return history.point_in_time(views(spark, folder).fct_orders, _history(spark, folder))


def customer_snapshot_as_of(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Every customer's details as they stood on a given day."""
    return history.snapshot_as_of(_history(spark, folder), day)


def scd2_version_check(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps, gaps and wrong current flags in the customer history."""
    return history.version_checks(_history(spark, folder))
