"""Streaming jobs as (spark, folder) functions.

The feeds are single Parquet tables; to read them as streams of loads they are
first laid out as files of one range of loads (or of change times) each, written
one after another, so the file source takes them oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock import jobs
from salesdock.plans import ingest
from salesdock.session import new_work_dir
from salesdock.sources.feeds import Feeds
from salesdock.sources.stored import CODEC
from salesdock.streaming import customers, revenue
from salesdock.streaming import orders as order_streams
from salesdock.streaming import products as product_streams

FILES = 8
ROWS_PER_FILE = 2_000_000  # one task writes a file


def lay_out(spark: SparkSession, feed: DataFrame, order_column: str, label: str, files: int = FILES, files_per_step: int = 1) -> str:
    """Write ``feed`` in ``files`` steps, each a range of ``order_column``."""
    path = new_work_dir(spark, label)
    order = F.col(order_column) if order_column == "load_id" else F.unix_micros(F.col(order_column).cast("timestamp"))
    marks = feed.select(F.percentile_approx(order, [i / files for i in range(1, files)], 1000).alias("m")).first().m or []
    bounds = sorted(set(marks))
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        part = feed
        if low is not None:
            part = part.where(order > low)
        if high is not None:
            part = part.where(order.isNull() | (order <= high)) if low is None else part.where(order <= high)
        part.repartition(files_per_step).write.mode("append").option("compression", CODEC).parquet(path)
    return path


def order_loads(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """The order feed as a stream with one micro-batch for each range of loads."""
    files_per_step = max(1, -(-orders.count() // (FILES * ROWS_PER_FILE)))
    source = lay_out(spark, orders, "load_id", "order-loads", files_per_step=files_per_step)
    return order_streams.read_order_stream(spark, source, loads_per_batch=files_per_step)


def stream_ingest_orders(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    work = new_work_dir(spark, "stream-ingest")
    stream = order_loads(spark, feeds.orders)
    return order_streams.ingest_order_stream(spark, stream, f"{work}/raw_orders", f"{work}/_checkpoint")


def stream_validate_orders(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    work = new_work_dir(spark, "stream-validate")
    stream = order_loads(spark, feeds.orders)
    return order_streams.validate_order_stream(
        spark, stream, ingest.raw_customers(feeds.customers), ingest.raw_products(feeds.products),
        f"{work}/judged_orders", f"{work}/_checkpoint",
    )


def stream_hourly_orders(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    work = new_work_dir(spark, "stream-hourly")
    stream = order_loads(spark, feeds.orders)
    return order_streams.hourly_order_stream(spark, stream, work, f"{work}/_checkpoint")


def stream_product_changes(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    source = lay_out(spark, feeds.product_updates, "updated_at", "product-updates", files=4)
    work = new_work_dir(spark, "stream-products")
    stream = product_streams.read_update_stream(spark, source, files_per_batch=1)
    dimension = jobs.load_dim_products(spark, folder)
    return product_streams.apply_product_stream(spark, stream, dimension, f"{work}/products", f"{work}/_checkpoint")


def stream_daily_revenue(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    work = new_work_dir(spark, "stream-revenue")
    stream = order_loads(spark, feeds.orders)
    return revenue.stream_daily_revenue(spark, stream, feeds, f"{work}/warehouse", f"{work}/_checkpoint")


def stream_customer_history(spark: SparkSession, folder: str):
    feeds = Feeds(spark, folder)
    source = lay_out(spark, feeds.customer_updates, "changed_at", "customer-updates", files=4)
    work = new_work_dir(spark, "stream-customers")
    stream = customers.read_change_stream(spark, source)
    dimension = jobs.load_dim_customers(spark, folder)
    return customers.apply_change_stream(spark, stream, dimension, work, f"{work}/_checkpoint").select(
        "customer_id", "full_name", "email", "city", "age_group", "valid_from", "valid_to", "is_current")
