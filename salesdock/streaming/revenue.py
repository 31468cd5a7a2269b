"""The daily revenue mart kept current as order loads stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import pack_ids
from salesdock.operators.keyed import keys_absent
from salesdock.plans import facts, ingest, marts, staging
from salesdock.plans.views import WarehouseViews
from salesdock.plans.warehouse import SHARED_ROWS, TABLES
from salesdock.sources.feeds import Feeds
from salesdock.sources.stored import keep
from salesdock.streaming.orders import _run, raw_orders_table
from salesdock.streaming.sinks import BatchTable, RunningTotals

_COUNTS = ("total_orders", "completed_orders", "cancelled_orders", "pending_orders", "gross_revenue_values", "net_revenue_values", "total_profit_values")
_AMOUNTS = ("gross_revenue", "net_revenue", "total_profit")
DAY_SUMS = schemas.struct(("report_date", T.DateType()), *[(c, T.LongType()) for c in _COUNTS], *[(c, T.DecimalType(20, 2)) for c in _AMOUNTS])


def stream_daily_revenue(spark: SparkSession, stream: DataFrame, feeds: Feeds, root: str, checkpoint: str) -> DataFrame:
    """Store each micro-batch of order loads and update the revenue of only the
    days that its orders fall on.

    Customers and products are taken whole from their feeds before the stream
    starts; a parent links orders dated on or after its creation.  Only orders that a
    batch brings, or takes the place of, are staged and linked: the sums of their days
    are added to what earlier batches left, so a repeated batch ends in the same sums.
    """
    raw = raw_orders_table(spark, f"{root}/raw_orders")
    sums = RunningTotals(spark, f"{root}/revenue_sums", DAY_SUMS)
    mart = BatchTable(spark, f"{root}/mart_daily_revenue", T.StructType(list(TABLES["mart_daily_revenue"][0].fields)))
    whole = WarehouseViews(feeds)
    no_key = F.lit(None).cast("bigint")
    customers = keep(pack_ids(whole.dim_customers.select(
        "customer_id", no_key.alias("customer_key"), "city", "age_group", "valid_from", F.col("valid_from").alias("link_from"))), "customers")
    products = keep(pack_ids(whole.dim_products.select(
        "product_id", no_key.alias("product_key"), "name", "category", "cost_price", F.col("created_date").alias("link_from"))), "products")
    customer_ids = keep(pack_ids(whole.raw_customers.select("customer_id")), "customer-ids")
    product_ids = keep(pack_ids(whole.raw_products.select("product_id")), "product-ids")
    if product_ids.count() <= SHARED_ROWS:  # sent to the orders, which need not be dealt out to meet them
        products, product_ids = F.broadcast(products), F.broadcast(product_ids)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        raw.write(ingest.raw_orders(batch, keep_load_id=True), epoch_id)
        orders = raw.changes(epoch_id).where(staging.in_range(F.col("created_date"), whole.start, whole.end))
        # Few orders lack their customer, so these ids are looked up in place of all customers.
        unknown = keep(keys_absent(orders.select("customer_id").distinct(), customer_ids, ["customer_id"]), "unknown-customers")
        staged = staging.flag_orders(orders, customer_ids, product_ids, unknown)
        linked = facts.link_orders(staged, customers, products, whole.dim_date, extra=["sign"])
        sums.add(marts.revenue_sums(linked), epoch_id)
        changed = sums.read_all().where(F.col("batch_id") == epoch_id)
        mart.write(marts.revenue_rows(changed, changed), epoch_id)

    _run(stream, handle, checkpoint)
    return mart.latest("report_date").where(F.col("total_orders") > 0)
