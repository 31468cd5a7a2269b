"""Streaming jobs over the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import pack_ids, unpack_ids
from salesdock.functions.columns import signed
from salesdock.plans import ingest, staging
from salesdock.plans.warehouse import _with
from salesdock.sources.stored import keep
from salesdock.streaming.sinks import EarliestPerKey, RunningTotals

RAW_ORDERS_WITH_LOAD = _with(schemas.RAW_ORDERS, ("load_id", T.LongType()))
JUDGED_ORDERS = schemas.struct(
    ("order_id", T.StringType()), ("order_date", T.DateType()), ("invalid_reason", T.StringType()),
    ("ingested_at", T.TimestampNTZType()), ("load_id", T.LongType()), ("quarantined", T.BooleanType()),
)
HOURLY = schemas.struct(
    ("hour_start", T.TimestampNTZType()), ("orders", T.LongType()), ("amounts", T.LongType()), ("completed_amount", T.DecimalType(38, 2)),
)


def read_order_stream(spark: SparkSession, source: str, loads_per_batch: int = 64) -> DataFrame:
    """The order feed as a stream: each file under ``source`` is one load, taken
    oldest first, ``loads_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schemas.ORDER_FEED)
        .option("maxFilesPerTrigger", loads_per_batch)
        .option("latestFirst", "false")
        .parquet(source)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def raw_orders_table(spark: SparkSession, path: str) -> EarliestPerKey:
    return EarliestPerKey(spark, path, RAW_ORDERS_WITH_LOAD, "order_id")


def ingest_order_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Maintain raw orders from the stream: first delivery wins across batches.

    Returns the stored table (without the load column) once every available
    load is applied.
    """
    table = raw_orders_table(spark, table_path)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        table.write(ingest.raw_orders(batch, keep_load_id=True), epoch_id)

    _run(stream, handle, checkpoint)
    return table.read().drop("load_id")


def validate_order_stream(
    spark: SparkSession, stream: DataFrame, raw_customers: DataFrame, raw_products: DataFrame,
    table_path: str, checkpoint: str,
) -> DataFrame:
    """Judge each order once, at its first delivery, against the raw customers
    and products; ``quarantined`` marks the invalid ones.

    The ids of customers and products are stored once in binary form, so that each
    batch sends less of them from task to task."""
    table = EarliestPerKey(spark, table_path, JUDGED_ORDERS, "order_id")
    customer_ids = keep(pack_ids(raw_customers.select("customer_id")), "customer-ids")
    product_ids = keep(pack_ids(raw_products.select("product_id")), "product-ids")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        firsts = ingest.raw_orders(batch, keep_load_id=True, packed=True)
        flagged = unpack_ids(staging.flag_orders(firsts, customer_ids, product_ids))
        table.write(flagged.select(
            "order_id", "order_date", "invalid_reason", "ingested_at", "load_id",
            F.col("invalid_reason").isNotNull().alias("quarantined"),
        ), epoch_id)

    _run(stream, handle, checkpoint)
    return table.read().select("order_id", "order_date", "quarantined", "invalid_reason")


def hourly_order_stream(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Orders and completed amount per event-time hour, each order counted at
    its first delivery.  Each batch adds what it changes to the counts that earlier
    ones left for these hours, so a repeated batch ends in the same counts."""
    raw = raw_orders_table(spark, f"{table_path}/raw_orders")
    hours = RunningTotals(spark, f"{table_path}/hourly", HOURLY)
    amount = F.when(F.col("status") == "completed", F.col("quantity") * F.col("unit_price"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        raw.write(ingest.raw_orders(batch, keep_load_id=True), epoch_id)
        changes = raw.changes(epoch_id).where(F.col("created_at").isNotNull()).withColumn("amount", amount)
        hours.add(changes.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
            F.sum("sign").alias("orders"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
            F.sum(signed("amount")).alias("completed_amount"),
        ), epoch_id)

    _run(stream, handle, checkpoint)
    return hours.latest("hour_start").where(F.col("orders") > 0).select(
        "hour_start", "orders", F.when(F.col("amounts") > 0, F.col("completed_amount")).cast(T.DecimalType(20, 2)).alias("completed_amount"))
