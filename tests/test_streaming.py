"""Streams end in the results of the batch jobs, also after a stop."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesdock import jobs, schemas
from salesdock.plans import ingest, staging
from salesdock.session import new_work_dir
from salesdock.sources.feeds import Feeds
from salesdock.streaming import jobs as stream_jobs
from salesdock.streaming import orders, revenue, sinks
from tests.comparison import diff, rows_of_spark


@pytest.fixture(scope="module")
def folder(small_folder):
    return small_folder


def same(got, want):
    assert diff(rows_of_spark(got), rows_of_spark(want)) is None


def test_stream_ingest_equals_batch_ingest(spark, folder):
    got = stream_jobs.stream_ingest_orders(spark, folder)
    assert diff(rows_of_spark(got), rows_of_spark(jobs.ingest_raw_orders(spark, folder))) is None


def test_stream_validation_judges_first_deliveries(spark, folder):
    got = stream_jobs.stream_validate_orders(spark, folder)
    v = jobs.views(spark, folder)
    want = staging.flag_orders(v.raw_orders, v.raw_customers.select("customer_id"), v.raw_products.select("product_id"))
    want = want.select("order_id", "order_date", F.col("invalid_reason").isNotNull().alias("quarantined"), "invalid_reason")
    assert diff(rows_of_spark(got), rows_of_spark(want)) is None


def test_stream_product_changes_equal_upsert(spark, folder):
    got = stream_jobs.stream_product_changes(spark, folder)
    assert diff(rows_of_spark(got), rows_of_spark(jobs.upsert(spark, folder))) is None


def test_stream_customer_history_equals_batch(spark, folder):
    want = jobs.dim_customers_scd2(spark, folder)
    got = stream_jobs.stream_customer_history(spark, folder)
    shared = [c for c in want.columns if c in got.columns]
    same(got.select(*shared), want.select(*shared))


def test_stream_daily_revenue_equals_batch(spark, folder):
    same(stream_jobs.stream_daily_revenue(spark, folder), jobs.mart_daily_revenue(spark, folder).where("total_orders > 0"))


def test_hours_survive_a_stop_between_the_writes(spark, folder, monkeypatch):
    feeds = Feeds(spark, folder)
    source, work = stream_jobs.lay_out(spark, feeds.orders, "load_id", "loads", files=3), new_work_dir(spark, "stopped")
    write, calls = sinks.BatchTable.write, []

    def failing(table, rows, batch_id):
        calls.append(table.path)
        if len(calls) == 4:  # the hours of the second batch, after its orders were stored
            raise RuntimeError("stopped")
        write(table, rows, batch_id)

    run = lambda: orders.hourly_order_stream(spark, orders.read_order_stream(spark, source, 1), work, f"{work}/_checkpoint")
    monkeypatch.setattr(sinks.BatchTable, "write", failing)
    with pytest.raises(Exception, match="stopped"):
        run()
    raw = ingest.raw_orders(feeds.orders).where("created_at is not null")
    want = raw.groupBy(F.date_trunc("hour", "created_at").alias("hour_start")).agg(
        F.count("*").alias("orders"), F.sum(F.when(F.col("status") == "completed", F.col("quantity") * F.col("unit_price"))).cast("decimal(20,2)").alias("completed_amount"))
    same(run(), want)


def test_a_product_without_a_price_is_stored(spark, folder):
    feed = spark.createDataFrame([("p1", "n", "c", None, None, None)], schemas.PRODUCT_UPDATES)
    source, work = new_work_dir(spark, "updates"), new_work_dir(spark, "products")
    feed.write.parquet(source)
    got = stream_jobs.product_streams.apply_product_stream(
        spark, stream_jobs.product_streams.read_update_stream(spark, source), jobs.load_dim_products(spark, folder).limit(1), f"{work}/t", f"{work}/c")
    assert got.count() == 2


def test_several_tasks_write_a_large_range_of_loads(spark, monkeypatch):
    monkeypatch.setattr(stream_jobs, "ROWS_PER_FILE", 25)
    known = lambda i: {"load_id": i // 10, "order_id": f"order {i}"}
    feed = spark.createDataFrame([tuple(known(i).get(c) for c in schemas.ORDER_FEED.names) for i in range(800)], schemas.ORDER_FEED)
    batches = []

    def handle(batch, _):
        files = batch.groupBy(F.input_file_name()).agg(F.count("*").alias("n"), F.min("load_id").alias("low"), F.max("load_id").alias("high")).collect()
        batches.append((min(f.low for f in files), max(f.high for f in files), [f.n for f in files]))

    orders._run(stream_jobs.order_loads(spark, feed), handle, new_work_dir(spark, "checkpoint"))
    assert sum(sum(n) for _, _, n in batches) == 800
    assert all(len(n) == 4 and max(n) <= 40 for _, _, n in batches)
    assert all(a[1] < b[0] for a, b in zip(batches, batches[1:], strict=False))


def _redelivered(spark):
    """Three loads with orders of one day.  The third brings order 1 as it was before the
    first load, an hour earlier and cancelled, and repeats order 2 with a later status."""
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    row = lambda load, order, hour, status, ingested: dict(
        load_id=load, order_id=order, customer_id="c", product_id="p", quantity=2, unit_price=Decimal("5.00"), status=status,
        created_at=at(hour), ingested_at=at(ingested))
    rows = [row(0, "1", 9, "completed", 12), row(0, "2", 9, "completed", 12), row(1, "3", 9, "pending", 13),
            row(2, "1", 8, "cancelled", 11), row(2, " 2", 10, "pending", 14), row(2, "4", 10, "completed", 14)]
    return spark.createDataFrame([tuple(r[c] for c in schemas.ORDER_FEED.names) for r in rows], schemas.ORDER_FEED)


def _as_loads(spark, feed):
    source = new_work_dir(spark, "loads")
    for load in range(3):
        feed.where(F.col("load_id") == load).coalesce(1).write.mode("append").parquet(source)
    return orders.read_order_stream(spark, source, 1)


def test_an_earlier_delivery_moves_its_order_to_another_hour(spark, monkeypatch):
    counted, add = [], sinks.RunningTotals.add

    def adding(table, changes, batch_id):
        counted.append(sum(r.orders for r in changes.collect()))
        add(table, changes, batch_id)

    monkeypatch.setattr(sinks.RunningTotals, "add", adding)
    work = new_work_dir(spark, "hours")
    got = orders.hourly_order_stream(spark, _as_loads(spark, _redelivered(spark)), work, f"{work}/_checkpoint")
    assert {r.hour_start.hour: (r.orders, r.completed_amount) for r in got.collect()} == {
        8: (1, None), 9: (2, Decimal("10.00")), 10: (1, Decimal("10.00"))}
    assert counted == [2, 1, 1]  # each order once, in the batch that brought it


def test_a_batch_stages_only_the_orders_that_it_changes(spark, monkeypatch):
    staged, flag = [], staging.flag_orders

    def flagging(rows, *parents):
        staged.append(rows.count())
        return flag(rows, *parents)

    monkeypatch.setattr(staging, "flag_orders", flagging)
    folder, work = new_work_dir(spark, "feeds"), new_work_dir(spark, "revenue")
    feed = _redelivered(spark)
    early = dt.datetime(2024, 1, 1)
    customer = {"customer_id": "c", "full_name": "Made Up", "email": "made.up@example.com", "age": 30, "city": "X", "load_id": 0}
    product = {"product_id": "p", "name": "n", "category": "c", "cost_price": Decimal("1.00"), "sell_price": Decimal("5.00"), "load_id": 0}
    for name, schema, row in (("customer_feed", schemas.CUSTOMER_FEED, customer), ("product_feed", schemas.PRODUCT_FEED, product)):
        spark.createDataFrame([tuple(row.get(c, early) for c in schema.names)], schema).write.parquet(f"{folder}/{name}.parquet")
    feed.write.parquet(f"{folder}/order_feed.parquet")
    got = revenue.stream_daily_revenue(spark, _as_loads(spark, feed), Feeds(spark, folder), work, f"{work}/_checkpoint")
    same(got, jobs.mart_daily_revenue(spark, folder).where("total_orders > 0"))
    assert got.first().total_orders == 4
    assert staged[:3] == [2, 1, 5]  # the third: order 4, and orders 1 and 2 taken back and added again
