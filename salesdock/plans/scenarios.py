"""Jobs that run the stored warehouse: daily runs, backfills, reruns,
replays, restarts after a stop, incremental refreshes and exports.

Each job builds a fresh warehouse under the shared checkpoint folder, drives
it through its runs and returns what it reports.  Runs over a range of days
are one pass each (see ``StoredWarehouse``), which gives the same tables as
running the days one after another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdock.functions.calendar import CALENDAR_END, CALENDAR_START
from salesdock.plans import facts, ingest
from salesdock.plans.warehouse import CODEC, WAREHOUSE_TABLES, Days, StopRequested, StoredWarehouse
from salesdock.session import new_work_dir
from salesdock.sources.feeds import Feeds


def _warehouse(spark: SparkSession, label: str, stop_at: str | None = None) -> StoredWarehouse:
    return StoredWarehouse(spark, new_work_dir(spark, label), stop_at)


def natural_facts(wh: StoredWarehouse, days: Days | None = None) -> DataFrame:
    return facts.natural_facts(wh.stored_facts(days))


def daily_end_to_end(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 6, 14)) -> DataFrame:
    """Carry one day from the feeds to the marts on a warehouse loaded up to
    the day before, and return that day's revenue row."""
    feeds = Feeds(spark, folder)
    wh = _warehouse(spark, "daily")
    wh.run_range(feeds, CALENDAR_START, day - dt.timedelta(days=1))
    wh.run(feeds, Days.span(day, day))
    return wh.read("mart_daily_revenue").where(F.col("report_date") == F.lit(day))


def backfill_date_range(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Load a date range in one pass on an empty warehouse; return its facts."""
    wh = _warehouse(spark, "backfill")
    days = wh.run_range(Feeds(spark, folder), start, end)
    return natural_facts(wh, days)


def replay_day_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per run day: valid staged orders, how many became facts, how many were dropped."""
    wh = _warehouse(spark, "replay")
    wh.run_range(Feeds(spark, folder), CALENDAR_START, CALENDAR_END)
    staged = wh.read("stg_orders").groupBy(F.col("order_date").alias("run_date")).agg(
        F.count_if(F.col("is_valid")).alias("staged_valid")
    )
    linked = natural_facts(wh).groupBy(F.col("order_date").alias("run_date")).agg(F.count(F.lit(1)).alias("linked"))
    out = staged.join(linked, "run_date", "left").withColumn("linked", F.coalesce("linked", F.lit(0)))
    return out.select("run_date", "staged_valid", "linked", (F.col("staged_valid") - F.col("linked")).alias("dropped"))


def _table_rows(wh: StoredWarehouse) -> dict[str, DataFrame]:
    return {name: wh.read(name) for name in WAREHOUSE_TABLES}


def row_digests(rows: DataFrame) -> DataFrame:
    """Two 64-bit hashes of every row, which tell NULL from any value and one column from another."""
    values = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    return rows.select(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def rows_changed(before: DataFrame, after: DataFrame) -> int:
    """How many digests one side has more often than the other."""
    both = before.withColumn("n", F.lit(-1)).union(after.withColumn("n", F.lit(1)))
    return both.groupBy("a", "b").agg(F.abs(F.sum("n")).alias("n")).agg(F.sum("n")).first()[0] or 0


def rerun_day_idempotent(spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Rerun a loaded day and count, per stored table, rows before, after and changed."""
    feeds = Feeds(spark, folder)
    wh = _warehouse(spark, "rerun")
    wh.run_range(feeds, CALENDAR_START, day)
    # Reliable checkpoints keep the state before the rerun in the shared folder.
    before = {name: row_digests(df).checkpoint(eager=True) for name, df in _table_rows(wh).items()}
    wh.run(feeds, Days.span(day, day))
    after = _table_rows(wh)
    parts = []
    for name in WAREHOUSE_TABLES:
        b, a = before[name], row_digests(after[name])
        parts.append((name, b.count(), a.count(), rows_changed(b, a)))
    return spark.createDataFrame(parts, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint")


def replay_earlier_day(
    spark: SparkSession, folder: str, through: dt.date = dt.date(2024, 6, 30), day: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Rerun an earlier day after later days loaded; return the facts it added."""
    feeds = Feeds(spark, folder)
    wh = _warehouse(spark, "replay-earlier")
    wh.run_range(feeds, CALENDAR_START, through)
    known = natural_facts(wh, Days.span(day, day)).select("order_id").checkpoint(eager=True)
    wh.run(feeds, Days.span(day, day))
    return natural_facts(wh, Days.span(day, day)).join(known, "order_id", "left_anti")


def resume_backfill_after_stop(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 12, 31),
    stop_at: str = "during:mart_customer_segments", finished_before_stop: dt.date = dt.date(2024, 5, 17),
) -> DataFrame:
    """A backfill stopped halfway through a write, then restarted with the same
    arguments; returns the revenue mart of the range."""
    feeds = Feeds(spark, folder)
    root = new_work_dir(spark, "resume")
    StoredWarehouse(spark, root).run_range(feeds, start, finished_before_stop)
    try:
        StoredWarehouse(spark, root, stop_at=stop_at).run_range(feeds, start, end, skip_finished=True)
    except StopRequested:
        pass
    wh = StoredWarehouse(spark, root)
    wh.run_range(feeds, start, end, skip_finished=True)
    return wh.read("mart_daily_revenue").where(F.col("report_date").between(F.lit(start), F.lit(end)))


def refresh_touched_dates(
    spark: SparkSession, folder: str, since: dt.date = dt.date(2025, 12, 1),
    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Build from the loads that landed before ``since``, then apply the later
    ones and refresh only the days their orders touch; returns those days."""
    feeds = Feeds(spark, folder)
    before = F.col("ingested_at") < F.lit(since)
    loads = feeds.orders.where(before).select("load_id").union(feeds.customers.where(before).select("load_id")).union(
        feeds.products.where(before).select("load_id"))
    wh = _warehouse(spark, "refresh")
    wh.run_range(feeds, start, end, up_to_load=loads.agg(F.max("load_id")).first()[0], link_as_of_order_date=True)
    touched = wh.refresh(feeds)
    rows = wh.read("mart_daily_revenue").select("report_date", "total_orders", "gross_revenue", "net_revenue", "cancel_rate")
    return rows.where(touched.contains(F.col("report_date"))) if touched.days else rows.where("false")


LOAD_STEPS = ("stg_customers", "stg_products", "stg_orders", "dim_customers", "fct_orders",
              "mart_product_performance", "mart_customer_segments")


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each load step wrote per run day, counted from the written rows."""
    wh = _warehouse(spark, "counts")
    wh.run_range(Feeds(spark, folder), CALENDAR_START, CALENDAR_END)
    counts = wh.write_counts()
    return counts.where(F.col("step").isin(*LOAD_STEPS) & (F.col("rows_written") > 0))


def staging_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every calendar day; per staging table and day, staged and valid rows."""
    wh = _warehouse(spark, "staging")
    days = Days.span(CALENDAR_START, CALENDAR_END)
    wh.ingest(Feeds(spark, folder))
    wh.stage(days)
    parts = [
        wh.read(name).groupBy(F.col(day).alias("staged_day")).agg(
            F.count(F.lit(1)).alias("staged_rows"), F.count_if(F.col("is_valid")).alias("valid_rows")
        ).select(F.lit(name).alias("table_name"), "staged_day", "staged_rows", "valid_rows")
        for name, day in (("stg_customers", "created_date"), ("stg_products", "created_date"), ("stg_orders", "order_date"))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _running_count(days: DataFrame, per_day: DataFrame) -> DataFrame:
    """Cumulative count per calendar day; the window spans the calendar's days,
    one row each, so its size is bounded by the calendar."""
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = days.join(per_day, "d", "left").fillna(0, ["n"])
    return joined.select("d", F.sum("n").over(w).alias("cum"))


def warehouse_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day with facts: facts, current customers and products by then."""
    wh = _warehouse(spark, "star")
    days = wh.run_range(Feeds(spark, folder), CALENDAR_START, CALENDAR_END)
    cal = days.frame(spark, "d")
    cust = _running_count(cal, wh.read("dim_customers").groupBy(F.col("valid_from").alias("d")).agg(F.count(F.lit(1)).alias("n")))
    prod = _running_count(cal, wh.read("dim_products").groupBy(F.col("created_date").alias("d")).agg(F.count(F.lit(1)).alias("n")))
    f = natural_facts(wh).groupBy(F.col("order_date").alias("d")).agg(F.count(F.lit(1)).alias("facts"))
    out = f.join(cust.withColumnRenamed("cum", "customers_current"), "d").join(prod.withColumnRenamed("cum", "products"), "d")
    return out.select(F.col("d").alias("order_date"), "facts", "customers_current", "products")


def marts_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the three marts for the calendar; per day, rows stored in each."""
    wh = _warehouse(spark, "marts")
    wh.run_range(Feeds(spark, folder), CALENDAR_START, CALENDAR_END)
    daily = wh.read("mart_daily_revenue").groupBy("report_date").agg(
        F.count(F.lit(1)).alias("revenue_rows"), F.first("net_revenue").alias("net_revenue"))
    prod = wh.read("mart_product_performance").groupBy("report_date").agg(F.count(F.lit(1)).alias("product_rows"))
    seg = wh.read("mart_customer_segments").groupBy("report_date").agg(F.count(F.lit(1)).alias("segment_rows"))
    out = daily.join(prod, "report_date", "left").join(seg, "report_date", "left").fillna(0, ["product_rows", "segment_rows"])
    return out.select("report_date", "revenue_rows", "product_rows", "segment_rows", "net_revenue")


EXPORTS = {"daily_revenue": "mart_daily_revenue", "product_performance": "mart_product_performance",
           "customer_segments": "mart_customer_segments"}


def export_marts(wh: StoredWarehouse, days: Days, target: str) -> None:
    """Publish the marts' rows of ``days`` as one folder per report date.

    Dynamic partition overwrite replaces only the folders of dates present in
    the written rows; Spark stages the new files and moves each date folder
    into place on commit, so readers never see a half-written folder.  The marts are
    stored by date already, so their rows are written as they are read.
    """
    for mart, table in EXPORTS.items():
        rows = wh.read(table).where(days.contains(F.col("report_date")))
        rows.write.mode("overwrite").option("compression", CODEC).option(
            "partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(f"{target}/{mart}")


def export_mart_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the refreshed marts by date; per mart and date, rows read back."""
    wh = _warehouse(spark, "export")
    days = wh.run_range(Feeds(spark, folder), CALENDAR_START, CALENDAR_END)
    target = f"{wh.root}/_export"
    export_marts(wh, days, target)
    parts = [
        spark.read.parquet(f"{target}/{mart}").groupBy("report_date").agg(F.count(F.lit(1)).alias("files_rows"))
        .select(F.lit(mart).alias("mart_name"), "report_date", "files_rows")
        for mart in EXPORTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resume_ingest_after_stop(spark: SparkSession, folder: str, stop_at: str = "after:raw_customers") -> DataFrame:
    """Ingest up to a middle load, stop during the next ingest, restart; report
    rows, distinct ids and the last applied load of each raw table."""
    feeds = Feeds(spark, folder)
    bounds = feeds.orders.agg(F.min("load_id"), F.max("load_id")).first()
    middle = (bounds[0] + bounds[1]) // 2
    root = new_work_dir(spark, "ingest")
    StoredWarehouse(spark, root).ingest(feeds, up_to_load=middle)
    try:
        StoredWarehouse(spark, root, stop_at=stop_at).ingest(feeds)
    except StopRequested:
        pass
    wh = StoredWarehouse(spark, root)
    wh.ingest(feeds)
    log = wh.read("_ingest_log").groupBy("table_name").agg(F.max("load_id").alias("last_load_id"))
    keys = {"raw_orders": "order_id", "raw_customers": "customer_id", "raw_products": "product_id"}
    parts = [
        wh.read(name).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
        for name, key in keys.items()
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return counts.join(log, "table_name", "left")
