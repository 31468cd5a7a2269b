"""The stored warehouse: every layer kept as Parquet folders under one root.

``StoredWarehouse.run`` carries a set of days from the feeds to the marts:
ingest new loads, stage the days, load dimensions, link facts, refresh marts,
then record the days as finished.  A range of days runs in one pass with the
same result as running its days one after another: a dimension row links only
orders dated on or after its own creation day (or up to the last day that had
already run, for a rerun of an earlier day).

Writes that only add rows append; writes that change rows (upserts of the
product dimension and the marts) first store the merged rows in a scratch
folder, log the intent, then overwrite the affected partitions from that copy
and log completion.  A run that stops halfway is repaired on restart by
redoing every logged but unfinished overwrite from its scratch copy, and days
already recorded as finished are skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import pack_ids, unpack_ids
from salesdock.functions.calendar import CALENDAR_END, CALENDAR_START, calendar, date_id
from salesdock.operators.keyed import keys_absent, upsert
from salesdock.operators.surrogate import assign_keys
from salesdock.plans import dimensions, facts, ingest, marts, staging
from salesdock.sources.feeds import Feeds
from salesdock.sources.stored import CODEC, read_stored


def _with(schema: T.StructType, *fields) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])


# Stored layout: schema and partition columns of every table.  The large
# tables (orders, facts, per-product and per-segment marts) are partitioned by
# day so daily runs read and rewrite only their days; customer and product
# tables and the one-row-per-day revenue mart are not.
TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "raw_orders": (schemas.RAW_ORDERS, ["created_date"]),
    "raw_customers": (schemas.RAW_CUSTOMERS, []),
    "raw_products": (schemas.RAW_PRODUCTS, []),
    "stg_customers": (_with(schemas.STG_CUSTOMERS, ("created_date", T.DateType())), []),
    "stg_products": (_with(schemas.STG_PRODUCTS, ("created_date", T.DateType())), []),
    "stg_orders": (schemas.STG_ORDERS, ["order_date"]),
    "dim_date": (schemas.DIM_DATE, []),
    "dim_customers": (schemas.DIM_CUSTOMERS, []),
    "dim_products": (_with(schemas.DIM_PRODUCTS, ("created_date", T.DateType())), []),
    "fct_orders": (schemas.FCT_ORDERS, ["date_key"]),
    "mart_daily_revenue": (schemas.MART_DAILY_REVENUE, []),
    "mart_product_performance": (schemas.MART_PRODUCT_PERFORMANCE, ["report_date"]),
    "mart_customer_segments": (schemas.MART_CUSTOMER_SEGMENTS, ["report_date"]),
    "_ingest_log": (schemas.struct(("table_name", T.StringType()), ("load_id", T.LongType())), []),
    "_run_log": (schemas.struct(("day", T.DateType()), ("run_id", T.StringType())), []),
    "_write_log": (schemas.struct(("table_name", T.StringType()), ("scratch", T.StringType()),
                                  ("state", T.StringType()), ("run_id", T.StringType())), []),
}

# What executors are sent whole has at most this many rows.
SHARED_ROWS = 500_000

DAY_COLUMNS = {"stg_customers": "created_date", "stg_products": "created_date", "stg_orders": "order_date", "dim_customers": "valid_from"}

WAREHOUSE_TABLES = [n for n in TABLES if not n.startswith("_")]


class StopRequested(RuntimeError):
    """Raised where a run was asked to stop, to exercise restarts."""


@dataclass(frozen=True)
class Days:
    """A set of run days; contiguous sets filter with a range predicate."""

    days: tuple[dt.date, ...]

    @staticmethod
    def span(start: dt.date, end: dt.date) -> "Days":
        n = (end - start).days + 1
        return Days(tuple(start + dt.timedelta(days=i) for i in range(max(n, 0))))

    @staticmethod
    def of(days: Iterable[dt.date]) -> "Days":
        return Days(tuple(sorted(set(days))))

    @property
    def first(self) -> dt.date:
        return self.days[0]

    @property
    def last(self) -> dt.date:
        return self.days[-1]

    def contiguous(self) -> bool:
        return (self.last - self.first).days + 1 == len(self.days)

    def contains(self, c: Column) -> Column:
        if self.contiguous():
            return c.between(F.lit(self.first), F.lit(self.last))
        return c.isin(*[F.lit(d) for d in self.days])

    def contains_date_ids(self, c: Column) -> Column:
        ids = [(d - CALENDAR_START).days + 1 for d in self.days]
        if self.contiguous():
            return c.between(ids[0], ids[-1])
        return c.isin(*ids)

    def minus(self, finished: set[dt.date]) -> "Days":
        return Days(tuple(d for d in self.days if d not in finished))

    def frame(self, spark: SparkSession, name: str = "report_date") -> DataFrame:
        return spark.createDataFrame([(d,) for d in self.days], schemas.struct((name, T.DateType())))


class StoredWarehouse:
    """Warehouse tables under ``root``, loaded from the feeds of a folder."""

    def __init__(self, spark: SparkSession, root: str, stop_at: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stop_at = stop_at
        self.run_id = uuid.uuid4().hex[:12]
        self.written: dict[str, list] = {}

    # Storage.
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        return read_stored(self.spark, self.path(name), schema)

    def _checkpoint(self, point: str) -> None:
        if self.stop_at == point:
            raise StopRequested(point)

    def append(self, name: str, rows: DataFrame, by_day: bool = False) -> None:
        """Append rows.  Partitioned writes are rebalanced by the partition
        columns first: adaptive execution packs small days into one task and
        splits a large day over several, so files stay near the advisory size.
        Rows that are still as files of the same days hold them (``by_day``) stay where they are."""
        schema, parts = TABLES[name]
        self._checkpoint(f"before:{name}")
        if parts and not by_day:
            rows = pack_ids(rows.select(*schema.names)).hint("rebalance", *parts)
        writer = schemas.conform(unpack_ids(rows), schema).write.mode("append").option("compression", CODEC)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(name))
        self._checkpoint(f"after:{name}")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table (unpartitioned) or the partitions present in
        ``rows`` (partitioned) through a logged scratch copy."""
        schema, _ = TABLES[name]
        scratch = f"{self.root}/_scratch/{name}-{uuid.uuid4().hex[:12]}"
        schemas.conform(rows, schema).write.mode("overwrite").option("compression", CODEC).parquet(scratch)
        self._log_write(name, scratch, "started")
        self._checkpoint(f"during:{name}")
        self._copy_in(name, scratch)
        self._log_write(name, scratch, "done")

    def _copy_in(self, name: str, scratch: str) -> None:
        schema, parts = TABLES[name]
        rows = self.spark.read.schema(schema).parquet(scratch).select(*schema.names)
        if parts:
            rows = unpack_ids(pack_ids(rows).hint("rebalance", *parts))
        writer = rows.write.mode("overwrite").option("compression", CODEC)
        if parts:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
        writer.parquet(self.path(name))

    def _log_write(self, name: str, scratch: str, state: str) -> None:
        row = [(name, scratch, state, self.run_id)]
        self.spark.createDataFrame(row, TABLES["_write_log"][0]).coalesce(1).write.mode("append").parquet(
            self.path("_write_log")
        )

    def repair(self) -> list[str]:
        """Redo overwrites that were logged as started but never finished."""
        log = self.read("_write_log")
        states = log.groupBy("table_name", "scratch").agg(F.collect_set("state").alias("states"))
        pending = states.where(~F.array_contains("states", "done")).collect()
        for row in pending:
            self._copy_in(row.table_name, row.scratch)
            self._log_write(row.table_name, row.scratch, "done")
        return [row.table_name for row in pending]

    def _keep(self, label: str, rows: DataFrame) -> DataFrame:
        """Rows written to the scratch folder, for plans that read them more than once."""
        scratch = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        rows.write.option("compression", CODEC).parquet(scratch)
        return self.spark.read.schema(rows.schema).parquet(scratch)

    def _shared_if_few(self, parents: DataFrame) -> DataFrame:
        """Parents marked to be sent to every executor if they are at most ``SHARED_ROWS``,
        so that the orders need not be dealt out to meet them."""
        return F.broadcast(parents) if parents.count() <= SHARED_ROWS else parents

    def _not_stored(self, orders: DataFrame, stored: DataFrame) -> tuple[DataFrame, bool]:
        """Orders whose id is not ``stored``, and whether they are still where they were
        read: if few are new, only ids are dealt out to find them."""
        if stored.isEmpty():
            return orders, True
        new = self._keep("new", keys_absent(orders.select("order_id"), stored, ["order_id"]).distinct())
        if new.count() > SHARED_ROWS:
            return keys_absent(orders, stored, ["order_id"]), False
        new = F.broadcast(new.withColumnRenamed("order_id", "_new_id"))
        return orders.join(new, F.col("order_id").eqNullSafe(F.col("_new_id")), "left_semi"), True

    def _max_key(self, name: str, column: str) -> int:
        return self.read(name).agg(F.max(column)).first()[0] or 0

    # Run bookkeeping.
    def finished_days(self) -> set[dt.date]:
        return {r.day for r in self.read("_run_log").select("day").distinct().collect()}

    def _record_days(self, days: Days) -> None:
        self.append("_run_log", days.frame(self.spark, "day").withColumn("run_id", F.lit(self.run_id)))

    # Steps.
    def ensure_calendar(self, days: Days) -> None:
        """Fill the calendar once and extend it to cover the run days."""
        stored = self.read("dim_date")
        span = stored.agg(F.min("full_date"), F.max("full_date")).first()
        lo, hi = span[0], span[1]
        if lo is None:
            self.append("dim_date", calendar(self.spark, min(CALENDAR_START, days.first), max(CALENDAR_END, days.last)))
            return
        if days.first < lo:
            self.append("dim_date", calendar(self.spark, days.first, lo - dt.timedelta(days=1)))
        if days.last > hi:
            self.append("dim_date", calendar(self.spark, hi + dt.timedelta(days=1), days.last))

    def ingest(self, feeds: Feeds, up_to_load: int | None = None) -> None:
        """Apply every load not yet applied (up to ``up_to_load``), first delivery wins.

        Only the pending loads are read (a pushed-down filter on ``load_id``);
        the stored keys are read as one pruned column for the anti join.
        """
        applied = {
            r.table_name: r.last for r in
            self.read("_ingest_log").groupBy("table_name").agg(F.max("load_id").alias("last")).collect()
        }
        plans = [
            ("raw_orders", feeds.orders, ingest.raw_orders, "order_id"),
            ("raw_customers", feeds.customers, ingest.raw_customers, "customer_id"),
            ("raw_products", feeds.products, ingest.raw_products, "product_id"),
        ]
        for name, feed, land, key in plans:
            last = applied.get(name)
            pending = feed if last is None else feed.where(F.col("load_id") > last)
            if up_to_load is not None:
                pending = pending.where(F.col("load_id") <= up_to_load)
            top = pending.agg(F.max("load_id")).first()[0]
            if top is None:
                continue
            if name == "raw_orders":
                self.append(name, land(pending, stored=self.read(name), packed=True))
            else:
                self.append(name, keys_absent(land(pending), self.read(name), [key]))
            self.append("_ingest_log", self.spark.createDataFrame([(name, top)], TABLES["_ingest_log"][0]))

    def stage(self, days: Days) -> None:
        """Stage the raw rows created on the run days; stored staged rows never change."""
        raw_c = self.read("raw_customers")
        raw_p = self.read("raw_products")
        customers = staging.clean_customer(
            raw_c.withColumn("created_date", F.to_date("created_at")).where(days.contains(F.col("created_date")))
        )
        stored_c = self.read("stg_customers").where(days.contains(F.col("created_date")))
        self._append_tracked("stg_customers", keys_absent(customers, stored_c, ["customer_id"]))
        products = staging.clean_product(
            raw_p.withColumn("created_date", F.to_date("created_at")).where(days.contains(F.col("created_date")))
        )
        stored_p = self.read("stg_products").where(days.contains(F.col("created_date")))
        self._append_tracked("stg_products", keys_absent(products, stored_p, ["product_id"]))
        raw_o = pack_ids(self.read("raw_orders").where(days.contains(F.col("created_date"))))
        stored_o = self.read("stg_orders").where(days.contains(F.col("order_date")))
        raw_o, in_place = self._not_stored(raw_o, pack_ids(stored_o.select("order_id")))
        # Few orders lack their customer: those ids are sent to the orders, which stay where they are.
        known_c, known_p = pack_ids(raw_c.select("customer_id")), pack_ids(raw_p.select("product_id"))
        unknown_c = self._keep("unknown", keys_absent(raw_o.select("customer_id").distinct(), known_c, ["customer_id"]))
        few = unknown_c.count() <= SHARED_ROWS, known_p.count() <= SHARED_ROWS
        orders = staging.flag_orders(
            raw_o, known_c, F.broadcast(known_p) if few[1] else known_p, F.broadcast(unknown_c) if few[0] else None)
        self._append_tracked("stg_orders", orders, by_day=in_place and all(few))

    def rejudge_orders(self, days: Days) -> None:
        """Judge again the staged orders of these days that lacked a parent; the
        days that hold any are rewritten."""
        stored = self.read("stg_orders").where(days.contains(F.col("order_date")))
        lacking = F.coalesce(F.col("invalid_reason").isin(staging.NO_CUSTOMER, staging.NO_PRODUCT), F.lit(False))
        waiting = stored.where(lacking)
        raw = self.read("raw_orders").where(days.contains(F.col("created_date"))).join(waiting.select("order_id"), "order_id", "left_semi")
        judged = staging.flag_orders(raw, self.read("raw_customers").select("customer_id"), self.read("raw_products").select("product_id"))
        kept = stored.where(~lacking).join(waiting.select("order_date").distinct(), "order_date", "left_semi")
        schema = TABLES["stg_orders"][0]
        self.replace("stg_orders", schemas.conform(kept, schema).unionByName(schemas.conform(judged, schema)))

    def load_dimensions(self, days: Days) -> None:
        """Open versions for new valid customers; upsert valid staged products."""
        staged_c = self.read("stg_customers").where(days.contains(F.col("created_date")))
        new_versions = dimensions.new_customer_versions(staged_c, self.read("dim_customers"))
        keyed = assign_keys(new_versions, ["customer_id"], "customer_key", self._max_key("dim_customers", "customer_key"))
        self._append_tracked("dim_customers", keyed)

        staged_p = self.read("stg_products").where(days.contains(F.col("created_date")))
        batch = dimensions.product_rows(staged_p, keep_day=True)
        stored = self.read("dim_products")
        attrs = ["product_id", *dimensions.PRODUCT_ATTRS]
        same = stored.select(*[F.col(c).alias(f"_s_{c}") for c in attrs])
        changed = batch.join(same, [batch[c].eqNullSafe(same[f"_s_{c}"]) for c in attrs], "left_anti")
        if changed.isEmpty():
            return
        new = keys_absent(changed, stored, ["product_id"])
        new_keys = assign_keys(new, ["product_id"], "product_key", self._max_key("dim_products", "product_key"))
        merged = upsert(
            stored, changed.join(new_keys.select("product_id", "product_key"), "product_id", "left"),
            ["product_id"], update_columns=list(dimensions.PRODUCT_ATTRS),
        )
        self.replace("dim_products", merged)

    def linked_through(self) -> dt.date | None:
        """The last finished day, if any, whether this run repeats it or not:
        what was stored by then links orders of every day run again."""
        return max(self.finished_days(), default=None)

    def load_facts(self, days: Days, linked_through: dt.date | None) -> None:
        """Link the valid staged orders of the run days that are not facts yet."""
        staged = self.read("stg_orders").where(days.contains(F.col("order_date")))
        stored_ids = self.read("fct_orders").where(days.contains_date_ids(F.col("date_key"))).select("order_id")
        pending, _ = self._not_stored(pack_ids(staged), pack_ids(stored_ids))
        customers = self.read("dim_customers").where(F.col("is_current")).select(
            "customer_id", "customer_key", "city", "age_group", "valid_from", F.col("valid_from").alias("link_from")
        )
        products = self.read("dim_products").select(
            "product_id", "product_key", "name", "category", "cost_price", F.col("created_date").alias("link_from")
        )
        linked = facts.link_orders(pending, pack_ids(customers), self._shared_if_few(pack_ids(products)), self.read("dim_date"), linked_through)
        # Written down as numbering reads them twice.
        linked = self._keep("linked", linked.select(*[c for c in schemas.FCT_ORDERS.names if c != "order_key"]))
        keyed = assign_keys(linked, ["order_id"], "order_key", self._max_key("fct_orders", "order_key"))
        self._append_tracked("fct_orders", keyed)

    def stored_facts(self, days: Days | None = None) -> DataFrame:
        """Facts with natural keys and the attributes of the versions they were loaded with."""
        f = self.read("fct_orders")
        if days is not None:
            f = f.where(days.contains_date_ids(F.col("date_key")))
        c = self.read("dim_customers").select(
            "customer_key", "customer_id", "city", "age_group", F.col("valid_from").alias("customer_valid_from")
        )
        p = self._shared_if_few(self.read("dim_products").select("product_key", "product_id", F.col("name").alias("product_name"), "category"))
        return f.join(c, "customer_key").join(p, "product_key").withColumn(
            "order_date", F.date_add(F.lit(CALENDAR_START), F.col("date_key") - 1)
        )

    def refresh_marts(self, days: Days) -> None:
        """Recompute the marts of the run days from one pruned read of the facts."""
        stored = self.read("fct_orders").where(days.contains_date_ids(F.col("date_key"))).withColumn(
            "order_date", F.date_add(F.lit(CALENDAR_START), F.col("date_key") - 1))
        daily = marts.daily_revenue(stored, days.frame(self.spark))
        # One row per calendar day: small enough to rewrite whole.
        self.replace("mart_daily_revenue", upsert(self.read("mart_daily_revenue"), daily, ["report_date"]))
        measures = ["units_sold", "revenue", "profit", "profit_margin"]
        # Keys stand for products until the orders of each are summed up.
        text = F.lit(None).cast("string")
        sums = marts.product_performance(stored.withColumns({"product_id": F.col("product_key"), "product_name": text, "category": text}))
        products = self._shared_if_few(self.read("dim_products").select(
            F.col("product_key").cast("string").alias("key"), "product_id", F.col("name").alias("product_name"), "category"))
        sums = sums.withColumnRenamed("product_id", "key").drop("product_name", "category").join(products, "key")
        fresh_p = self._keep("products", schemas.conform(sums, schemas.MART_PRODUCT_PERFORMANCE))
        stored_p = self.read("mart_product_performance").where(days.contains(F.col("report_date")))
        self._replace_tracked(
            "mart_product_performance",
            upsert(stored_p, fresh_p, ["report_date", "product_id"], update_columns=measures), fresh_p,
        )
        # A version's key stands for its customer, and whether an order has an id is all
        # that counts, so that neither text is dealt out.
        versions = self.read("dim_customers").select("customer_key", "city", "age_group", F.col("valid_from").alias("customer_valid_from"))
        linked = stored.join(versions, "customer_key").withColumns(
            {"customer_id": F.col("customer_key"), "order_id": F.when(F.col("order_id").isNotNull(), 1)})
        fresh_s = self._keep("segments", marts.customer_segments(linked))
        stored_s = self.read("mart_customer_segments").where(days.contains(F.col("report_date")))
        self._replace_tracked(
            "mart_customer_segments", upsert(stored_s, fresh_s, ["report_date", "city", "age_group"]), fresh_s
        )

    # Write tracking for per-day load counts.
    def _rows_per_day(self, name: str) -> Counter:
        """Stored rows of each day, of which there are few."""
        day = F.date_add(F.lit(CALENDAR_START), F.col("date_key") - 1) if name == "fct_orders" else F.col(DAY_COLUMNS[name])
        return Counter({r.day: r["count"] for r in self.read(name).groupBy(day.alias("day")).count().collect()})

    def _append_tracked(self, name: str, rows: DataFrame, by_day: bool = False) -> None:
        """Append rows and note by how many each day has grown.

        ``rows`` may depend on the table itself: a plan reads the files that were there
        when it was made, so tasks that are repeated do not see the new ones.
        """
        before = self._rows_per_day(name)
        self.append(name, rows, by_day)
        self.written.setdefault(name, []).extend((self._rows_per_day(name) - before).items())

    def _replace_tracked(self, name: str, rows: DataFrame, fresh: DataFrame) -> None:
        self.replace(name, rows)
        counts = fresh.groupBy(F.col("report_date").alias("run_date")).count().collect()
        self.written.setdefault(name, []).extend((r.run_date, r["count"]) for r in counts)

    def write_counts(self) -> DataFrame:
        """Rows written per run day and step during this object's runs."""
        rows = [(day, name, n) for name, items in self.written.items() for day, n in items]
        df = self.spark.createDataFrame(rows, "run_date date, step string, rows_written bigint")
        return df.groupBy("run_date", "step").agg(F.sum("rows_written").alias("rows_written"))

    # Runs.
    def run(
        self, feeds: Feeds, days: Days, up_to_load: int | None = None,
        link_as_of_order_date: bool = False, skip_finished: bool = False,
    ) -> Days:
        """Carry ``days`` from the feeds to the marts and record them as finished.

        With ``skip_finished`` days already finished are left out (a restarted
        backfill); with ``link_as_of_order_date`` parents link only orders
        dated on or after their creation, even on a rerun.
        """
        self.repair()
        if skip_finished:
            days = days.minus(self.finished_days())
            if not days.days:
                return days
        self.ensure_calendar(days)
        self.ingest(feeds, up_to_load)
        through = None if link_as_of_order_date else self.linked_through()
        self._checkpoint("before:stage")
        self.stage(days)
        self.load_dimensions(days)
        self.load_facts(days, through)
        self.refresh_marts(days)
        self._record_days(days)
        return days

    def refresh(self, feeds: Feeds) -> Days:
        """Apply the loads not yet applied and recompute only the days that their
        new orders fall on.

        New customers and products are staged on their own days.  All orders of
        a touched day are judged and linked afresh, so one that waited for a
        parent counts now; other days keep their facts and marts.
        """
        self.repair()
        known = self.read("raw_orders").select("order_id")
        last = self.read("_ingest_log").where("table_name = 'raw_orders'").agg(F.max("load_id")).first()[0]
        new = keys_absent(ingest.raw_orders(feeds.orders.where(F.col("load_id") > F.lit(last if last is not None else -1))), known, ["order_id"])
        found = new.select("created_date").where(F.col("created_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
        touched = Days.of(r.created_date for r in found.distinct().collect())  # at most the days of the calendar
        every_day = Days.span(CALENDAR_START, CALENDAR_END)
        self.ensure_calendar(every_day)
        self.ingest(feeds)
        self.stage(every_day)
        self.load_dimensions(every_day)
        if touched.days:
            self.rejudge_orders(touched)
            self.load_facts(touched, None)
            self.refresh_marts(touched)
        return touched

    def run_range(self, feeds: Feeds, start: dt.date, end: dt.date, **kw) -> Days:
        return self.run(feeds, Days.span(start, end), **kw)
