"""Runs of the stored warehouse on the hand-built shop: day by day against one
range, reruns, replays and restarts after a stop."""

from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from salesdock.plans import scenarios
from salesdock.plans.warehouse import Days, StopRequested, StoredWarehouse
from salesdock.sources.feeds import Feeds
from tests.golden import D1, D2, D3, write_feeds

NO_KEYS = {
    "dim_customers": ["customer_key"], "dim_products": ["product_key"],
    "fct_orders": ["order_key", "customer_key", "product_key"],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden-feeds"))
    write_feeds(spark, path)
    return Feeds(spark, path)


def fresh(spark, tmp_path_factory, stop_at=None, root=None):
    return StoredWarehouse(spark, root or str(tmp_path_factory.mktemp("wh")), stop_at)


def snapshot(wh, names=("stg_orders", "dim_customers", "dim_products", "fct_orders", "mart_daily_revenue",
                        "mart_product_performance", "mart_customer_segments"), drop_keys=False):
    out = {}
    for n in names:
        df = wh.read(n)
        if drop_keys:
            df = df.drop(*NO_KEYS.get(n, []))
        out[n] = sorted(map(tuple, df.collect()), key=repr)
    return out


def revenue(wh, day):
    return wh.read("mart_daily_revenue").where(F.col("report_date") == day).first()


@pytest.fixture(scope="module")
def daily(spark, feeds, tmp_path_factory):
    wh = fresh(spark, tmp_path_factory)
    for d in (D1, D2, D3):
        wh.run(feeds, Days.span(d, d))
    return wh


def test_day_by_day_gives_golden_revenue(daily):
    assert revenue(daily, D1).net_revenue == Dec("400.98")
    assert revenue(daily, D1).total_orders == 7
    assert revenue(daily, D2).total_profit is None
    assert revenue(daily, D3).total_orders == 0


def test_range_equals_day_by_day(spark, feeds, tmp_path_factory, daily):
    wh = fresh(spark, tmp_path_factory)
    wh.run(feeds, Days.span(D1, D3))
    got = snapshot(wh, drop_keys=True)
    want = snapshot(daily, drop_keys=True)
    for name in got:
        if name == "mart_daily_revenue":
            days = lambda rows: [r for r in rows if r[0] in (D1, D2, D3)]
            assert days(got[name]) == days(want[name])
        else:
            assert got[name] == want[name], name


def test_rerun_changes_nothing(spark, feeds, tmp_path_factory):
    wh = fresh(spark, tmp_path_factory)
    for d in (D1, D2):
        wh.run(feeds, Days.span(d, d))
    before = snapshot(wh)
    wh.run(feeds, Days.span(D2, D2))
    assert snapshot(wh) == before


def test_replaying_an_earlier_day_links_parents_that_arrived_since(spark, feeds, tmp_path_factory):
    wh = fresh(spark, tmp_path_factory)
    for d in (D1, D2):
        wh.run(feeds, Days.span(d, d))
    keys = {r.product_id: r.product_key for r in wh.read("dim_products").collect()}
    wh.run(feeds, Days.span(D1, D1))
    row = revenue(wh, D1)
    assert (row.total_orders, row.net_revenue) == (8, Dec("500.98"))
    assert {r.product_id: r.product_key for r in wh.read("dim_products").collect()} == keys


@pytest.mark.parametrize("stop_at", ["before:stg_orders", "after:dim_customers", "during:mart_customer_segments",
                                     "during:mart_product_performance", "before:_run_log"])
def test_restart_after_stop_matches_uninterrupted(spark, feeds, tmp_path_factory, daily, stop_at):
    root = str(tmp_path_factory.mktemp("wh-stop"))
    StoredWarehouse(spark, root).run(feeds, Days.span(D1, D1))
    with pytest.raises(StopRequested):
        StoredWarehouse(spark, root, stop_at).run(feeds, Days.span(D1, D3), skip_finished=True)
    wh = StoredWarehouse(spark, root)
    wh.run(feeds, Days.span(D1, D3), skip_finished=True)
    assert snapshot(wh, drop_keys=True) == snapshot(daily, drop_keys=True)
    for name, keys in NO_KEYS.items():
        for k in keys[:1]:
            vals = [r[0] for r in wh.read(name).select(k).collect()]
            assert len(vals) == len(set(vals)) and None not in vals


def test_rerunning_both_days_links_parents_that_arrived_since(spark, feeds, tmp_path_factory):
    wh = fresh(spark, tmp_path_factory)
    for d in (D1, D2):
        wh.run(feeds, Days.span(d, d))
    wh.run(feeds, Days.span(D1, D2))
    row = revenue(wh, D1)
    assert (row.total_orders, row.net_revenue) == (8, Dec("500.98"))


@pytest.fixture
def no_small_tables(spark):
    """Joins as Spark plans them for tables that are too large to be sent whole."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plans_of_appends(wh, monkeypatch):
    """The plans of what is appended to each table from now on."""
    plans, append = {}, wh.append

    def noted(name, rows, *how):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        append(name, rows, *how)

    monkeypatch.setattr(wh, "append", noted)
    return plans


def test_staging_and_staging_again_leave_orders_where_they_are(spark, feeds, tmp_path_factory, monkeypatch, no_small_tables, daily):
    wh = fresh(spark, tmp_path_factory)
    wh.ingest(feeds)
    plans = plans_of_appends(wh, monkeypatch)
    for _ in range(2):
        wh.stage(Days.span(D1, D3))
        assert "hashpartitioning" not in plans["stg_orders"]
    assert snapshot(wh, ["stg_orders"]) == snapshot(daily, ["stg_orders"])


def test_orders_meet_many_unknown_customers_and_new_ids_too(spark, feeds, tmp_path_factory, monkeypatch, daily):
    monkeypatch.setattr("salesdock.plans.warehouse.SHARED_ROWS", 0)
    wh = fresh(spark, tmp_path_factory)
    wh.run(feeds, Days.span(D1, D2))
    wh.run(feeds, Days.span(D2, D3))
    assert snapshot(wh, ["stg_orders"]) == snapshot(daily, ["stg_orders"])
    assert snapshot(wh, ["mart_product_performance"]) == snapshot(daily, ["mart_product_performance"])


def test_stored_ids_take_half_the_space_of_their_text(spark, tmp_path_factory):
    wh = fresh(spark, tmp_path_factory)
    ids = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("customer_id"))
    wh.append("raw_customers", ids.select("customer_id", *[F.lit(None).alias(c) for c in wh.read("raw_customers").columns if c != "customer_id"]))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(wh.path("raw_customers"))
    assert files.agg(F.sum("length")).first()[0] < 20_000 * 24


def test_digests_count_changed_rows(spark):
    def digests(*rows):
        return scenarios.row_digests(spark.createDataFrame(rows, "x string, y string"))

    before = digests(("a", None), ("b", "c"), ("b", "c"), (None, None))
    assert scenarios.rows_changed(before, before) == 0
    assert scenarios.rows_changed(before, digests((None, "a"), ("b", "c"), (None, None))) == 3


def test_exports_hold_one_compact_file_a_day(spark, daily, tmp_path):
    scenarios.export_marts(daily, Days.span(D1, D2), str(tmp_path))
    for mart, table in scenarios.EXPORTS.items():
        out, stored = spark.read.parquet(str(tmp_path / mart)), daily.read(table).where(F.col("report_date").between(D1, D2))
        assert sorted(out.select(stored.columns).collect(), key=repr) == sorted(stored.collect(), key=repr)
        files = [list(day.glob("*.parquet")) for day in (tmp_path / mart).glob("report_date=*")]
        assert files and all(len(x) == 1 and x[0].name.endswith(".zstd.parquet") for x in files)
