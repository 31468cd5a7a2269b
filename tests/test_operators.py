"""Operators checked against brute-force Python on small rows built here."""

import datetime as dt
import pytest
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from salesdock.functions import pack_ids, unpack_ids
from salesdock.operators.dedup import first_by_key
from salesdock.operators.keyed import insert_if_absent, join_parents, keys_absent, upsert
from salesdock.operators.sampling import stratified_sample
from salesdock.operators.surrogate import assign_keys, assign_keys_by_batch
from salesdock.plans import reports
from salesdock.sources.stored import read_stored


def test_upsert_matches_keys_null_safely(spark):
    target = spark.createDataFrame([("d", None, "x", 1), ("d", "Hue", "y", 2), ("e", "Hue", "z", 3)],
                                   "day string, city string, label string, n int")
    batch = spark.createDataFrame([("d", None, None, 10), ("f", "Hue", "new", 5)],
                                  "day string, city string, label string, n int")
    out = {(r.day, r.city): (r.label, r.n) for r in upsert(target, batch, ["day", "city"]).collect()}
    assert out == {("d", None): (None, 10), ("d", "Hue"): ("y", 2), ("e", "Hue"): ("z", 3), ("f", "Hue"): ("new", 5)}
    only_n = {(r.day, r.city): (r.label, r.n) for r in upsert(target, batch, ["day", "city"], ["n"]).collect()}
    assert only_n[("d", None)] == ("x", 10) and only_n[("f", "Hue")] == ("new", 5)


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2)], "k string, v int")
    assert sorted(map(tuple, insert_if_absent(target, batch, ["k"]).collect())) == [("b", 2)]


def test_first_by_key_prefers_earliest_then_tiebreak(spark):
    rows = [("a", 2, "late"), ("a", 1, "z"), ("a", 1, "b"), ("b", None, "n"), ("b", 5, "m")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in first_by_key(df, ["k"], ["t"], ["v"]).collect()}
    assert got == {"a": (1, "b"), "b": (5, "m")}


def test_surrogate_keys_are_unique_and_ignore_partitioning(spark):
    ids = spark.range(5000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("nk"))
    a = {r.nk: r.key for r in assign_keys(ids.repartition(7), ["nk"], "key", 100).collect()}
    b = {r.nk: r.key for r in assign_keys(ids.repartition(3), ["nk"], "key", 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))


def test_batch_keys_follow_batch_order(spark):
    rows = spark.createDataFrame([(f"c{i}", i % 4) for i in range(200)], "nk string, batch int")
    out = assign_keys_by_batch(rows, ["nk"], "batch", "key", 0).collect()
    by_batch = {}
    for r in out:
        by_batch.setdefault(r.batch, []).append(r.key)
    assert sorted(k for ks in by_batch.values() for k in ks) == list(range(1, 201))
    for b in range(3):
        assert max(by_batch[b]) < min(by_batch[b + 1])


def test_sample_is_reproducible_and_near_its_fraction(spark):
    df = spark.range(200000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("s"))
    a = stratified_sample(df.repartition(11), "k", "s", default=0.01, seed=5)
    b = stratified_sample(df.repartition(2), "k", "s", default=0.01, seed=5)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    n = a.count()
    assert abs(n - 2000) < 4 * (2000 ** 0.5) + 1


def brute_history(first, changes):
    """Versions by replaying changes one day at a time."""
    out = {}
    for cid, (start, attrs) in first.items():
        days = {start: attrs}
        per_day = {}
        for c, day, ts, a in changes:
            if c == cid and day >= start:
                key = (-ts, tuple("" if v is None else "~" + v for v in (a[2], a[1], a[0], a[3])))
                if day not in per_day or key < per_day[day][0]:
                    per_day[day] = (key, a)
        for day, (_, a) in per_day.items():
            days[day] = a
        versions = []
        for day in sorted(days):
            if not versions or versions[-1][1] != days[day]:
                versions.append((day, days[day]))
        for i, (day, a) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else dt.date(9999, 12, 31)
            out[(cid, day)] = (a, end, i + 1 == len(versions))
    return out


def test_upsert_rejects_a_repeated_key(spark):
    from salesdock.operators.keyed import upsert as merge

    stored = spark.createDataFrame([(1, "a")], "k int, v string")
    assert merge(stored, spark.createDataFrame([(2, "b")], "k int, v string"), ["k"]).count() == 2
    with pytest.raises(Exception, match="repeats a key"):
        merge(stored, spark.createDataFrame([(2, "b"), (2, "c")], "k int, v string"), ["k"]).collect()


def test_amounts_that_do_not_fit_are_listed(spark):
    from salesdock.plans.staging import amount_overflows

    rows = [("a", "c", 200, 999999.99), ("b", "c", 2, 5.0), ("d", "c", None, 5.0)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, quantity int, unit_price double")
    orders = orders.withColumn("unit_price", orders["unit_price"].cast("decimal(10,2)"))
    assert [(r.order_id, str(r.exact_amount)) for r in amount_overflows(orders).collect()] == [("a", "199999998.00")]


def test_a_hot_key_is_split_between_tasks(spark):
    """Half of all rows share one key; the parents were grouped by it before."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("key"), "id")
        parents = spark.range(3000).select((F.col("id") % 999).alias("key")).groupBy("key").count()
        for how, want in (("inner", 199_800), ("left", 200_000)):
            joined = join_parents(rows, parents, "key", how)
            assert len(joined.collect()) == want
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_next_products_cross_days_and_skip_repeats(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [("c", f"o{i}", p, at(d, h), "completed") for i, (p, d, h) in enumerate(
        [("a", 1, 9), ("b", 1, 12), ("b", 3, 1), ("a", 3, 2), ("b", 7, 1), ("d", 9, 5)])]
    rows += [("e", "p1", "a", at(1, 1), "completed"), ("e", "p2", "x", at(1, 2), "pending"), ("e", "p3", "d", at(2, 1), "completed")]
    table = spark.createDataFrame(rows, "customer_id string, order_id string, product_id string, created_at timestamp, status string")
    got = reports.next_products(table.withColumn("order_date", F.to_date("created_at"))).collect()
    assert {(r.product_id, r["rank"]): (r.next_product_id, r.times, r.share_pct) for r in got} == {
        ("a", 1): ("b", 2, Dec("66.67")), ("a", 2): ("d", 1, Dec("33.33")),
        ("b", 1): ("a", 1, Dec("50.00")), ("b", 2): ("d", 1, Dec("50.00")),
    }


def test_costs_too_large_to_store_are_listed(spark):
    from salesdock.plans.facts import cost_overflows

    products = spark.createDataFrame([("p", Dec("99999999.00")), ("q", None)], "product_id string, cost_price decimal(10,2)")
    columns = "order_id string, product_id string, quantity int, unit_price decimal(10,2), cost_amount decimal(10,2), profit decimal(10,2)"
    facts = spark.createDataFrame([
        ("a", "p", 2, Dec("1.00"), None, None), ("b", "p", 1, Dec("1.00"), Dec("99999999.00"), Dec("-99999998.00")), ("c", "q", 2, Dec("1.00"), None, None)], columns)
    assert [(r.order_id, str(r.exact_cost), str(r.exact_profit)) for r in cost_overflows(facts, products).collect()] == [("a", "199999998.00", "-199999996.00")]


def test_packed_ids_take_half_the_room_and_come_back_as_they_were(spark):
    # Made-up ids: a UUID, ones that only look like it, and others of 0 to 16 characters.
    ids = ["0123abcd-0123-4567-89ab-0123456789ab", "0123ABCD-0123-4567-89AB-0123456789AB", "0123abcd-0123-4567-89ab-0123456789a\n",
           "0123abcd0123-4567-89ab-0123456789ab-", "0123456789abcdef", "é" * 8, "c1", "", None]
    rows = spark.createDataFrame([(i, x, x) for i, x in enumerate(ids)], "n int, order_id string, note string")
    packed = pack_ids(rows)
    assert len(packed.first().order_id) == 16 and packed.schema["note"].dataType.simpleString() == "string"
    assert packed.select("order_id").distinct().count() == len(ids)
    assert [r.order_id for r in unpack_ids(pack_ids(packed)).orderBy("n").collect()] == ids


def test_rows_are_not_matched_with_a_table_that_was_never_written(spark, tmp_path):
    rows = spark.createDataFrame([("o1",)], "order_id string")
    absent = keys_absent(rows, read_stored(spark, str(tmp_path / "orders"), rows.schema), ["order_id"])
    assert "Join" not in absent._jdf.queryExecution().optimizedPlan().toString()
    assert absent.count() == 1


def test_cube_counts_customers_where_they_are(spark, capsys):
    columns = "order_date date, category string, city string, age_group string, customer_id string, status string, total_amount decimal(18,2), profit decimal(18,2)"
    day = dt.date(2024, 5, 3)
    rows = [(day, category, city, "26-35", customer, "completed", Dec(10), Dec(1)) for category, city, customer in (
        ("a", "x", "c1"), ("a", "x", "c1"), ("b", "x", "c1"), ("b", None, "c2"))]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cube = reports.sales_cube(spark.createDataFrame(rows, columns))
        cube.explain()
        found = {(r.level, r.category, r.city): (r.orders, r.customers, r.revenue) for r in cube.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found["", None, None] == (4, 2, 40)
    assert found["category", "b", None] == (2, 2, 20)
    assert found["city", None, None] == (1, 1, 10) and found["city", None, "x"] == (3, 1, 30)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert shuffles and not any("customer_id" in line and ("grouping_id" in line or "level" in line) for line in shuffles)
