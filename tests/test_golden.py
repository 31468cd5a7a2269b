"""The hand-built shop gives the results worked out by hand."""

from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from salesdock import jobs
from tests.golden import D1, D2, D3, write_feeds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    write_feeds(spark, path)
    return path


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_rules_and_cleaning(spark, folder):
    rows = by_key(jobs.stage_customers(spark, folder), "customer_id")
    assert rows["c1"].full_name == "An Le" and rows["c1"].email == "an@example.com"
    assert {k: (r.age_group, r.invalid_reason) for k, r in rows.items()} == {
        "c1": ("18-24", None), "c2": ("18-24", None), "c3": ("55+", None),
        "c4": ("55+", "Missing or empty full name"), "c5": ("25-34", "Invalid email format"),
        "c6": ("55+", "Age out of range (16-100)"), "c7": ("45-54", None), "c8": ("55+", None),
        "c9": ("35-44", None),
    }
    assert all(r.is_valid == (r.invalid_reason is None) for r in rows.values())


def test_product_margins_and_rules(spark, folder):
    rows = by_key(jobs.stage_products(spark, folder), "product_id")
    assert {k: (r.margin_pct, r.invalid_reason) for k, r in rows.items()} == {
        "p1": (Dec("40.00"), None), "p2": (Dec("66.67"), None), "p3": (Dec("100.00"), "Invalid cost price"),
        "p4": (None, "Invalid sell price"), "p5": (Dec("-20.00"), "Sell price below cost"), "p6": (None, None),
    }
    assert rows["p1"].name == "Pro Lamp"


def test_order_rules_and_links(spark, folder):
    staged = by_key(jobs.stage_orders(spark, folder), "order_id")
    reasons = {k: r.invalid_reason for k, r in staged.items() if r.invalid_reason}
    assert reasons == {
        "o08": "Invalid quantity", "o09": "Invalid unit price", "o10": "Unknown status",
        "o11": "Customer not found", "o12": "Product not found",
    }
    assert staged["o17"].total_amount is None
    facts = by_key(jobs.load_fct_orders(spark, folder), "order_id")
    assert set(facts) == {"o01", "o02", "o03", "o04", "o05", "o06", "o07", "o16", "o17"}
    assert facts["o01"].profit == Dec("70.00") and facts["o16"].profit is None
    unlinked = by_key(jobs.unlinked_valid_orders(spark, folder), "order_id")
    assert {k: r.reason for k, r in unlinked.items()} == {
        "o13": "customer not in dimension", "o14": "product not in dimension", "o15": "customer later than order",
    }


def test_daily_revenue(spark, folder):
    mart = by_key(jobs.mart_daily_revenue(spark, folder), "report_date")
    assert tuple(mart[D1])[1:] == (7, 4, 1, 1, Dec("590.98"), Dec("400.98"), Dec("180.98"), Dec("14.29"), Dec("100.25"))
    assert tuple(mart[D2])[1:] == (2, 2, 0, 0, Dec("20.00"), Dec("20.00"), None, Dec("0.00"), Dec("20.00"))
    assert tuple(mart[D3])[1:] == (0, 0, 0, 0, None, None, None, None, None)
    assert len(mart) == 1096


def test_product_performance(spark, folder):
    rows = {(r.report_date, r.product_id): tuple(r)[2:] for r in jobs.mart_product_performance(spark, folder).collect()}
    assert rows == {
        (D1, "p1"): ("Pro Lamp", "Electronics", 3, Dec("289.97"), Dec("109.97"), Dec("37.92")),
        (D1, "p2"): ("Eco Atlas", "Books", 4, Dec("111.01"), Dec("71.01"), Dec("63.97")),
        (D2, "p2"): ("Eco Atlas", "Books", None, None, None, None),
        (D2, "p6"): ("Ultra Soap", "Beauty", 1, Dec("20.00"), None, None),
    }


def test_customer_segments(spark, folder):
    rows = {(r.report_date, r.city, r.age_group): tuple(r)[3:] for r in jobs.mart_customer_segments(spark, folder).collect()}
    assert rows == {
        (D1, "Ha Noi", "55+"): (1, 1, Dec("99.97"), Dec("99.97")),
        (D1, "Hue", "18-24"): (2, 3, Dec("100.34"), Dec("301.01")),
        (D2, "Da Nang", "45-54"): (1, 1, Dec("20.00"), Dec("20.00")),
        (D2, "Hue", "35-44"): (1, 1, None, None),
    }


def test_top_reports_put_null_revenue_first(spark, folder):
    top = jobs.top_products(spark, folder).collect()
    assert top[0].revenue is None and top[1].revenue == Dec("289.97")
    seg = jobs.top_segments(spark, folder).collect()
    assert seg[0].total_revenue is None


def test_layer_counts_never_increase(spark, folder):
    counts = {r.layer: r.order_count for r in jobs.layer_counts(spark, folder).collect()}
    assert counts == {"raw": 17, "staged": 17, "staged_valid": 12, "fact": 9}


def test_reconciliation_balances(spark, folder):
    rows = jobs.mart_reconciliation(spark, folder).where(F.col("report_date").isin(D1, D2)).collect()
    assert all(r.balanced for r in rows)
