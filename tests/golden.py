"""A small hand-built shop (made up for the tests) with every validation rule,
rounding edge and linking gap, written as feed files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesdock import schemas

D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)


def at(day: dt.date, h=12, m=0, s=0, us=0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, h, m, s, us)


def _m(v):
    return None if v is None else Decimal(v)


CUSTOMERS = [
    # customer_id, full_name, email, city, age, created
    ("c1", " An Le ", " AN@EXAMPLE.COM ", "Hue", 24, at(D1)),
    ("c2", "Binh", "b@example.com", "Hue", 18, at(D1)),
    ("c3", "Chi", None, "Ha Noi", 17, at(D1)),
    ("c4", "  ", "bad", "Hue", 101, at(D1)),
    ("c5", "Em", "bad", "Hue", 25, at(D1)),
    ("c6", "Giang", "g@example.com", "Hue", 15, at(D1)),
    ("c7", "Hoa", "@", "Da Nang", 54, at(D2)),
    ("c8", "Khanh", "k@example.com", "Hue", None, at(D1)),
    ("c9", "Lan", "l@example.com", "Hue", 35, at(D1)),
]

PRODUCTS = [
    # product_id, name, category, cost, sell
    ("p1", " Pro Lamp ", "Electronics", "60.00", "100.00"),
    ("p2", "Eco Atlas", "Books", "10.00", "30.00"),
    ("p3", "Mini Ball", "Sports", "0.00", "10.00"),
    ("p4", "Mini Net", "Sports", "5.00", "0.00"),
    ("p5", "Mini Bat", "Sports", "12.00", "10.00"),
    ("p6", "Ultra Soap", "Beauty", None, "20.00"),
]

ORDERS = [
    # order_id, customer, product, quantity, unit_price, status, created_at
    ("o01", "c1", "p1", 2, "95.00", "completed", at(D1, 0)),
    ("o02", "c1", "p2", 1, "30.01", "completed", at(D1)),
    ("o03", "c2", "p2", 3, "27.00", "completed", at(D1, 23, 59, 59, 999999)),
    ("o04", "c3", "p1", 1, "99.97", "completed", at(D1)),
    ("o05", "c2", "p1", 1, "100.00", "cancelled", at(D1)),
    ("o06", "c2", "p2", 2, "30.00", "pending", at(D1)),
    ("o07", "c8", "p2", 1, "30.00", None, at(D1)),
    ("o08", "cX", "p1", 0, "0.00", "refunded", at(D1)),
    ("o09", "c1", "p1", 1, "0.00", "completed", at(D1)),
    ("o10", "c1", "p1", 1, "100.00", "Completed", at(D1)),
    ("o11", "cX", "pX", 1, "100.00", "completed", at(D1)),
    ("o12", "c1", "pX", 1, "100.00", "completed", at(D1)),
    ("o13", "c5", "p1", 1, "100.00", "completed", at(D1)),
    ("o14", "c1", "p5", 1, "10.00", "completed", at(D1)),
    ("o15", "c7", "p1", 1, "100.00", "completed", at(D1)),
    ("o16", "c7", "p6", 1, "20.00", "completed", at(D2, 0)),
    ("o17", "c9", "p2", None, "30.00", "completed", at(D2)),
]


def write_feeds(spark, folder: str) -> None:
    """Write the golden feeds; every row lands in load 1 an hour after creation."""
    load = dt.timedelta(hours=1)
    customers = [(c, n, e, city, age, t, t + load, 1) for c, n, e, city, age, t in CUSTOMERS]
    products = [(p, n, cat, _m(c), _m(s), at(D1), at(D1) + load, 1) for p, n, cat, c, s in PRODUCTS]
    orders = [(o, c, p, q, _m(u), st, t, t + load, 1) for o, c, p, q, u, st, t in ORDERS]
    for name, rows, schema in (
        ("customer_feed", customers, schemas.CUSTOMER_FEED),
        ("product_feed", products, schemas.PRODUCT_FEED),
        ("order_feed", orders, schemas.ORDER_FEED),
        ("customer_updates", [], schemas.CUSTOMER_UPDATES),
        ("product_updates", [], schemas.PRODUCT_UPDATES),
        ("order_drop_text", [], schemas.ORDER_DROP_TEXT),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
