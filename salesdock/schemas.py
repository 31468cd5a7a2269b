"""Explicit schemas of the feeds and of every stored table.

Money is ``decimal(10,2)`` and never floating point; summed money widens to
``decimal(14,2)``; percentages are ``decimal(5,2)``.  Timestamps carry no zone.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(14, 2)
PCT = T.DecimalType(5, 2)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Feeds as delivered.
ORDER_FEED = struct(
    ("order_id", _S), ("customer_id", _S), ("product_id", _S), ("quantity", _I),
    ("unit_price", MONEY), ("status", _S), ("created_at", _TS), ("ingested_at", _TS),
    ("load_id", _L),
)
CUSTOMER_FEED = struct(
    ("customer_id", _S), ("full_name", _S), ("email", _S), ("city", _S), ("age", _I),
    ("created_at", _TS), ("ingested_at", _TS), ("load_id", _L),
)
PRODUCT_FEED = struct(
    ("product_id", _S), ("name", _S), ("category", _S), ("cost_price", MONEY),
    ("sell_price", MONEY), ("created_at", _TS), ("ingested_at", _TS), ("load_id", _L),
)
CUSTOMER_UPDATES = struct(
    ("customer_id", _S), ("full_name", _S), ("email", _S), ("city", _S), ("age", _I),
    ("changed_at", _TS),
)
PRODUCT_UPDATES = struct(
    ("product_id", _S), ("name", _S), ("category", _S), ("cost_price", MONEY),
    ("sell_price", MONEY), ("updated_at", _TS),
)
ORDER_DROP_TEXT = struct(
    ("source_file", _S), ("line_no", _L), ("order_id", _S), ("customer_id", _S),
    ("product_id", _S), ("quantity", _S), ("unit_price", _S), ("status", _S),
    ("created_at", _S),
)

FEEDS = {
    "order_feed": ORDER_FEED,
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "customer_updates": CUSTOMER_UPDATES,
    "product_updates": PRODUCT_UPDATES,
    "order_drop_text": ORDER_DROP_TEXT,
}

# Raw layer: one row per natural key, first delivery wins.
RAW_ORDERS = struct(
    ("order_id", _S), ("customer_id", _S), ("product_id", _S), ("quantity", _I),
    ("unit_price", MONEY), ("status", _S), ("created_at", _TS), ("ingested_at", _TS),
    ("created_date", _D),
)
RAW_CUSTOMERS = struct(
    ("customer_id", _S), ("full_name", _S), ("email", _S), ("city", _S), ("age", _I),
    ("created_at", _TS), ("ingested_at", _TS),
)
RAW_PRODUCTS = struct(
    ("product_id", _S), ("name", _S), ("category", _S), ("cost_price", MONEY),
    ("sell_price", MONEY), ("created_at", _TS), ("ingested_at", _TS),
)

# Staging layer: valid and invalid rows, flagged with the first failing rule.
STG_CUSTOMERS = struct(
    ("customer_id", _S), ("full_name", _S), ("email", _S), ("city", _S), ("age", _I),
    ("age_group", _S), ("is_valid", _B), ("invalid_reason", _S),
)
STG_PRODUCTS = struct(
    ("product_id", _S), ("name", _S), ("category", _S), ("cost_price", MONEY),
    ("sell_price", MONEY), ("margin_pct", PCT), ("is_valid", _B), ("invalid_reason", _S),
)
STG_ORDERS = struct(
    ("order_id", _S), ("customer_id", _S), ("product_id", _S), ("quantity", _I),
    ("unit_price", MONEY), ("total_amount", MONEY), ("status", _S), ("order_date", _D),
    ("is_valid", _B), ("invalid_reason", _S),
)

# Star schema.
DIM_DATE = struct(
    ("date_id", _I), ("full_date", _D), ("day_of_week", _I), ("day_name", _S),
    ("week_number", _I), ("month", _I), ("month_name", _S), ("quarter", _I), ("year", _I),
    ("is_weekend", _B),
)
DIM_CUSTOMERS = struct(
    ("customer_key", _L), ("customer_id", _S), ("full_name", _S), ("email", _S),
    ("city", _S), ("age_group", _S), ("valid_from", _D), ("valid_to", _D),
    ("is_current", _B),
)
DIM_PRODUCTS = struct(
    ("product_key", _L), ("product_id", _S), ("name", _S), ("category", _S),
    ("cost_price", MONEY), ("sell_price", MONEY), ("margin_pct", PCT),
)
FCT_ORDERS = struct(
    ("order_key", _L), ("order_id", _S), ("customer_key", _L), ("product_key", _L),
    ("date_key", _I), ("quantity", _I), ("unit_price", MONEY), ("total_amount", MONEY),
    ("cost_amount", MONEY), ("profit", MONEY), ("status", _S),
)

# Marts.
MART_DAILY_REVENUE = struct(
    ("report_date", _D), ("total_orders", _L), ("completed_orders", _L),
    ("cancelled_orders", _L), ("pending_orders", _L), ("gross_revenue", MONEY_SUM),
    ("net_revenue", MONEY_SUM), ("total_profit", MONEY_SUM), ("cancel_rate", PCT),
    ("avg_order_value", MONEY),
)
MART_PRODUCT_PERFORMANCE = struct(
    ("report_date", _D), ("product_id", _S), ("product_name", _S), ("category", _S),
    ("units_sold", _L), ("revenue", MONEY_SUM), ("profit", MONEY_SUM),
    ("profit_margin", PCT),
)
MART_CUSTOMER_SEGMENTS = struct(
    ("report_date", _D), ("city", _S), ("age_group", _S), ("total_customers", _L),
    ("total_orders", _L), ("avg_order_value", MONEY), ("total_revenue", MONEY_SUM),
)


def conform(df, schema):
    """Select the schema's columns in order, cast to their declared types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
