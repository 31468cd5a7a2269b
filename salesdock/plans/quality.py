"""Data-quality jobs: validation outcomes, layer counts, reconciliations,
batch constraint checks, late arrivals, redelivery conflicts and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdock.functions.calendar import CALENDAR_END, CALENDAR_START
from salesdock.operators.dedup import first_by_key


def _unpivot_counts(df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per count."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (`{label}`, `{value}`)")


def validation_reasons(staged: dict[str, DataFrame]) -> DataFrame:
    """Staged rows per table and outcome (the reason, or 'valid')."""
    parts = [
        df.groupBy(F.coalesce(F.col("invalid_reason"), F.lit("valid")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "outcome", "row_count")
        for name, df in staged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def age_group_counts(staged_customers: DataFrame) -> DataFrame:
    """Staged customers per age band and validity, with the NULL ages among them."""
    return staged_customers.groupBy("age_group", "is_valid").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("age").isNull()).alias("null_ages"),
    )


def daily_slice(raw_orders: DataFrame, day: dt.date) -> DataFrame:
    """Raw orders placed on ``day``: the ``created_date`` partition filter prunes
    the read to that day's folder, and the time bounds keep the half-open day."""
    start = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return raw_orders.where(
        (F.col("created_date") == F.lit(day)) & (F.col("created_at") >= start) & (F.col("created_at") < end)
    ).drop("created_date")


def staging_reconciliation(raw_orders: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Per raw order day: raw, staged and missing counts."""
    staged = staged_orders.select("order_id", F.lit(True).alias("_staged"))
    joined = raw_orders.select("order_id", "created_date").join(staged, "order_id", "left")
    out = joined.groupBy(F.col("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("raw_orders"),
        F.count_if(F.col("_staged").isNotNull()).alias("staged_orders"),
        F.count_if(F.col("_staged").isNull()).alias("missing_orders"),
    )
    return out.withColumn(
        "matches", (F.col("missing_orders") == 0) & (F.col("raw_orders") == F.col("staged_orders"))
    )


def layer_counts(raw: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders at each layer, from raw to facts."""
    r = raw.agg(F.count(F.lit(1)).alias("raw"))
    s = staged.agg(F.count(F.lit(1)).alias("staged"), F.count_if(F.col("is_valid")).alias("staged_valid"))
    f = facts.agg(F.count(F.lit(1)).alias("fact"))
    parts = [
        _unpivot_counts(r, ["raw"], "layer", "order_count"),
        _unpivot_counts(s, ["staged", "staged_valid"], "layer", "order_count"),
        _unpivot_counts(f, ["fact"], "layer", "order_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORDER_CHECKS = [
    "null_order_id", "duplicate_order_id", "null_customer_id", "orphan_customer_id",
    "null_product_id", "orphan_product_id", "null_created_at", "date_outside_calendar",
]


def order_batch_violations(
    batch: DataFrame, customer_ids: DataFrame, product_ids: DataFrame,
    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
) -> DataFrame:
    """NULL keys, repeated keys and orphan references of an order batch.

    One row per check with its violation count and a ``failed`` flag; every
    check appears.  ``assert_clean`` turns a failure into an error before the
    batch is written.
    """
    cust = customer_ids.select("customer_id", F.lit(True).alias("_c"))
    prod = product_ids.select("product_id", F.lit(True).alias("_p"))
    linked = batch.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    day = F.to_date("created_at")
    counts = linked.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_id"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_c").isNull()).alias("orphan_customer_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_p").isNull()).alias("orphan_product_id"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(~day.between(F.lit(start), F.lit(end))).alias("date_outside_calendar"),
    )
    dups = (
        batch.where(F.col("order_id").isNotNull()).groupBy("order_id").count()
        .agg(F.count_if(F.col("count") > 1).alias("duplicate_order_id"))
    )
    names = [c for c in ORDER_CHECKS if c != "duplicate_order_id"]
    out = _unpivot_counts(counts, names, "check_name", "violations").unionByName(
        _unpivot_counts(dups, ["duplicate_order_id"], "check_name", "violations")
    )
    return out.withColumn("violations", F.col("violations").cast("bigint")).withColumn(
        "failed", F.col("violations") > 0
    )


def assert_clean(violations: DataFrame) -> None:
    """Raise if any check failed; only the failing checks reach the driver."""
    failed = violations.where(F.col("failed")).select("check_name", "violations").collect()
    if failed:
        detail = ", ".join(f"{r.check_name}={r.violations}" for r in failed)
        raise ValueError(f"batch violates constraints: {detail}")


def late_arrivals(raw_orders_with_load: DataFrame) -> DataFrame:
    """Order days that received orders after the day's run (on the next day)."""
    d = F.col("created_date")
    late_by = F.datediff(F.to_date("ingested_at"), F.date_add(d, 1))
    late = raw_orders_with_load.where(d.isNotNull() & (late_by > 0))
    return late.groupBy(d.alias("order_date")).agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.max(late_by).cast("int").alias("max_days_late"),
        F.min("load_id").alias("first_late_load"),
    )


COMPARED = ("customer_id", "product_id", "quantity", "unit_price", "status", "created_at")


def redelivery_conflicts(normalized_feed: DataFrame) -> DataFrame:
    """Later deliveries of an order whose contents differ from the kept one.

    One window pass per order: the kept delivery's values are the first values
    in delivery order, so no join back to the kept rows is needed.
    """
    from pyspark.sql import Window

    rest = [c for c in normalized_feed.columns if c not in ("order_id", "ingested_at", "load_id")]
    w = Window.partitionBy("order_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("ingested_at", "load_id", *rest)]
    )
    ranked = normalized_feed.select(
        "*",
        F.row_number().over(w).alias("_n"),
        *[F.first(c).over(w).alias(f"_k_{c}") for c in COMPARED],
    )
    later = ranked.where(F.col("_n") > 1)
    diffs = [(c, ~F.col(c).eqNullSafe(F.col(f"_k_{c}"))) for c in COMPARED]
    changed = F.concat_ws(",", *[F.when(cond, F.lit(c)) for c, cond in diffs])
    any_diff = diffs[0][1]
    for _, cond in diffs[1:]:
        any_diff = any_diff | cond
    out = later.where(any_diff).select(
        "order_id", "_n", F.col("load_id").alias("ignored_load_id"), F.col("_k_status").alias("kept_status"),
        F.col("status").alias("ignored_status"), changed.alias("changed_columns"),
    )
    # A load that delivers an order several times counts once, as it first differs.
    return first_by_key(out, ["order_id", "ignored_load_id"], ["_n"]).drop("_n")


def unlinked_valid_orders(staged_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid staged orders that found no linkable customer or product, with why.

    ``customers`` carries ``valid_from``, ``products`` ``created_date``.
    """
    c = customers.select("customer_id", F.col("valid_from").alias("_c_from"), F.lit(True).alias("_c"))
    p = products.select("product_id", F.col("created_date").alias("_p_from"), F.lit(True).alias("_p"))
    joined = staged_orders.where(F.col("is_valid")).join(c, "customer_id", "left").join(p, "product_id", "left")
    d = F.col("order_date")
    reason = (
        F.when(F.col("_c").isNull(), "customer not in dimension")
        .when(F.col("_c_from") > d, "customer later than order")
        .when(F.col("_p").isNull(), "product not in dimension")
        .when(F.col("_p_from") > d, "product later than order")
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "order_id", "order_date", "customer_id", "product_id", "reason"
    )


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every column.

    The table is unpivoted to (column, value text) pairs and counted in two
    grouped steps, so one shuffle serves all columns and hot values are
    combined map-side.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in string_cols).alias("is_text"))
        for c in df.columns
    ])).alias("cell")
    values = df.select(cells).select("cell.*").groupBy("column_name", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n")
    )
    blank = F.col("is_text") & (F.trim(F.col("value")) == F.lit(""))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "blanks", "distinct_values")
