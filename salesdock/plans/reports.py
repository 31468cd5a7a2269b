"""Reports over the star schema and the marts.

Every report is a grouped aggregation or a partitioned window over data that
was aggregated first, so no key (a wholesale customer, a hot product) gathers
more than one row per day in a single task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdock import schemas
from salesdock.functions import exact_mean, pct_of
from salesdock.functions.calendar import day_of_week, padded_name
from salesdock.functions.columns import count_pct

D16 = T.DecimalType(16, 2)
D18 = T.DecimalType(18, 2)



def _status(value: str) -> Column:
    return F.col("status") == F.lit(value)


def month_start(d) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def latest_days(daily_revenue: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent days of the revenue mart, newest first."""
    return daily_revenue.orderBy(F.col("report_date").desc()).limit(n)


def top_product_days(product_performance: DataFrame, n: int = 10) -> DataFrame:
    """Product-days by revenue, NULL revenue first, ties by day and product."""
    return product_performance.orderBy(
        F.col("revenue").desc_nulls_first(), F.col("report_date").asc(), F.col("product_id").asc()
    ).limit(n)


def top_segment_days(segments: DataFrame, n: int = 10) -> DataFrame:
    """Segment-days by revenue, NULL revenue first, ties by day, city, age group."""
    return segments.orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("report_date").asc(),
        F.col("city").asc_nulls_first(), F.col("age_group").asc(),
    ).limit(n)


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Facts rolled up to calendar months."""
    out = facts.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_status("cancelled")).alias("cancelled_orders"),
        F.sum("total_amount").cast(D16).alias("gross_revenue"),
        F.sum(F.when(_status("completed"), F.col("total_amount"))).cast(D16).alias("net_revenue"),
        F.sum(F.when(_status("completed"), F.col("profit"))).cast(D16).alias("total_profit"),
    )
    return out.withColumn("cancel_rate", count_pct(F.col("cancelled_orders"), F.col("total_orders")).cast(schemas.PCT))


def weekday_revenue(facts: DataFrame) -> DataFrame:
    """Completed revenue per day of week (Sunday 0 .. Saturday 6)."""
    d = F.col("order_date")
    out = facts.where(_status("completed")).groupBy(day_of_week(d).alias("day_of_week")).agg(
        F.first(padded_name(d, "EEEE")).alias("day_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(D16).alias("revenue"),
        exact_mean("total_amount").cast(schemas.MONEY).alias("avg_order_value"),
    )
    return out.select(
        "day_of_week", "day_name", F.col("day_of_week").isin(0, 6).alias("is_weekend"),
        "orders", "revenue", "avg_order_value",
    )


def category_daily(product_performance: DataFrame) -> DataFrame:
    """Product performance rolled up to category per day (NULL is its own category)."""
    out = product_performance.groupBy("report_date", "category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("revenue").cast(schemas.MONEY_SUM).alias("revenue"),
        F.sum("profit").cast(schemas.MONEY_SUM).alias("profit"),
    )
    return out.withColumn(
        "profit_margin", pct_of(F.col("profit"), F.col("revenue"), limit="999.99").cast(schemas.PCT)
    )


def running_totals(daily_revenue: DataFrame) -> DataFrame:
    """Net revenue with month-to-date and year-to-date totals.

    Windows are partitioned by month and by year, so each holds at most one
    row per day of its period.
    """
    d = F.col("report_date")
    to_date_in = lambda *parts: Window.partitionBy(*parts).orderBy(d).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    zero = F.lit(0).cast(D16)
    return daily_revenue.select(
        "report_date", "net_revenue",
        F.coalesce(F.sum("net_revenue").over(to_date_in(F.year(d), F.month(d))).cast(D16), zero).alias("month_to_date"),
        F.coalesce(F.sum("net_revenue").over(to_date_in(F.year(d))).cast(D16), zero).alias("year_to_date"),
    )


def moving_average_7d(daily_revenue: DataFrame) -> DataFrame:
    """Trailing seven-day sums of orders and net revenue.

    Each day is fanned out to the seven windows it belongs to and the windows
    are summed with a grouped aggregation, which spreads over the cluster
    instead of running one ordered window in a single task.
    """
    days = daily_revenue.select("report_date", "total_orders", "net_revenue")
    fanned = days.select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_lag"), "report_date", "total_orders", "net_revenue"
    ).select(F.date_add("report_date", F.col("_lag")).alias("window_end"), "total_orders", "net_revenue")
    sums = fanned.groupBy("window_end").agg(
        F.count(F.lit(1)).cast("int").alias("window_days"),
        F.sum("total_orders").alias("orders_7d"),
        F.sum("net_revenue").cast(D16).alias("net_revenue_7d"),
    )
    present = days.select(F.col("report_date").alias("window_end"))
    out = present.join(sums, "window_end")
    return out.select(
        F.col("window_end").alias("report_date"), "window_days", "orders_7d", "net_revenue_7d",
        F.round(F.try_divide(F.col("net_revenue_7d"), F.lit(7)), 2).cast(schemas.MONEY_SUM).alias("avg_net_revenue_7d"),
    )


def top_products_per_category(product_performance: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` products per category by total completed revenue.

    ``row_number() <= n`` is planned with a partial per-category limit before
    the shuffle, so a large category sends only its local top rows.
    """
    totals = product_performance.groupBy("product_id").agg(F.sum("revenue").cast(D16).alias("revenue")).where(
        F.col("revenue").isNotNull()
    )
    named = totals.join(products.select("product_id", F.col("name").alias("product_name"), "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "revenue")


def customer_lifetime_value(facts: DataFrame) -> DataFrame:
    """Per customer, over completed facts: orders, revenue, profit, average, first and last day."""
    return facts.where(_status("completed")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(D18).alias("revenue"),
        F.sum("profit").cast(D18).alias("profit"),
        exact_mean("total_amount").cast(schemas.MONEY).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers(lifetime: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest completed revenue (NULL last)."""
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = lifetime.orderBy(*order).limit(n)
    current = customers.where(F.col("is_current")).select("customer_id", "city", "age_group")
    ranked = top.join(current, "customer_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.select("rank", "customer_id", "city", "age_group", "orders", "revenue")


def _customer_days(facts: DataFrame) -> DataFrame:
    """Completed facts combined to one row per customer and day (map-side first)."""
    return facts.where(_status("completed")).groupBy("customer_id", "order_date").agg(
        F.sum("total_amount").alias("revenue")
    )


def new_vs_returning(facts: DataFrame) -> DataFrame:
    """Per day: first-time and returning buying customers with their revenue."""
    days = _customer_days(facts)
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    tagged = days.withColumn("_new", F.col("order_date") == first)
    new = F.col("_new")
    return tagged.groupBy("order_date").agg(
        F.count_if(new).alias("new_customers"),
        F.count_if(~new).alias("returning_customers"),
        F.sum(F.when(new, F.col("revenue"))).cast(schemas.MONEY_SUM).alias("new_revenue"),
        F.sum(F.when(~new, F.col("revenue"))).cast(schemas.MONEY_SUM).alias("returning_revenue"),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: active cohort members."""
    months = facts.where(_status("completed")).select("customer_id", month_start("order_date").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = months.withColumn("cohort_month", cohort).withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    active = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    out = active.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        count_pct(F.col("active_customers"), F.col("cohort_size")).cast(schemas.PCT).alias("retention_pct"),
    )


def cancel_rate_by_city(linked: DataFrame) -> DataFrame:
    """Per month and customer city: orders of any status, cancellations, cancel rate."""
    out = linked.groupBy(month_start("order_date").alias("month_start"), "city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_status("cancelled")).alias("cancelled_orders"),
    )
    return out.withColumn("cancel_rate", count_pct(F.col("cancelled_orders"), F.col("total_orders")).cast(schemas.PCT))


def price_deviation(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Prices paid against each product's list price, as percentages of it."""
    listed = products.where(F.col("sell_price") > 0).select("product_id", "sell_price")
    priced = facts.where(F.col("unit_price").isNotNull()).join(listed, "product_id")
    ratio = F.col("unit_price") * F.lit(100) / F.col("sell_price")
    d82 = T.DecimalType(8, 2)
    out = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("unit_price") < F.col("sell_price")).alias("below_list"),
        F.count_if(F.col("unit_price") > F.col("sell_price")).alias("above_list"),
        F.round(F.min(ratio), 2).cast(d82).alias("min_ratio_pct"),
        F.round(F.max(ratio), 2).cast(d82).alias("max_ratio_pct"),
        F.round(F.try_divide(F.sum(ratio), F.count(ratio)), 2).cast(d82).alias("avg_ratio_pct"),
    )
    return out


def loss_making_orders(facts: DataFrame) -> DataFrame:
    """Completed orders sold below cost, with the loss."""
    return facts.where(_status("completed") & (F.col("profit") < 0)).select(
        "order_id", "order_date", "product_id", "quantity", "unit_price", "cost_amount",
        (-F.col("profit")).cast(schemas.MONEY).alias("loss"),
    )


def segment_month_over_month(segments: DataFrame) -> DataFrame:
    """Monthly revenue per segment and its change from the previous month."""
    monthly = segments.groupBy(month_start("report_date").alias("month_start"), "city", "age_group").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(D16).alias("revenue")
    )
    prev = monthly.select(
        F.add_months("month_start", 1).alias("_next"), F.col("city").alias("_city"),
        F.col("age_group").alias("_age"), F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(
        prev,
        (monthly["month_start"] == prev["_next"]) & monthly["city"].eqNullSafe(prev["_city"])
        & (monthly["age_group"] == prev["_age"]),
        "left",
    )
    change = pct_of(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).try_cast(T.DecimalType(12, 2))
    return joined.select("month_start", "city", "age_group", "revenue", "prev_revenue", change.alias("change_pct"))


def inactive_customers(facts: DataFrame, customers: DataFrame, reference_day) -> DataFrame:
    """Current customers with no completed order in the 90 days ending ``reference_day``."""
    last = facts.where(_status("completed")).groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    current = customers.where(F.col("is_current")).select("customer_id", "city")
    joined = current.join(last, "customer_id", "left")
    ref = F.lit(reference_day)
    cutoff = F.date_sub(ref, 89)
    inactive = joined.where(F.col("last_order_date").isNull() | (F.col("last_order_date") < cutoff))
    return inactive.select(
        "customer_id", "city", "last_order_date",
        F.datediff(ref, F.col("last_order_date")).cast("int").alias("days_inactive"),
    )


def mart_reconciliation(daily: DataFrame, products: DataFrame, segments: DataFrame) -> DataFrame:
    """Per day: net revenue against the product and segment mart sums."""
    p = products.groupBy("report_date").agg(F.sum("revenue").cast(D16).alias("product_revenue"))
    s = segments.groupBy("report_date").agg(F.sum("total_revenue").cast(D16).alias("segment_revenue"))
    out = daily.select("report_date", "net_revenue").join(p, "report_date", "left").join(s, "report_date", "left")
    net = F.col("net_revenue").cast(D16)
    return out.withColumn(
        "balanced", F.col("product_revenue").eqNullSafe(net) & F.col("segment_revenue").eqNullSafe(net)
    )


CUBE_DIMENSIONS = ("month", "category", "city", "age_group")


def sales_cube(linked: DataFrame) -> DataFrame:
    """Completed sales for every combination of month, category, city and age
    group, with all subtotals.

    ``level`` names the dimensions that a row is grouped by, so a NULL city is
    told apart from a subtotal over cities.  Facts are first reduced to one row
    per customer and combination.  These are dealt out by customer, so each subtotal
    counts its customers where they are, and only sums are shuffled again.
    """
    done = linked.where(_status("completed")).withColumn("month", month_start("order_date"))
    per_customer = done.groupBy(*CUBE_DIMENSIONS, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"), F.sum("profit").alias("profit"))
    levels = [c for n in range(len(CUBE_DIMENSIONS) + 1) for c in combinations(CUBE_DIMENSIONS, n)]
    sums = [F.sum(c).alias(c) for c in ("orders", "revenue", "profit")]
    by_level = per_customer.repartition("customer_id").withColumn("level", F.explode(F.array(*[F.lit(",".join(c)) for c in levels])))
    by_level = by_level.select("level", "customer_id", "orders", "revenue", "profit", *[
        F.when(F.col("level").isin([",".join(x) for x in levels if c in x]), F.col(c)).alias(c) for c in CUBE_DIMENSIONS])
    cube = by_level.groupBy("level", *CUBE_DIMENSIONS, "customer_id").agg(*sums).groupBy("level", *CUBE_DIMENSIONS).agg(
        F.count("customer_id").alias("customers"), *sums)
    return cube.select("level", *CUBE_DIMENSIONS, "orders", "customers", F.col("revenue").cast(D18).alias("revenue"), F.col("profit").cast(D18).alias("profit"))


def next_products(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products that buyers of each product most often order next.

    ``facts`` carries ``created_at``.  Orders are put in sequence within each
    customer and day; then each day's last order is paired with the first one of
    the customer's next day.  So no task gathers more of one customer than a day
    of orders, or one row for each day.
    """
    done = facts.where(_status("completed")).select(
        "customer_id", "order_date", "product_id", F.struct("created_at", "order_id").alias("at"))
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("at")
    within = done.select("product_id", F.lead("product_id").over(in_day).alias("next_product_id"))
    days = done.groupBy("customer_id", "order_date").agg(
        F.min_by("product_id", "at").alias("first"), F.max_by("product_id", "at").alias("product_id"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    between = days.select("product_id", F.lead("first").over(by_day).alias("next_product_id"))
    pairs = within.unionByName(between).where(F.col("next_product_id") != F.col("product_id"))
    counted = pairs.groupBy("product_id", "next_product_id").agg(F.count(F.lit(1)).alias("times"))
    of_product = Window.partitionBy("product_id")
    ranked = counted.select(
        "product_id", F.row_number().over(of_product.orderBy(F.col("times").desc(), "next_product_id")).alias("rank"),
        "next_product_id", "times", count_pct("times", F.sum("times").over(of_product)).cast(schemas.PCT).alias("share_pct"))
    return ranked.where(F.col("rank") <= n)


def restated_revenue(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days whose revenue changes when orders take the status of their last
    delivery instead of the first one, with both revenues.

    ``deliveries`` holds every delivery of an order, its id normalised."""
    last = deliveries.groupBy("order_id").agg(F.max(F.struct("ingested_at", "load_id", "status")).alias("last"))
    both = facts.join(last, "order_id").withColumn("final", F.col("last.status"))
    revenue = lambda status: F.coalesce(F.sum(F.when(F.col(status) == "completed", F.col("total_amount"))), F.lit(0)).cast(D18)
    per_day = both.groupBy(F.col("order_date").alias("report_date")).agg(
        F.count_if(~F.col("final").eqNullSafe(F.col("status"))).alias("changed_orders"),
        revenue("status").alias("booked_revenue"), revenue("final").alias("restated_revenue"))
    return per_day.where(F.col("changed_orders") > 0).withColumn(
        "difference", (F.col("restated_revenue") - F.col("booked_revenue")).cast(D18))
