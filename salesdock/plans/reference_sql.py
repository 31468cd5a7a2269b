"""Reference SQL of the warehouse queries, for DuckDB over the feeds.

Each statement recomputes a job's result from the raw feed tables (views
named ``order_feed``, ``customer_feed``, ``product_feed``, ``product_updates``
and ``order_drop_text``) with plain SQL, independently of the Spark plans, and
the tests compare the two.  DuckDB divides decimals in floating point, so
every rounded ratio is computed in whole hundredths with integer arithmetic
(round half away from zero), and every output column is cast to its type.
"""

from __future__ import annotations


def _rhu(num: str, den: str) -> str:
    """round_half_up(num / den) for integer operands; NULL when den is 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)")


def _hundredths(expr: str, precision: int) -> str:
    """An integer count of hundredths as DECIMAL(precision, 2)."""
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) / 100 AS DECIMAL({precision},2))"


def _cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def _pct(num_int: str, den_int: str, precision: int = 5, limit: int | None = None) -> str:
    """100 * num / den to hundredths; NULL beyond ``limit`` hundredths."""
    q = _rhu(f"(10000 * CAST({num_int} AS HUGEINT))", f"CAST({den_int} AS HUGEINT)")
    if limit is not None:
        q = f"(CASE WHEN abs({q}) <= {limit} THEN {q} END)"
    return _hundredths(q, precision)


def _mean(col: str, precision: int = 10) -> str:
    """Exact mean of a money column, rounded once to cents."""
    return _hundredths(_rhu(_cents(f"sum({col})"), f"count({col})"), precision)


AGE_GROUP = """CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
    WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54' ELSE '55+' END"""

MARGIN = _pct("((sell_price - cost_price) * 100)", "(sell_price * 100)", limit=99999)

# Raw, staging, dimensions and facts over the whole calendar 2024-01-01..2026-12-31.
BASE = f"""
WITH
orders_norm AS (
  SELECT lower(trim(order_id, ' ')) AS order_id, lower(trim(customer_id, ' ')) AS customer_id,
         lower(trim(product_id, ' ')) AS product_id, quantity, unit_price, status, created_at,
         ingested_at, load_id
  FROM order_feed),
raw_orders AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, ingested_at,
         CAST(created_at AS DATE) AS created_date, load_id
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, load_id,
          customer_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST,
          status NULLS LAST, created_at NULLS LAST) AS rn FROM orders_norm) WHERE rn = 1),
raw_customers AS (
  SELECT customer_id, full_name, email, city, age, created_at, ingested_at, load_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at, load_id,
          full_name NULLS LAST, email NULLS LAST, city NULLS LAST, age NULLS LAST, created_at NULLS LAST) AS rn
        FROM (SELECT lower(trim(customer_id, ' ')) AS customer_id, full_name, email, city, age, created_at,
                     ingested_at, load_id FROM customer_feed)) WHERE rn = 1),
raw_products AS (
  SELECT product_id, name, category, cost_price, sell_price, created_at, ingested_at, load_id
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, load_id,
          name NULLS LAST, category NULLS LAST, cost_price NULLS LAST, sell_price NULLS LAST, created_at NULLS LAST) AS rn
        FROM (SELECT lower(trim(product_id, ' ')) AS product_id, name, category, cost_price, sell_price,
                     created_at, ingested_at, load_id FROM product_feed)) WHERE rn = 1),
stg_customers AS (
  SELECT customer_id, full_name, email, city, age, {AGE_GROUP} AS age_group,
         CASE WHEN full_name IS NULL OR full_name = '' THEN 'Missing or empty full name'
              WHEN NOT contains(email, '@') THEN 'Invalid email format'
              WHEN age < 16 OR age > 100 THEN 'Age out of range (16-100)' END AS invalid_reason,
         created_date
  FROM (SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email, city, age,
               CAST(created_at AS DATE) AS created_date FROM raw_customers)
  WHERE created_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'),
stg_products AS (
  SELECT product_id, trim(name, ' ') AS name, category, cost_price, sell_price,
         {MARGIN} AS margin_pct,
         CASE WHEN cost_price <= 0 THEN 'Invalid cost price' WHEN sell_price <= 0 THEN 'Invalid sell price'
              WHEN sell_price < cost_price THEN 'Sell price below cost' END AS invalid_reason,
         CAST(created_at AS DATE) AS created_date
  FROM raw_products WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'),
stg_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.unit_price,
         TRY_CAST(o.quantity * o.unit_price AS DECIMAL(10,2)) AS total_amount, o.status,
         o.created_date AS order_date,
         CASE WHEN o.quantity <= 0 THEN 'Invalid quantity' WHEN o.unit_price <= 0 THEN 'Invalid unit price'
              WHEN o.status NOT IN ('completed', 'pending', 'cancelled') THEN 'Unknown status'
              WHEN c.customer_id IS NULL THEN 'Customer not found'
              WHEN p.product_id IS NULL THEN 'Product not found' END AS invalid_reason
  FROM raw_orders o
  LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
  LEFT JOIN raw_products p ON o.product_id = p.product_id
  WHERE o.created_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'),
dim_customers AS (
  SELECT customer_id, full_name, email, city, age_group, created_date AS valid_from,
         DATE '9999-12-31' AS valid_to, TRUE AS is_current
  FROM stg_customers WHERE invalid_reason IS NULL),
dim_products AS (
  SELECT product_id, name, category, cost_price, sell_price, margin_pct, created_date
  FROM stg_products WHERE invalid_reason IS NULL),
linked AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.unit_price, o.total_amount,
         TRY_CAST(p.cost_price * o.quantity AS DECIMAL(10,2)) AS cost_amount,
         TRY_CAST(o.total_amount - p.cost_price * o.quantity AS DECIMAL(10,2)) AS profit,
         o.status, c.city, c.age_group, p.name AS product_name, p.category
  FROM stg_orders o
  JOIN dim_customers c ON o.customer_id = c.customer_id AND c.valid_from <= o.order_date
  JOIN dim_products p ON o.product_id = p.product_id AND p.created_date <= o.order_date
  WHERE o.invalid_reason IS NULL),
fct AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, total_amount, cost_amount,
         profit, status FROM linked),
calendar AS (
  SELECT CAST(d AS DATE) AS report_date FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
mart_daily_revenue AS (
  SELECT c.report_date,
         CAST(coalesce(a.total_orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(a.completed_orders, 0) AS BIGINT) AS completed_orders,
         CAST(coalesce(a.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
         CAST(coalesce(a.pending_orders, 0) AS BIGINT) AS pending_orders,
         CAST(a.gross_revenue AS DECIMAL(14,2)) AS gross_revenue,
         CAST(a.net_revenue AS DECIMAL(14,2)) AS net_revenue,
         CAST(a.total_profit AS DECIMAL(14,2)) AS total_profit,
         {_pct("a.cancelled_orders", "a.total_orders")} AS cancel_rate,
         a.avg_order_value
  FROM calendar c LEFT JOIN (
    SELECT order_date, count(*) AS total_orders,
           count(*) FILTER (WHERE status = 'completed') AS completed_orders,
           count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
           count(*) FILTER (WHERE status = 'pending') AS pending_orders,
           sum(total_amount) AS gross_revenue,
           sum(total_amount) FILTER (WHERE status = 'completed') AS net_revenue,
           sum(profit) FILTER (WHERE status = 'completed') AS total_profit,
           {_hundredths(_rhu(_cents("sum(total_amount) FILTER (WHERE status = 'completed')"),
                              "count(total_amount) FILTER (WHERE status = 'completed')"), 10)} AS avg_order_value
    FROM fct GROUP BY order_date) a ON a.order_date = c.report_date),
mart_product_performance AS (
  SELECT report_date, product_id, product_name, category, units_sold, revenue, profit,
         {_pct(_cents("profit"), _cents("revenue"), limit=99999)} AS profit_margin
  FROM (SELECT order_date AS report_date, product_id, product_name, category,
               CAST(sum(quantity) AS BIGINT) AS units_sold,
               CAST(sum(total_amount) AS DECIMAL(14,2)) AS revenue,
               CAST(sum(profit) AS DECIMAL(14,2)) AS profit
        FROM linked WHERE status = 'completed' GROUP BY ALL)),
mart_customer_segments AS (
  SELECT order_date AS report_date, city, age_group,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
         CAST(count(order_id) AS BIGINT) AS total_orders,
         {_mean("total_amount")} AS avg_order_value,
         CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_revenue
  FROM linked WHERE status = 'completed' GROUP BY ALL)
"""

INGEST_RAW_ORDERS = BASE + """
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, ingested_at, created_date
FROM raw_orders"""

INGEST_RAW_CUSTOMERS = BASE + """
SELECT customer_id, full_name, email, city, age, created_at, ingested_at FROM raw_customers"""

INGEST_RAW_PRODUCTS = BASE + """
SELECT product_id, name, category, cost_price, sell_price, created_at, ingested_at FROM raw_products"""

STAGE_CUSTOMERS = BASE + """
SELECT customer_id, full_name, email, city, age, age_group, invalid_reason IS NULL AS is_valid, invalid_reason
FROM stg_customers"""

STAGE_PRODUCTS = BASE + """
SELECT product_id, name, category, cost_price, sell_price, margin_pct, invalid_reason IS NULL AS is_valid,
       invalid_reason
FROM stg_products"""

STAGE_ORDERS = BASE + """
SELECT order_id, customer_id, product_id, quantity, unit_price, total_amount, status, order_date,
       invalid_reason IS NULL AS is_valid, invalid_reason
FROM stg_orders"""

LOAD_DIM_CUSTOMERS = BASE + """
SELECT customer_id, full_name, email, city, age_group, valid_from, valid_to, is_current FROM dim_customers"""

LOAD_DIM_PRODUCTS = BASE + """
SELECT product_id, name, category, cost_price, sell_price, margin_pct FROM dim_products"""

LOAD_FCT_ORDERS = BASE + """
SELECT * FROM fct"""

MART_DAILY_REVENUE = BASE + """
SELECT * FROM mart_daily_revenue"""

MART_PRODUCT_PERFORMANCE = BASE + """
SELECT * FROM mart_product_performance"""

MART_CUSTOMER_SEGMENTS = BASE + """
SELECT * FROM mart_customer_segments"""

LATEST_DAILY_REVENUE = BASE + """
SELECT * FROM mart_daily_revenue ORDER BY report_date DESC LIMIT 5"""

TOP_PRODUCTS = BASE + """
SELECT * FROM mart_product_performance ORDER BY revenue DESC NULLS FIRST, report_date, product_id LIMIT 10"""

TOP_SEGMENTS = BASE + """
SELECT * FROM mart_customer_segments
ORDER BY total_revenue DESC NULLS FIRST, report_date, city NULLS FIRST, age_group LIMIT 10"""

LAYER_COUNTS = BASE + """
SELECT 'raw' AS layer, CAST(count(*) AS BIGINT) AS order_count FROM raw_orders
UNION ALL SELECT 'staged', count(*) FROM stg_orders
UNION ALL SELECT 'staged_valid', count(*) FROM stg_orders WHERE invalid_reason IS NULL
UNION ALL SELECT 'fact', count(*) FROM fct"""

VALIDATION_REASONS = BASE + """
SELECT 'customers' AS table_name, coalesce(invalid_reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS row_count
FROM stg_customers GROUP BY ALL
UNION ALL SELECT 'products', coalesce(invalid_reason, 'valid'), count(*) FROM stg_products GROUP BY ALL
UNION ALL SELECT 'orders', coalesce(invalid_reason, 'valid'), count(*) FROM stg_orders GROUP BY ALL"""

AGE_GROUPS = BASE + """
SELECT age_group, invalid_reason IS NULL AS is_valid, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_ages
FROM stg_customers GROUP BY ALL"""

DAILY_SLICE = BASE + """
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, ingested_at
FROM raw_orders WHERE created_at >= TIMESTAMP '2024-11-15 00:00:00' AND created_at < TIMESTAMP '2024-11-16 00:00:00'"""

STAGING_RECONCILIATION = BASE + """
SELECT r.created_date AS day, CAST(count(*) AS BIGINT) AS raw_orders,
       CAST(count(s.order_id) AS BIGINT) AS staged_orders,
       CAST(count(*) - count(s.order_id) AS BIGINT) AS missing_orders,
       count(*) = count(s.order_id) AS matches
FROM raw_orders r LEFT JOIN stg_orders s ON r.order_id = s.order_id
GROUP BY r.created_date"""

CONSTRAINT_VIOLATIONS = BASE + """
, checked AS (
  SELECT o.*, c.customer_id AS c_id, p.product_id AS p_id FROM orders_norm o
  LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
  LEFT JOIN raw_products p ON o.product_id = p.product_id),
counts AS (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         (SELECT count(*) FROM (SELECT order_id FROM orders_norm WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1)) AS duplicate_order_id,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND c_id IS NULL) AS orphan_customer_id,
         count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         count(*) FILTER (WHERE product_id IS NOT NULL AND p_id IS NULL) AS orphan_product_id,
         count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
         count(*) FILTER (WHERE NOT CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2026-12-31')
           AS date_outside_calendar
  FROM checked)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations > 0 AS failed
FROM counts UNPIVOT (violations FOR check_name IN (null_order_id, duplicate_order_id, null_customer_id,
  orphan_customer_id, null_product_id, orphan_product_id, null_created_at, date_outside_calendar))"""

LATE_ARRIVAL_DATES = BASE + """
SELECT created_date AS order_date, CAST(count(*) AS BIGINT) AS late_orders,
       CAST(max(CAST(ingested_at AS DATE) - (created_date + 1)) AS INTEGER) AS max_days_late,
       CAST(min(load_id) AS BIGINT) AS first_late_load
FROM raw_orders
WHERE created_date IS NOT NULL AND CAST(ingested_at AS DATE) > created_date + 1
GROUP BY created_date"""

UNLINKED_VALID_ORDERS = BASE + """
SELECT order_id, order_date, customer_id, product_id, reason FROM (
  SELECT o.*, CASE WHEN c.customer_id IS NULL THEN 'customer not in dimension'
                   WHEN c.valid_from > o.order_date THEN 'customer later than order'
                   WHEN p.product_id IS NULL THEN 'product not in dimension'
                   WHEN p.created_date > o.order_date THEN 'product later than order' END AS reason
  FROM stg_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN dim_products p ON o.product_id = p.product_id
  WHERE o.invalid_reason IS NULL) WHERE reason IS NOT NULL"""

MONTHLY_REVENUE = BASE + f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_orders,
       CAST(sum(total_amount) AS DECIMAL(16,2)) AS gross_revenue,
       CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DECIMAL(16,2)) AS net_revenue,
       CAST(sum(profit) FILTER (WHERE status = 'completed') AS DECIMAL(16,2)) AS total_profit,
       {_pct("count(*) FILTER (WHERE status = 'cancelled')", "count(*)")} AS cancel_rate
FROM fct GROUP BY 1, 2"""

WEEKDAY_REVENUE = BASE + f"""
SELECT CAST(dayofweek(order_date) AS INTEGER) AS day_of_week,
       rpad(strftime(any_value(order_date), '%A'), 9, ' ') AS day_name,
       dayofweek(order_date) IN (0, 6) AS is_weekend,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(16,2)) AS revenue,
       {_mean("total_amount")} AS avg_order_value
FROM fct WHERE status = 'completed' GROUP BY dayofweek(order_date)"""

CATEGORY_DAILY_PERFORMANCE = BASE + f"""
SELECT report_date, category, CAST(count(*) AS BIGINT) AS products, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(14,2)) AS revenue, CAST(sum(profit) AS DECIMAL(14,2)) AS profit,
       {_pct(_cents("sum(profit)"), _cents("sum(revenue)"), limit=99999)} AS profit_margin
FROM mart_product_performance GROUP BY report_date, category"""

REVENUE_RUNNING_TOTAL = BASE + """
SELECT report_date, net_revenue,
       CAST(coalesce(sum(net_revenue) OVER (PARTITION BY year(report_date), month(report_date) ORDER BY report_date), 0)
            AS DECIMAL(16,2)) AS month_to_date,
       CAST(coalesce(sum(net_revenue) OVER (PARTITION BY year(report_date) ORDER BY report_date), 0)
            AS DECIMAL(16,2)) AS year_to_date
FROM mart_daily_revenue"""

REVENUE_MOVING_AVERAGE_7D = BASE + f"""
SELECT a.report_date, CAST(count(*) AS INTEGER) AS window_days, CAST(sum(b.total_orders) AS BIGINT) AS orders_7d,
       CAST(sum(b.net_revenue) AS DECIMAL(16,2)) AS net_revenue_7d,
       {_hundredths(_rhu(_cents("sum(b.net_revenue)"), "7"), 14)} AS avg_net_revenue_7d
FROM mart_daily_revenue a JOIN mart_daily_revenue b
  ON b.report_date BETWEEN a.report_date - 6 AND a.report_date
GROUP BY a.report_date"""

TOP_PRODUCTS_PER_CATEGORY = BASE + """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue FROM (
  SELECT d.category, t.product_id, d.name AS product_name, t.revenue,
         row_number() OVER (PARTITION BY d.category ORDER BY t.revenue DESC, t.product_id) AS rank
  FROM (SELECT product_id, CAST(sum(revenue) AS DECIMAL(16,2)) AS revenue FROM mart_product_performance
        GROUP BY product_id HAVING sum(revenue) IS NOT NULL) t
  JOIN dim_products d ON d.product_id = t.product_id) WHERE rank <= 5"""

_CLV = f"""
clv AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(profit) AS DECIMAL(18,2)) AS profit, {_mean("total_amount")} AS avg_order_value,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fct WHERE status = 'completed' GROUP BY customer_id)"""

CUSTOMER_LIFETIME_VALUE = BASE + "," + _CLV + """
SELECT * FROM clv"""

TOP_CUSTOMERS = BASE + "," + _CLV + """
SELECT CAST(row_number() OVER (ORDER BY c.revenue DESC NULLS LAST, c.customer_id) AS INTEGER) AS rank,
       c.customer_id, d.city, d.age_group, c.orders, c.revenue
FROM clv c LEFT JOIN dim_customers d ON c.customer_id = d.customer_id
ORDER BY c.revenue DESC NULLS LAST, c.customer_id LIMIT 20"""

NEW_VS_RETURNING_CUSTOMERS = BASE + """
, days AS (SELECT customer_id, order_date, sum(total_amount) AS revenue FROM fct WHERE status = 'completed' GROUP BY ALL),
tagged AS (SELECT *, order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_new FROM days)
SELECT order_date, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_customers,
       CAST(sum(revenue) FILTER (WHERE is_new) AS DECIMAL(14,2)) AS new_revenue,
       CAST(sum(revenue) FILTER (WHERE NOT is_new) AS DECIMAL(14,2)) AS returning_revenue
FROM tagged GROUP BY order_date"""

CUSTOMER_COHORT_RETENTION = BASE + f"""
, months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM fct WHERE status = 'completed'),
tagged AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM months),
active AS (SELECT CAST(cohort AS DATE) AS cohort_month,
                  CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS active_customers
           FROM tagged GROUP BY ALL)
SELECT a.cohort_month, a.months_since, CAST(s.active_customers AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       {_pct("a.active_customers", "s.active_customers")} AS retention_pct
FROM active a JOIN active s ON a.cohort_month = s.cohort_month AND s.months_since = 0"""

CANCEL_RATE_BY_CITY = BASE + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, city, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_orders,
       {_pct("count(*) FILTER (WHERE status = 'cancelled')", "count(*)")} AS cancel_rate
FROM linked GROUP BY 1, 2"""

LOSS_MAKING_ORDERS = BASE + """
SELECT order_id, order_date, product_id, quantity, unit_price, cost_amount, CAST(-profit AS DECIMAL(10,2)) AS loss
FROM fct WHERE status = 'completed' AND profit < 0"""

SEGMENT_MONTH_OVER_MONTH = BASE + f"""
, monthly AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, city, age_group,
         CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(16,2)) AS revenue
  FROM mart_customer_segments GROUP BY ALL)
SELECT m.month_start, m.city, m.age_group, m.revenue, p.revenue AS prev_revenue,
       TRY_CAST({_hundredths(_rhu(f"(10000 * ({_cents('m.revenue')} - {_cents('p.revenue')}))", _cents("p.revenue")), 38)}
                AS DECIMAL(12,2)) AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.month_start = m.month_start - INTERVAL 1 MONTH AND p.city IS NOT DISTINCT FROM m.city AND p.age_group = m.age_group"""

INACTIVE_CUSTOMERS = BASE + """
, ref AS (SELECT max(order_date) AS r FROM fct),
last AS (SELECT customer_id, max(order_date) AS last_order_date FROM fct WHERE status = 'completed' GROUP BY ALL)
SELECT d.customer_id, d.city, l.last_order_date, CAST(ref.r - l.last_order_date AS INTEGER) AS days_inactive
FROM dim_customers d CROSS JOIN ref LEFT JOIN last l ON d.customer_id = l.customer_id
WHERE l.last_order_date IS NULL OR l.last_order_date < ref.r - 89"""

MART_RECONCILIATION = BASE + """
SELECT d.report_date, d.net_revenue, p.product_revenue, s.segment_revenue,
       coalesce(p.product_revenue IS NOT DISTINCT FROM d.net_revenue AND s.segment_revenue IS NOT DISTINCT FROM d.net_revenue, FALSE) AS balanced
FROM mart_daily_revenue d
LEFT JOIN (SELECT report_date, CAST(sum(revenue) AS DECIMAL(16,2)) AS product_revenue FROM mart_product_performance GROUP BY ALL) p
  ON p.report_date = d.report_date
LEFT JOIN (SELECT report_date, CAST(sum(total_revenue) AS DECIMAL(16,2)) AS segment_revenue FROM mart_customer_segments GROUP BY ALL) s
  ON s.report_date = d.report_date"""

CALENDAR_EXTENSION = BASE + """
, span AS (SELECT least(min(created_date), DATE '2024-01-01') AS lo, greatest(max(created_date), DATE '2026-12-31') AS hi
           FROM raw_orders HAVING min(created_date) IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS d FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(d))
SELECT CAST(d - DATE '2024-01-01' + 1 AS INTEGER) AS date_id, d AS full_date, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       rpad(strftime(d, '%A'), 9, ' ') AS day_name, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(month(d) AS INTEGER) AS month, rpad(strftime(d, '%B'), 9, ' ') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, dayofweek(d) IN (0, 6) AS is_weekend
FROM days WHERE d NOT BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'"""

_PROFILE_COLUMNS = {
    "order_feed": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "status", "created_at",
                   "ingested_at", "load_id"],
    "customer_feed": ["customer_id", "full_name", "email", "city", "age", "created_at", "ingested_at", "load_id"],
    "product_feed": ["product_id", "name", "category", "cost_price", "sell_price", "created_at", "ingested_at", "load_id"],
}
_TEXT_COLUMNS = {"order_id", "customer_id", "product_id", "status", "full_name", "email", "city", "name", "category"}

COLUMN_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE trim({c}, ' ') = '') AS BIGINT)" if c in _TEXT_COLUMNS else "CAST(0 AS BIGINT)")
    + f" AS blanks, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    for t, cols in _PROFILE_COLUMNS.items() for c in cols
)

_UUID = "'[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'"
_DROP = f"""
WITH lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM order_drop_text) WHERE rn = 1),
checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(trim(order_id, ' '), {_UUID}), FALSE) THEN 'order_id'
         WHEN NOT coalesce(regexp_full_match(trim(customer_id, ' '), {_UUID}), FALSE) THEN 'customer_id'
         WHEN NOT coalesce(regexp_full_match(trim(product_id, ' '), {_UUID}), FALSE) THEN 'product_id'
         WHEN NOT (quantity IS NULL OR trim(quantity, ' ') = '' OR (regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(quantity, ' ') AS INTEGER) IS NOT NULL)) THEN 'quantity'
         WHEN NOT (unit_price IS NULL OR trim(unit_price, ' ') = '' OR regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]{{1,8}}(\\.[0-9]{{1,2}})?')) THEN 'unit_price'
         WHEN NOT (status IS NULL OR length(trim(status, ' ')) <= 20) THEN 'status'
         WHEN NOT (created_at IS NULL OR trim(created_at, ' ') = '' OR (regexp_full_match(trim(created_at, ' '),
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                   AND TRY_CAST(replace(trim(created_at, ' '), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) THEN 'created_at'
    END AS bad_field
  FROM lines)
"""

CONFORM_ORDER_DROP = _DROP + """
SELECT source_file, line_no, lower(trim(order_id, ' ')) AS order_id, lower(trim(customer_id, ' ')) AS customer_id,
       lower(trim(product_id, ' ')) AS product_id,
       CAST(nullif(trim(quantity, ' '), '') AS INTEGER) AS quantity,
       CAST(nullif(trim(unit_price, ' '), '') AS DECIMAL(10,2)) AS unit_price,
       trim(status, ' ') AS status,
       CAST(replace(nullif(trim(created_at, ' '), ''), 'T', ' ') AS TIMESTAMP) AS created_at
FROM checked WHERE bad_field IS NULL"""

ORDER_DROP_QUARANTINE = _DROP + """
SELECT source_file, line_no, bad_field,
       CASE bad_field WHEN 'order_id' THEN order_id WHEN 'customer_id' THEN customer_id WHEN 'product_id' THEN product_id
         WHEN 'quantity' THEN quantity WHEN 'unit_price' THEN unit_price WHEN 'status' THEN status
         ELSE created_at END AS raw_value
FROM checked WHERE bad_field IS NOT NULL"""

INSERT_IF_ABSENT = BASE + """
, first_of AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, load_id % 2 = 0 ORDER BY ingested_at, load_id,
          customer_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST,
          status NULLS LAST, created_at NULLS LAST) AS rn FROM orders_norm) WHERE rn = 1),
target AS (SELECT * FROM first_of WHERE load_id % 2 = 0),
batch AS (SELECT * FROM first_of WHERE load_id % 2 <> 0)
SELECT order_id, status, unit_price, ingested_at, FALSE AS from_batch FROM target
UNION ALL
SELECT order_id, status, unit_price, ingested_at, TRUE FROM batch WHERE order_id NOT IN (SELECT order_id FROM target)"""

_PRODUCT_BATCH = f"""
, batch AS (
  SELECT product_id, name, category, cost_price, sell_price, {MARGIN} AS margin_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, sell_price DESC NULLS LAST,
             name NULLS LAST, category NULLS LAST, cost_price NULLS LAST) AS rn
    FROM (SELECT lower(trim(product_id, ' ')) AS product_id, name, category, cost_price, sell_price, updated_at
          FROM product_updates)) WHERE rn = 1)"""

UPSERT = BASE + _PRODUCT_BATCH + """
SELECT product_id, name, category, cost_price, sell_price, margin_pct FROM batch
UNION ALL
SELECT product_id, name, category, cost_price, sell_price, margin_pct FROM dim_products
WHERE product_id NOT IN (SELECT product_id FROM batch)"""

UPSERT_COLUMNS = BASE + _PRODUCT_BATCH + """
SELECT coalesce(d.product_id, b.product_id) AS product_id,
       CASE WHEN d.product_id IS NULL THEN b.name ELSE d.name END AS name,
       CASE WHEN d.product_id IS NULL THEN b.category ELSE d.category END AS category,
       CASE WHEN b.product_id IS NULL THEN d.cost_price ELSE b.cost_price END AS cost_price,
       CASE WHEN b.product_id IS NULL THEN d.sell_price ELSE b.sell_price END AS sell_price,
       CASE WHEN d.product_id IS NULL THEN b.margin_pct ELSE d.margin_pct END AS margin_pct
FROM dim_products d FULL OUTER JOIN batch b ON d.product_id = b.product_id"""

CONFLICTING_REDELIVERIES = BASE + """
, ranked AS (
  SELECT *, row_number() OVER w AS n,
         first_value(customer_id) OVER w AS k_customer_id, first_value(product_id) OVER w AS k_product_id,
         first_value(quantity) OVER w AS k_quantity, first_value(unit_price) OVER w AS k_unit_price,
         first_value(status) OVER w AS k_status, first_value(created_at) OVER w AS k_created_at
  FROM orders_norm
  WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at, load_id, customer_id NULLS LAST, product_id NULLS LAST,
               quantity NULLS LAST, unit_price NULLS LAST, status NULLS LAST, created_at NULLS LAST)),
diffs AS (
  SELECT n, order_id, load_id, k_status, status,
         concat_ws(',', CASE WHEN customer_id IS DISTINCT FROM k_customer_id THEN 'customer_id' END,
                        CASE WHEN product_id IS DISTINCT FROM k_product_id THEN 'product_id' END,
                        CASE WHEN quantity IS DISTINCT FROM k_quantity THEN 'quantity' END,
                        CASE WHEN unit_price IS DISTINCT FROM k_unit_price THEN 'unit_price' END,
                        CASE WHEN status IS DISTINCT FROM k_status THEN 'status' END,
                        CASE WHEN created_at IS DISTINCT FROM k_created_at THEN 'created_at' END) AS changed
  FROM ranked WHERE n > 1)
SELECT order_id, CAST(load_id AS BIGINT) AS ignored_load_id, k_status AS kept_status, status AS ignored_status,
       changed AS changed_columns
FROM diffs WHERE changed <> ''
QUALIFY row_number() OVER (PARTITION BY order_id, load_id ORDER BY n) = 1"""

SALES_CUBE = BASE + """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(age_group) = 0 THEN 'age_group' END) AS level,
       month, category, city, age_group, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS profit
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM linked WHERE status = 'completed')
GROUP BY CUBE (month, category, city, age_group) HAVING count(*) > 0"""

NEXT_PRODUCTS_BOUGHT = BASE + f""",
steps AS (
  SELECT f.product_id, lead(f.product_id) OVER (PARTITION BY f.customer_id ORDER BY r.created_at, f.order_id) AS next_product_id
  FROM fct f JOIN raw_orders r ON f.order_id = r.order_id WHERE f.status = 'completed'),
counted AS (
  SELECT product_id, next_product_id, count(*) AS times FROM steps WHERE product_id <> next_product_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY times DESC, next_product_id) AS rank,
         CAST(sum(times) OVER (PARTITION BY product_id) AS BIGINT) AS pairs FROM counted)
SELECT product_id, CAST(rank AS INTEGER) AS rank, next_product_id, CAST(times AS BIGINT) AS times,
       {_pct("times", "pairs")} AS share_pct
FROM ranked WHERE rank <= 5"""

RESTATED_DAILY_REVENUE = BASE + """,
last_delivery AS (
  SELECT order_id, status FROM (
    SELECT order_id, status, row_number() OVER (
      PARTITION BY order_id ORDER BY ingested_at DESC, load_id DESC, status DESC NULLS LAST) AS rn FROM orders_norm)
  WHERE rn = 1)
SELECT order_date AS report_date, CAST(count(*) FILTER (WHERE f.status IS DISTINCT FROM d.status) AS BIGINT) AS changed_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE f.status = 'completed'), 0) AS DECIMAL(18,2)) AS booked_revenue,
       CAST(coalesce(sum(total_amount) FILTER (WHERE d.status = 'completed'), 0) AS DECIMAL(18,2)) AS restated_revenue,
       restated_revenue - booked_revenue AS difference
FROM fct f JOIN last_delivery d ON f.order_id = d.order_id
GROUP BY order_date HAVING count(*) FILTER (WHERE f.status IS DISTINCT FROM d.status) > 0"""

ERASE_INACTIVE_CUSTOMERS = BASE + """
, gone AS (
  SELECT customer_id FROM dim_customers WHERE customer_id NOT IN (
    SELECT customer_id FROM fct WHERE status = 'completed' AND order_date >= (SELECT max(order_date) - 89 FROM fct)))
, stored AS (
  SELECT 'raw_customers' AS table_name, customer_id, full_name, email FROM raw_customers
  UNION ALL SELECT 'stg_customers', customer_id, full_name, email FROM stg_customers
  UNION ALL SELECT 'dim_customers', customer_id, full_name, email FROM dim_customers)
SELECT s.table_name, s.customer_id, CASE WHEN g.customer_id IS NULL THEN s.full_name END AS full_name,
       CASE WHEN g.customer_id IS NULL THEN s.email END AS email, g.customer_id IS NOT NULL AS erased
FROM stored s LEFT JOIN gone g ON g.customer_id = s.customer_id"""

LOAD_ALL_SOURCES = BASE + f""",
dropped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, line_no) AS place FROM ({CONFORM_ORDER_DROP}))
  WHERE place = 1 AND order_id NOT IN (SELECT order_id FROM raw_orders)),
all_orders AS (
  SELECT 'feed' AS source, order_id, customer_id, product_id, quantity, unit_price, status, created_date AS order_date FROM raw_orders
  UNION ALL SELECT 'drop', order_id, customer_id, product_id, quantity, unit_price, status, CAST(created_at AS DATE) FROM dropped),
valid_orders AS (
  SELECT * FROM all_orders
  WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' AND coalesce(quantity > 0, TRUE) AND coalesce(unit_price > 0, TRUE)
    AND coalesce(status IN ('completed', 'pending', 'cancelled'), TRUE)
    AND customer_id IN (SELECT customer_id FROM raw_customers) AND product_id IN (SELECT product_id FROM raw_products)),
changes AS (
  SELECT *, {AGE_GROUP} AS age_group, CAST(changed_at AS DATE) AS day
  FROM (SELECT lower(trim(customer_id, ' ')) AS customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email, city, age, changed_at
        FROM customer_updates WHERE changed_at IS NOT NULL)
  WHERE full_name <> '' AND coalesce(contains(email, '@'), TRUE) AND coalesce(age BETWEEN 16 AND 100, TRUE)),
customer_days AS (
  SELECT customer_id, valid_from AS day, city, NULL AS changed_at, NULL AS email, NULL AS full_name FROM dim_customers
  UNION ALL SELECT c.customer_id, c.day, c.city, c.changed_at, c.email, c.full_name
  FROM changes c JOIN dim_customers d ON c.customer_id = d.customer_id AND c.day >= d.valid_from),
customer_states AS (
  SELECT customer_id, day, city FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, day
    ORDER BY changed_at DESC NULLS LAST, city NULLS FIRST, email NULLS FIRST, full_name NULLS FIRST) AS place FROM customer_days) WHERE place = 1),
product_changes AS (
  SELECT p.product_id, r.created_at AS changed, 0 AS is_update, p.sell_price, p.cost_price FROM dim_products p JOIN raw_products r ON p.product_id = r.product_id
  UNION ALL SELECT lower(trim(product_id, ' ')), updated_at, 1, sell_price, cost_price FROM product_updates),
product_states AS (
  SELECT product_id, CAST(changed AS DATE) AS day, cost_price FROM (SELECT *, row_number() OVER (PARTITION BY product_id, CAST(changed AS DATE)
    ORDER BY changed DESC, is_update DESC, sell_price DESC NULLS LAST, cost_price DESC NULLS LAST) AS place FROM product_changes) WHERE place = 1)
SELECT o.order_id, o.source, o.order_date, o.customer_id, c.city, o.product_id, o.quantity,
  CAST(o.quantity * o.unit_price AS DECIMAL(20,2)) AS total_amount, CAST(o.quantity * p.cost_price AS DECIMAL(20,2)) AS cost_amount,
  CAST(o.quantity * o.unit_price - o.quantity * p.cost_price AS DECIMAL(20,2)) AS profit, o.status
FROM valid_orders o
ASOF JOIN customer_states c ON o.customer_id = c.customer_id AND o.order_date >= c.day
ASOF JOIN product_states p ON o.product_id = p.product_id AND o.order_date >= p.day
"""

REFERENCE_SQL = {
    "sales_cube": SALES_CUBE,
    "next_products_bought": NEXT_PRODUCTS_BOUGHT,
    "restated_daily_revenue": RESTATED_DAILY_REVENUE,
    "ingest_raw_orders": INGEST_RAW_ORDERS,
    "ingest_raw_customers": INGEST_RAW_CUSTOMERS,
    "ingest_raw_products": INGEST_RAW_PRODUCTS,
    "stage_customers": STAGE_CUSTOMERS,
    "stage_products": STAGE_PRODUCTS,
    "stage_orders": STAGE_ORDERS,
    "load_dim_customers": LOAD_DIM_CUSTOMERS,
    "load_dim_products": LOAD_DIM_PRODUCTS,
    "load_fct_orders": LOAD_FCT_ORDERS,
    "mart_daily_revenue": MART_DAILY_REVENUE,
    "mart_product_performance": MART_PRODUCT_PERFORMANCE,
    "mart_customer_segments": MART_CUSTOMER_SEGMENTS,
    "latest_daily_revenue": LATEST_DAILY_REVENUE,
    "top_products": TOP_PRODUCTS,
    "top_segments": TOP_SEGMENTS,
    "layer_counts": LAYER_COUNTS,
    "validation_reasons": VALIDATION_REASONS,
    "age_groups": AGE_GROUPS,
    "daily_slice": DAILY_SLICE,
    "staging_reconciliation": STAGING_RECONCILIATION,
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "late_arrival_dates": LATE_ARRIVAL_DATES,
    "unlinked_valid_orders": UNLINKED_VALID_ORDERS,
    "monthly_revenue": MONTHLY_REVENUE,
    "weekday_revenue": WEEKDAY_REVENUE,
    "category_daily_performance": CATEGORY_DAILY_PERFORMANCE,
    "revenue_running_total": REVENUE_RUNNING_TOTAL,
    "revenue_moving_average_7d": REVENUE_MOVING_AVERAGE_7D,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "top_customers": TOP_CUSTOMERS,
    "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "cancel_rate_by_city": CANCEL_RATE_BY_CITY,
    "loss_making_orders": LOSS_MAKING_ORDERS,
    "segment_month_over_month": SEGMENT_MONTH_OVER_MONTH,
    "inactive_customers": INACTIVE_CUSTOMERS,
    "mart_reconciliation": MART_RECONCILIATION,
    "calendar_extension": CALENDAR_EXTENSION,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "conform_order_drop": CONFORM_ORDER_DROP,
    "order_drop_quarantine": ORDER_DROP_QUARANTINE,
    "insert_if_absent": INSERT_IF_ABSENT,
    "upsert": UPSERT,
    "upsert_columns": UPSERT_COLUMNS,
    "conflicting_redeliveries": CONFLICTING_REDELIVERIES,
}
