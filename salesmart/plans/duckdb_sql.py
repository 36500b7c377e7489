"""Independent SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent formulation of one job's result over the
landed tables registered as views under their own names (``order_log``,
``customer_log``, ``product_log``, ``order_json``).  The test suite runs them
in DuckDB and compares with the Spark jobs; they are never used to compute
results in Spark.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _whole(c: str, sql_type: str) -> str:
    t = _trim(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS {sql_type}) END"
    )


def _decimal(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def _timestamp(c: str, utc_suffix: bool = False) -> str:
    t = _trim(c)
    pat = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([.][0-9]+)?)?"
    if utc_suffix:
        pat += "Z?"
    g = [f"regexp_extract({t}, '^{pat}$', {i})" for i in range(9)]
    hh = f"coalesce(nullif({g[5]}, ''), '0')"
    mi = f"coalesce(nullif({g[6]}, ''), '0')"
    ss = f"coalesce(nullif({g[7]}, ''), '0')"
    text = (
        f"{g[1]} || '-' || lpad({g[2]}, 2, '0') || '-' || lpad({g[3]}, 2, '0') || ' ' || "
        f"lpad({hh}, 2, '0') || ':' || lpad({mi}, 2, '0') || ':' || lpad({ss}, 2, '0') || {g[8]}"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{pat}') AND CAST({hh} AS INT) < 24 "
        f"AND CAST({mi} AS INT) < 60 AND CAST({ss} AS INT) < 60 "
        f"THEN TRY_CAST({text} AS TIMESTAMP) END"
    )


_PARSED_ORDERS = f"""
    SELECT {_whole('order_id', 'BIGINT')} AS order_id,
           {_whole('customer_id', 'BIGINT')} AS customer_id,
           {_whole('product_id', 'BIGINT')} AS product_id,
           {_whole('quantity', 'INTEGER')} AS quantity,
           {_decimal('unit_price')} AS unit_price,
           {_timestamp('order_ts')} AS order_ts,
           timezone('UTC', _ingested_at) AS _ingested_at,
           _source_file
    FROM order_log
"""

CONFORMED_ORDERS_SQL = f"""
WITH parsed AS ({_PARSED_ORDERS}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingested_at DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, order_ts DESC NULLS LAST,
                 _source_file DESC NULLS LAST) AS rn
    FROM parsed WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, product_id, quantity, unit_price, order_ts, _ingested_at, _source_file,
       CAST(order_ts AS DATE) AS order_date, quantity * unit_price AS revenue
FROM ranked WHERE rn = 1
"""

CONFORMED_CUSTOMERS_SQL = f"""
WITH parsed AS (
    SELECT {_whole('customer_id', 'BIGINT')} AS customer_id, name, email, region,
           CAST({_timestamp('signup_date')} AS DATE) AS signup_date,
           timezone('UTC', _ingested_at) AS _ingested_at, _source_file
    FROM customer_log
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY _ingested_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
                 region DESC NULLS LAST, signup_date DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
    FROM parsed WHERE customer_id IS NOT NULL
)
SELECT customer_id, name, email, region, signup_date, _ingested_at, _source_file FROM ranked WHERE rn = 1
"""

CONFORMED_PRODUCTS_SQL = f"""
WITH parsed AS (
    SELECT {_whole('product_id', 'BIGINT')} AS product_id, product_name, category,
           {_decimal('base_price')} AS base_price,
           timezone('UTC', _ingested_at) AS _ingested_at, _source_file
    FROM product_log
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingested_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
                 base_price DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
    FROM parsed WHERE product_id IS NOT NULL
)
SELECT product_id, product_name, category, base_price, _ingested_at, _source_file FROM ranked WHERE rn = 1
"""


def _half_up(c: str, n: str) -> str:
    """Mean of cents c over n, rounded half away from zero, as a double amount."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


DAILY_SALES_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
c AS (
    SELECT order_date, count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT) AS cents,
           count(revenue) AS n,
           count(DISTINCT customer_id) AS unique_customers
    FROM orders GROUP BY order_date
)
SELECT order_date, total_orders, CAST(cents AS DOUBLE) / 100 AS total_revenue,
       {_half_up('cents', 'n')} AS avg_order_value, unique_customers
FROM c
"""

CUSTOMER_LTV_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
customers AS ({CONFORMED_CUSTOMERS_SQL}),
t AS (
    SELECT customer_id, CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT) AS cents,
           count(DISTINCT order_id) AS orders, max(order_date) AS last_order_date
    FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.*, coalesce(CAST(t.cents AS DOUBLE) / 100, 0.0) AS lifetime_value,
       coalesce(t.orders, 0) AS total_orders, t.last_order_date
FROM customers c LEFT JOIN t USING (customer_id)
"""

STAGED_DAILY_SALES_SQL = f"""
SELECT order_date AS sales_date, CAST(total_orders AS INTEGER) AS total_orders, total_revenue,
       avg_order_value, CAST(unique_customers AS INTEGER) AS unique_customers
FROM ({DAILY_SALES_SQL})
"""

DAILY_SALES_FACT_SQL = f"""
WITH s AS ({STAGED_DAILY_SALES_SQL}),
w AS (
    SELECT *, sum(CAST(round(total_revenue * 100) AS BIGINT)) OVER f AS c,
              count(total_revenue) OVER f AS n
    FROM s WINDOW f AS (ORDER BY sales_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT sales_date, total_orders, total_revenue, avg_order_value, unique_customers,
       {_half_up('c', 'n')} AS revenue_7d_moving_avg
FROM w
"""

CUSTOMER_DIMENSION_SQL = f"""
SELECT customer_id, name, email, region, signup_date, lifetime_value,
       CAST(total_orders AS INTEGER) AS total_orders,
       CASE WHEN round(lifetime_value * 100) >= 500000 THEN 'Platinum'
            WHEN round(lifetime_value * 100) >= 200000 THEN 'Gold'
            WHEN round(lifetime_value * 100) >= 50000 THEN 'Silver'
            ELSE 'Bronze' END AS ltv_tier
FROM ({CUSTOMER_LTV_SQL})
"""


def _orders_loaded_by(moment: str) -> str:
    return CONFORMED_ORDERS_SQL.replace("FROM order_log", f"FROM order_log WHERE _ingested_at <= TIMESTAMPTZ '{moment}+00'")


def _customers_loaded_by(moment: str) -> str:
    return CONFORMED_CUSTOMERS_SQL.replace("FROM customer_log", f"FROM customer_log WHERE _ingested_at <= TIMESTAMPTZ '{moment}+00'")


ORDERS_AS_OF_SQL = _orders_loaded_by("2025-10-01 00:00:00")
CUSTOMERS_AS_OF_SQL = _customers_loaded_by("2025-10-01 00:00:00")
DAILY_SALES_AS_OF_SQL = DAILY_SALES_SQL.replace(CONFORMED_ORDERS_SQL, ORDERS_AS_OF_SQL)

MONTHLY_SALES_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
c AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(DISTINCT order_id) AS total_orders,
           CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT) AS cents, count(revenue) AS n,
           count(DISTINCT customer_id) AS unique_customers, count(DISTINCT order_date) AS active_days
    FROM orders GROUP BY 1
)
SELECT month_start, total_orders, CAST(cents AS DOUBLE) / 100 AS total_revenue,
       {_half_up('cents', 'n')} AS avg_order_value, unique_customers, active_days
FROM c
"""

DAILY_SALES_BY_REGION_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
customers AS ({CONFORMED_CUSTOMERS_SQL})
SELECT o.order_date, c.region, count(DISTINCT o.order_id) AS total_orders,
       CAST(CAST(sum(CAST(round(o.revenue * 100) AS BIGINT)) AS BIGINT) AS DOUBLE) / 100 AS total_revenue,
       count(DISTINCT o.customer_id) AS unique_customers
FROM orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY o.order_date, c.region
"""

DAILY_SALES_BY_CATEGORY_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
products AS ({CONFORMED_PRODUCTS_SQL})
SELECT o.order_date, p.category, count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(o.quantity) AS BIGINT) AS units,
       CAST(CAST(sum(CAST(round(o.revenue * 100) AS BIGINT)) AS BIGINT) AS DOUBLE) / 100 AS total_revenue
FROM orders o LEFT JOIN products p ON o.product_id = p.product_id
GROUP BY o.order_date, p.category
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
products AS ({CONFORMED_PRODUCTS_SQL}),
t AS (
    SELECT product_id, coalesce(CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS BIGINT), 0) AS cents,
           count(DISTINCT order_id) AS total_orders
    FROM orders WHERE product_id IS NOT NULL GROUP BY product_id
),
r AS (SELECT *, row_number() OVER (ORDER BY cents DESC, product_id ASC) AS rank FROM t)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, p.category,
       CAST(r.cents AS DOUBLE) / 100 AS total_revenue, r.total_orders
FROM r LEFT JOIN products p USING (product_id) WHERE r.rank <= 50
"""

TOP_CUSTOMERS_BY_VALUE_SQL = f"""
WITH ltv AS ({CUSTOMER_LTV_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY lifetime_value DESC, customer_id ASC) AS rank FROM ltv)
SELECT CAST(rank AS INTEGER) AS rank, customer_id, name, region, lifetime_value, total_orders
FROM r WHERE rank <= 100
"""

TIER_COUNTS_BY_REGION_SQL = f"""
WITH d AS ({CUSTOMER_DIMENSION_SQL}),
c AS (
    SELECT region, ltv_tier, count(*) AS customers,
           CAST(sum(CAST(round(lifetime_value * 100) AS BIGINT)) AS BIGINT) AS cents,
           CAST(sum(total_orders) AS BIGINT) AS orders
    FROM d GROUP BY region, ltv_tier
)
SELECT region, ltv_tier, customers, CAST(cents AS DOUBLE) / 100 AS total_lifetime_value,
       {_half_up('orders * 100', 'customers')} AS avg_orders
FROM c
"""

SIGNUP_AFTER_FIRST_ORDER_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
customers AS ({CONFORMED_CUSTOMERS_SQL}),
f AS (SELECT customer_id, min(order_date) AS first_order_date FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.signup_date, f.first_order_date,
       CAST(date_diff('day', f.first_order_date, c.signup_date) AS INTEGER) AS days_early
FROM customers c JOIN f USING (customer_id)
WHERE f.first_order_date < c.signup_date
"""

CHECK_NOT_EMPTY_SQL = """
SELECT 'order_log' AS dataset, count(*) AS rows, count(*) > 0 AS passed FROM order_log
UNION ALL SELECT 'customer_log', count(*), count(*) > 0 FROM customer_log
UNION ALL SELECT 'product_log', count(*), count(*) > 0 FROM product_log
UNION ALL SELECT 'order_json', count(*), count(*) > 0 FROM order_json
"""

DUPLICATE_VERSIONS_SQL = f"""
WITH parsed AS ({_PARSED_ORDERS})
SELECT order_id, count(*) AS rows, count(DISTINCT _ingested_at) AS loads,
       count(DISTINCT (customer_id, product_id, quantity, unit_price, order_ts)) AS distinct_versions,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       count(DISTINCT (customer_id, product_id, quantity, unit_price, order_ts)) > 1 AS changed
FROM parsed WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH parsed AS ({_PARSED_ORDERS}),
orders AS ({CONFORMED_ORDERS_SQL}),
f AS (SELECT order_id, min(_ingested_at) AS first_ingested_at FROM parsed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.order_ts, o.order_date, f.first_ingested_at,
       (epoch_us(f.first_ingested_at) - epoch_us(o.order_ts)) / 3600000000.0 AS lateness_hours
FROM orders o JOIN f USING (order_id)
WHERE o.order_ts IS NOT NULL AND (epoch_us(f.first_ingested_at) - epoch_us(o.order_ts)) / 3600000000.0 > 48
"""

PRODUCT_AFFINITY_SQL = f"""
WITH orders AS ({CONFORMED_ORDERS_SQL}),
b AS (SELECT DISTINCT customer_id, product_id FROM orders WHERE quantity > 0 AND customer_id <> 1 AND product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
both_ AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers_both
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, customers_both, pa.n AS customers_a, pb.n AS customers_b,
       CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM b) / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM both_ JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT *, CAST(round(lifetime_value * 100) AS BIGINT) AS cents FROM ({CUSTOMER_LTV_SQL}) WHERE total_orders > 0)
SELECT customer_id, last_order_date, total_orders, lifetime_value,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date ASC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""
