"""DuckDB statements of the curated datasets, over views of the raw tables.

These state, independently of the Spark code, what each curated dataset holds. They are
used as test oracles: each constant is a complete statement that DuckDB can run over views
named after the twelve raw tables. Analytics oracles elsewhere start from
:func:`with_curated`, which prefixes the curated datasets as common table expressions.
"""

from __future__ import annotations

CALENDAR_START = "2022-01-01"
CALENDAR_END = "2024-12-31"

_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def ts(expr: str) -> str:
    """Strict text-to-timestamp parse: one of the three layouts, a real day, else null."""
    text = f"CAST({expr} AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_matches({text}, '{_TIME_PATTERN}') THEN "
        f"try_strptime({text}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END)"
    )


def key(expr: str) -> str:
    """``yyyyMMdd`` key of a timestamp's day inside the calendar, else null."""
    day = f"CAST({expr} AS DATE)"
    return (
        f"(CASE WHEN {day} BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}' "
        f"THEN CAST(year({day}) * 10000 + month({day}) * 100 + day({day}) AS INTEGER) END)"
    )


def floor_div(expr: str, k: int) -> str:
    return f"(({expr}) // {k} - CASE WHEN ({expr}) % {k} < 0 THEN 1 ELSE 0 END)"


def secs(expr: str) -> str:
    return f"make_timestamp(CAST({floor_div(expr, 1_000_000_000)} AS BIGINT) * 1000000)"


def micros(expr: str) -> str:
    return f"make_timestamp({floor_div(expr, 1000)})"


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,6))"


def msum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,2))) AS DOUBLE)"


DIM_DATE = f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS date,
       CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_name,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       CAST(year(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(r AS DATE) AS d
      FROM range(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(r))
"""

FACT_ORDER_ITEMS = f"""
SELECT order_id, product_id, order_date, quantity, price_each, discount_percent,
       CAST(round(CAST(quantity AS DECIMAL(18,0)) * {money('price_each')}, 2) AS DOUBLE) AS total_amount,
       CAST(round(CAST(quantity AS DECIMAL(18,0)) * {money('price_each')}
                  * (100 - {money('discount_percent')}) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DOUBLE) AS net_amount,
       {key('order_date')} AS date_key
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY order_date ASC NULLS LAST, quantity ASC NULLS LAST,
                                        price_each ASC NULLS LAST, discount_percent ASC NULLS LAST) AS rn
  FROM (SELECT order_id, product_id, {ts('order_date')} AS order_date, quantity, price_each,
               coalesce(discount_percent, 0.0) AS discount_percent
        FROM order_items) p
) d
WHERE rn = 1
"""

FACT_ORDERS = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.order_status,
       coalesce(t.total_amount, 0.0) AS total_amount, coalesce(t.net_amount, 0.0) AS net_amount,
       {key('o.order_date')} AS date_key
FROM (SELECT DISTINCT * FROM (
        SELECT order_id, customer_id, {ts('order_date')} AS order_date, order_status FROM shop_orders) p
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
        AND order_status IS NOT NULL) o
LEFT JOIN (SELECT order_id, {msum('total_amount')} AS total_amount, {msum('net_amount')} AS net_amount
           FROM fact_order_items GROUP BY order_id) t
  ON o.order_id = t.order_id
"""

DIM_PRODUCTS = f"""
SELECT product_id, name, category, brand, price,
       CAST(round({money('rating')}, 1) AS DOUBLE) AS rating,
       {ts('created_at')} AS created_at
FROM (SELECT DISTINCT * FROM products
      WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
        AND price IS NOT NULL AND NOT isnan(price) AND rating IS NOT NULL AND NOT isnan(rating)
        AND created_at IS NOT NULL) p
"""

FACT_RETURNS = f"""
SELECT r.order_id, r.product_id, r.return_id, r.return_date, r.reason,
       coalesce(r.refund_amount,
                CAST(round({money('i.net_amount')} * CAST(0.95 AS DECIMAL(4,2)), 2) AS DOUBLE)) AS refund_amount,
       {key('r.return_date')} AS date_key
FROM (SELECT return_id, order_id, product_id, {ts('return_date')} AS return_date, reason, refund_amount
      FROM (SELECT DISTINCT * FROM order_returns
            WHERE return_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL) d) r
LEFT JOIN fact_order_items i ON r.order_id = i.order_id AND r.product_id = i.product_id
"""

DIM_CUSTOMERS = f"""
SELECT customer_id, name, gender, date_of_birth, email, location, signup_date, age,
       CASE WHEN age BETWEEN 18 AND 28 THEN '18-28' WHEN age BETWEEN 29 AND 38 THEN '29-38'
            WHEN age BETWEEN 39 AND 48 THEN '39-48' WHEN age BETWEEN 49 AND 58 THEN '49-58'
            WHEN age BETWEEN 59 AND 70 THEN '59-70' ELSE 'Other' END AS age_group,
       {key('signup_date')} AS date_key
FROM (
  SELECT customer_id, name,
         CASE WHEN gender IN ('m', 'M') THEN 'Male' WHEN gender IN ('f', 'F') THEN 'Female'
              WHEN gender IS NULL THEN
                CASE WHEN substr(md5(CAST(customer_id AS VARCHAR)), 1, 1) >= '8' THEN 'Male' ELSE 'Female' END
              ELSE gender END AS gender,
         dob AS date_of_birth, email, location, {ts('signup_date')} AS signup_date,
         CAST(2025 - year(dob) AS INTEGER) AS age
  FROM (SELECT CAST(customer_id AS BIGINT) AS customer_id, name, gender,
               {ts("coalesce(date_of_birth, '2000-01-01')")} AS dob, email, location, signup_date
        FROM customers WHERE customer_id IS NOT NULL) c
) x
"""

DIM_CAMPAIGNS = f"""
SELECT campaign_id, product_id, {ts('campaign_start_date')} AS campaign_start_date,
       {ts('campaign_end_date')} AS campaign_end_date, discount_percent,
       {key(ts('campaign_start_date'))} AS date_key
FROM (SELECT DISTINCT * FROM campaigns WHERE campaign_id IS NOT NULL) c
"""

FACT_AD_CLICKS = f"""
SELECT c.click_id, c.campaign_id, c.customer_id, m.product_id, c.ad_platform, c.click_timestamp,
       m.discount_percent, {key('c.click_timestamp')} AS date_key
FROM (SELECT click_id, customer_id, campaign_id, ad_platform, {micros('click_time')} AS click_timestamp
      FROM (SELECT DISTINCT click_id, customer_id, campaign_id, click_time, ad_platform FROM ad_clicks
            WHERE click_id IS NOT NULL AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
              AND click_time IS NOT NULL AND ad_platform IS NOT NULL) d) c
LEFT JOIN dim_campaigns m ON c.campaign_id = m.campaign_id
"""

DIM_SHIPMENTS = f"""
SELECT shipment_id, order_id, shipment_date, delivery_date, carrier, shipment_status, shipping_duration,
       CAST(CASE WHEN shipment_status = 'Delivered' AND shipping_duration > 4 THEN 1 ELSE 0 END AS INTEGER)
         AS is_delayed_delivery
FROM (
  SELECT *, CAST(CASE WHEN shipment_status = 'Pending' OR delivery_date < shipment_date THEN -1
                      ELSE datediff('day', CAST(shipment_date AS DATE), CAST(delivery_date AS DATE)) END
                 AS INTEGER) AS shipping_duration
  FROM (SELECT shipment_id, order_id, {ts('shipment_date')} AS shipment_date,
               {ts('delivery_date')} AS delivery_date, carrier, shipment_status
        FROM (SELECT DISTINCT * FROM shipments WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL) d) s
) x
"""

DIM_REVIEWS = f"""
SELECT review_id, customer_id, product_id, {secs('review_date')} AS review_date, rating, review_text, sentiment
FROM reviews
"""

FACT_WEB_SESSIONS = f"""
SELECT session_id, customer_id, {secs('session_start')} AS session_start, {secs('session_end')} AS session_end,
       device_type, browser, {key(secs('session_start'))} AS date_key
FROM web_sessions
"""

FACT_CART_ACTIVITY = f"""
SELECT activity_id, customer_id, product_id, activity_type, {secs('activity_time')} AS activity_time,
       {key(secs('activity_time'))} AS date_key
FROM cart_activity
"""

DIM_WAREHOUSE = """
SELECT CAST(row_number() OVER (ORDER BY warehouse) AS INTEGER) AS warehouse_id,
       warehouse AS warehouse_location
FROM (SELECT DISTINCT warehouse FROM inventory_logs WHERE warehouse IS NOT NULL) w
"""

FACT_INVENTORY = f"""
SELECT i.product_id, w.warehouse_id, i.stock_quantity, {ts('i.last_updated')} AS last_updated
FROM inventory_logs i
JOIN dim_warehouse w ON i.warehouse = w.warehouse_location
WHERE i.product_id IN (SELECT product_id FROM dim_products)
"""

# Curated datasets as common table expressions, in dependency order.
CTES = {
    "dim_date": DIM_DATE,
    "fact_order_items": FACT_ORDER_ITEMS,
    "fact_orders": FACT_ORDERS,
    "dim_products": DIM_PRODUCTS,
    "fact_returns": FACT_RETURNS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_campaigns": DIM_CAMPAIGNS,
    "fact_ad_clicks": FACT_AD_CLICKS,
    "dim_shipments": DIM_SHIPMENTS,
    "dim_reviews": DIM_REVIEWS,
    "fact_web_sessions": FACT_WEB_SESSIONS,
    "fact_cart_activity": FACT_CART_ACTIVITY,
    "dim_warehouse": DIM_WAREHOUSE,
    "fact_inventory": FACT_INVENTORY,
}


def label(expr: str) -> str:
    """Trimmed of surrounding white space and lower-cased."""
    return f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"


def with_curated(body: str) -> str:
    """``body`` preceded by every curated dataset as a named common table expression.

    A body starting with ``, name AS (...)`` adds further common table expressions.
    """
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in CTES.items())
    return f"WITH {ctes}\n{body}"


def select_curated(name: str) -> str:
    """A statement returning one curated dataset."""
    return with_curated(f"SELECT * FROM {name}")
