"""DuckDB SQL reference queries for the analytics jobs."""

from __future__ import annotations

from cartlake.contracts import ITEMS, PAYMENTS
from cartlake.functions.sentiment import LEXICON
from cartlake.plans import sql
from cartlake.plans.sql import (
    DECIMAL_SCALE_FACTOR,
    contains_any,
    count_where,
    quote_values,
    to_fixed_point,
    parse_timestamp,
)

_PER_ORDER_CTES = f"""
    WITH distinct_order_items AS (SELECT DISTINCT * FROM {sql.nan_to_null(ITEMS)}),
    distinct_order_payments AS (SELECT DISTINCT * FROM {sql.nan_to_null(PAYMENTS)}),
    distinct_order_reviews AS (SELECT DISTINCT * FROM order_reviews),
    purchases AS (
        SELECT order_id, min({parse_timestamp("order_purchase_timestamp")}) AS purchased_at,
            min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state
        FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
        WHERE order_id IS NOT NULL GROUP BY order_id),
    known_purchases AS (
        FROM purchases WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL),
    delivered AS (
        SELECT order_id, min(order_purchase_timestamp) AS purchased_at,
            max(delivery_days) AS delivery_days, bool_or(is_late) AS is_late,
            min(customer_state) AS customer_state
        FROM {sql.silver_orders()} WHERE order_id IS NOT NULL GROUP BY order_id),
    paid AS (
        SELECT order_id, sum(payment_value) AS paid_total
        FROM {sql.silver_payments("distinct_")} GROUP BY order_id),
    shipments AS (
        SELECT order_id, seller_id, count(*) AS item_rows, sum(price + freight_value) AS revenue,
            coalesce(sum(freight_value), 0) AS freight
        FROM distinct_order_items WHERE seller_id IS NOT NULL GROUP BY order_id, seller_id)"""

_BASKETS = """(
    SELECT DISTINCT order_id, product_id
    FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""


def _build_grain_query(measures: str, condition: str = "TRUE") -> str:
    return f"""
        SELECT ['state_month', 'state', 'month', 'all'][grouping(customer_state, purchase_month) + 1]
                AS grain,
            customer_state, purchase_month, count(*) AS orders, {measures}
        FROM (
            SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
            FROM {sql.silver_orders()} WHERE {condition})
        GROUP BY CUBE (customer_state, purchase_month) HAVING count(*) > 0"""


def _normalize_text_sql(text: str) -> str:
    whitespace = r"\t-\r\x1c-\x1f\x85\pZ"
    unaccented = f"""translate(
        lower(coalesce({text}, '')), 'áàãâäéèêëíìîïóòõôöúùûüç', 'aaaaaeeeeiiiiooooouuuuc')"""
    cleaned = f"regexp_replace({unaccented}, '[^a-z0-9{whitespace}]', ' ', 'g')"
    return f"regexp_replace({cleaned}, '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"


_REVIEW_TEXTS = f"""(
    SELECT *, {_normalize_text_sql("concat(review_comment_title, ' ', review_comment_message)")} AS body,
        regexp_extract_all(body, '[a-z0-9]+') AS words,
        len(list_intersect(words, [{quote_values(LEXICON.positive)}]))::INT AS positive_words,
        len(list_intersect(words, [{quote_values(LEXICON.negative)}]))::INT AS negative_words,
        ['negative', 'neutral', 'positive'][sign(positive_words - negative_words) + 2]
            AS lexicon_sentiment,
        {contains_any("body", LEXICON.delivery)} AS lexicon_complaint
    FROM {sql.silver_reviews()})"""

ORDER_FACTS = f"""
    {_PER_ORDER_CTES},
    sold AS (
        SELECT order_id, count(*) AS n, sum(price + freight_value) AS total
        FROM distinct_order_items GROUP BY order_id),
    rated AS (
        SELECT order_id, count(*) AS n, min(review_score) AS lowest_score,
            bool_or(is_delivery_complaint) AS complaint
        FROM {sql.silver_reviews("distinct_")} GROUP BY order_id)
    SELECT purchases.*, delivery_days, is_late, coalesce(sold.n, 0) AS item_rows,
        coalesce(sold.total, 0) AS item_total, coalesce(paid_total, 0) AS paid_total,
        coalesce(rated.n, 0) AS reviews, lowest_score, complaint IS TRUE AS has_complaint
    FROM purchases LEFT JOIN delivered USING (order_id) LEFT JOIN sold USING (order_id)
    LEFT JOIN paid USING (order_id) LEFT JOIN rated USING (order_id)"""

LATE_DELIVERY_REVIEW_IMPACT = f"""
    {_PER_ORDER_CTES},
    figures AS (
        SELECT is_late, count(*) AS reviews, {count_where("is_bad_review")} AS bad_reviews,
            {count_where("delivery_complaint_in_bad_review")} AS complaints_in_bad,
            avg(review_score) AS avg_score, 100 * bad_reviews / count(*) AS bad_pct
        FROM {sql.silver_reviews("distinct_")} JOIN delivered USING (order_id)
        WHERE review_score IS NOT NULL AND is_late IS NOT NULL GROUP BY is_late)
    SELECT *, bad_pct / (SELECT nullif(bad_pct, 0) FROM figures WHERE NOT is_late) AS bad_multiplier
    FROM figures"""

OPEN_ORDER_BACKLOG = f"""
    WITH spans AS (
        SELECT min({parse_timestamp("order_purchase_timestamp")})::DATE AS bought,
            min({parse_timestamp("order_delivered_customer_date")})::DATE AS arrived,
            max({parse_timestamp("order_estimated_delivery_date")})::DATE AS promised
        FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
        HAVING bought IS NOT NULL
            AND {count_where("order_status IN ('canceled', 'unavailable')")} = 0),
    calendar AS (
        SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS calendar_day
        FROM spans)
    SELECT calendar_day, {count_where("bought = calendar_day")} AS placed,
        {count_where("(arrived <= calendar_day) IS NOT TRUE")} AS open_orders,
        {count_where("(arrived <= calendar_day) IS NOT TRUE AND promised < calendar_day")}
            AS overdue_orders
    FROM calendar JOIN spans ON bought <= calendar_day GROUP BY calendar_day"""

DELIVERY_ROLLUP = _build_grain_query(
    f"""{count_where("is_late")} AS late, 100 * late / count(*) AS late_pct,
    avg(delivery_days) AS avg_delivery_days,
    coalesce(avg(delay_days) FILTER (delay_days > 0), 0) AS avg_delay_days"""
)

# Exact distinct counts, used as the reference for the sketch estimates.
EXACT_DISTINCT_BUYERS = _build_grain_query(
    "count(DISTINCT customer_unique_id) AS buyers", "customer_unique_id IS NOT NULL"
)

FULFILMENT_STAGE_TIMES = f"""
    WITH durations AS (
        SELECT customer_state, unnest(['approval', 'handling', 'transit']) AS stage,
            unnest([
                date_diff('second', order_purchase_timestamp, order_approved_at),
                date_diff('second', order_approved_at, order_delivered_carrier_date),
                date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
            ]) / 3600 AS duration
        FROM {sql.silver_orders()})
    SELECT customer_state, stage, count(measured) AS measured_rows,
        count(*) - count(measured) AS reversed_rows, avg(measured) AS avg_hours,
        quantile_cont(measured, 0.5) AS median_hours, quantile_cont(measured, 0.9) AS p90_hours
    FROM (SELECT *, if(duration >= 0, duration, NULL) AS measured FROM durations)
    WHERE duration IS NOT NULL GROUP BY customer_state, stage"""

SHIPPING_LANES = f"""
    {_PER_ORDER_CTES}
    SELECT seller_state, customer_state, count(*) AS shipments,
        {count_where("is_late")} AS late_shipments, avg(delivery_days) AS avg_delivery_days,
        avg(freight) AS avg_freight
    FROM shipments JOIN delivered USING (order_id)
    LEFT JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM shop_sellers GROUP BY ALL)
        USING (seller_id)
    GROUP BY seller_state, customer_state"""

# Training data for the delay attribution model.
SHIPMENT_DELIVERY_DAYS = f"""
    {_PER_ORDER_CTES}
    SELECT seller_id, customer_state, delivery_days
    FROM shipments JOIN delivered USING (order_id) WHERE customer_state IS NOT NULL"""

SELLER_SCORECARD = f"""
    {_PER_ORDER_CTES}
    SELECT seller_id, sum(item_rows)::BIGINT AS item_rows, coalesce(sum(revenue), 0) AS revenue,
        count(order_id) AS orders, count(delivery_days) AS delivered_orders,
        {count_where("is_late")} AS late_orders,
        100 * late_orders / nullif(delivered_orders, 0) AS late_pct,
        count(lowest) AS reviewed_orders, avg(lowest) AS avg_score
    FROM shipments LEFT JOIN delivered USING (order_id)
    LEFT JOIN (SELECT order_id, min(review_score) AS lowest FROM order_reviews GROUP BY ALL)
        USING (order_id)
    GROUP BY seller_id"""

SELLER_ROLLING_LATE_RATE = f"""
    {_PER_ORDER_CTES}
    SELECT DISTINCT seller_id, purchased_at::DATE AS purchase_day,
        count(*) OVER (PARTITION BY seller_id, purchase_day) AS orders,
        count(*) OVER recent AS orders_30d, {count_where("is_late")} OVER recent AS late_30d,
        100 * late_30d / orders_30d AS late_pct_30d
    FROM shipments JOIN delivered USING (order_id)
    WINDOW recent AS (
        PARTITION BY seller_id ORDER BY purchase_day
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

SELLER_REVENUE_CONCENTRATION = f"""
    {_PER_ORDER_CTES},
    sales AS (
        SELECT seller_id, sum(100 * price::VARCHAR::DECIMAL(30, 2))::BIGINT AS sales_cents
        FROM distinct_order_items WHERE seller_id IS NOT NULL AND price > 0 AND isfinite(price)
        GROUP BY seller_id)
    SELECT *, row_number() OVER ranking AS sales_rank,
        100 * sales_cents / nullif(sum(sales_cents) OVER (), 0) AS share_pct,
        100 * sum(sales_cents) OVER ranking / nullif(sum(sales_cents) OVER (), 0) AS cumulative_pct
    FROM sales WINDOW ranking AS (ORDER BY sales_cents DESC, seller_id)"""

BUYER_HISTORY = f"""
    {_PER_ORDER_CTES}
    SELECT customer_unique_id, count(*) AS orders, min(purchased_at) AS first_purchase,
        max(purchased_at) AS last_purchase, max(gap)::INT AS longest_gap_days,
        coalesce(sum(paid_total), 0) AS spend
    FROM (
        SELECT *, purchased_at::DATE
            - lag(purchased_at::DATE) OVER (PARTITION BY customer_unique_id ORDER BY purchased_at) AS gap
        FROM known_purchases LEFT JOIN paid USING (order_id))
    GROUP BY customer_unique_id"""

COHORT_RETENTION = f"""
    {_PER_ORDER_CTES},
    cohorts AS (
        SELECT customer_unique_id, date_trunc('month', min(purchased_at))::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_buyers
        FROM known_purchases GROUP BY customer_unique_id)
    SELECT cohort_month, date_diff('month', cohort_month, purchased_at::DATE)::INT AS months_since,
        count(DISTINCT customer_unique_id) AS active_buyers, cohort_buyers,
        100 * active_buyers / cohort_buyers AS retention_pct
    FROM known_purchases JOIN cohorts USING (customer_unique_id)
    GROUP BY cohort_month, months_since, cohort_buyers"""

# Each purchase of a product by a known buyer.
BUYER_PRODUCTS = f"""
    {_PER_ORDER_CTES}
    SELECT customer_unique_id, product_id, purchased_at
    FROM known_purchases JOIN {_BASKETS} USING (order_id)"""

DELIVERED_ORDERS = f"{_PER_ORDER_CTES} SELECT * FROM delivered"

DATED_SALES = f"""
    {_PER_ORDER_CTES}
    SELECT product_category_name_english AS category, purchased_at, item_total_value
    FROM {sql.silver_items()} JOIN purchases USING (order_id)
    WHERE category IS NOT NULL AND purchased_at IS NOT NULL"""

CATEGORY_MONTHLY_REVENUE = f"""
    WITH monthly AS (
        SELECT category, date_trunc('month', purchased_at)::DATE AS purchase_month,
            count(*) AS item_rows, coalesce(sum({to_fixed_point("item_total_value")}), 0) / {DECIMAL_SCALE_FACTOR} AS revenue
        FROM ({DATED_SALES}) GROUP BY category, purchase_month)
    SELECT m.*,
        100 * m.revenue / nullif(round(sum(m.revenue) OVER (PARTITION BY m.purchase_month), 8), 0)
            AS share_pct,
        m.revenue / nullif(previous.revenue, 0) AS ratio_to_previous
    FROM monthly m LEFT JOIN monthly previous
        ON m.category = previous.category
        AND m.purchase_month = previous.purchase_month + INTERVAL 1 MONTH"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT category,
        row_number() OVER (PARTITION BY category ORDER BY orders DESC, product_id)::INT AS orders_rank,
        product_id, orders
    FROM (
        SELECT product_category_name_english AS category, product_id,
            count(DISTINCT order_id) AS orders
        FROM {_BASKETS} JOIN shop_products USING (product_id)
        JOIN category_translation USING (product_category_name)
        WHERE category IS NOT NULL GROUP BY category, product_id)
    QUALIFY orders_rank <= 5"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH baskets AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS n, count(DISTINCT order_id) OVER () AS total
        FROM {_BASKETS})
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
        a.n AS orders_a, b.n AS orders_b, count(*) * a.total / (a.n * b.n) AS lift
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n, a.total HAVING count(*) >= 2"""

NORMALIZED_REVIEW_TEXT = f"""
    SELECT review_id, order_id, {_normalize_text_sql("review_comment_title")} AS title_norm,
        {_normalize_text_sql("review_comment_message")} AS message_norm
    FROM order_reviews"""

LEXICON_REVIEW_ENRICHMENT = f"""
    SELECT review_id, order_id, review_score, positive_words, negative_words,
        lexicon_sentiment AS sentiment, lexicon_complaint AS is_delivery_complaint,
        (review_score <= 3) IS TRUE AS is_bad_review,
        (review_score <= 3 AND lexicon_complaint) IS TRUE AS delivery_complaint_in_bad_review
    FROM {_REVIEW_TEXTS}"""

CLASSIFIER_AGREEMENT = f"""
    SELECT sentiment AS pattern_sentiment, lexicon_sentiment,
        is_delivery_complaint AS pattern_complaint, lexicon_complaint, count(*) AS reviews,
        {count_where("is_bad_review")} AS bad_reviews, avg(review_score) AS avg_score
    FROM {_REVIEW_TEXTS} GROUP BY ALL"""

COMPLAINT_TERM_COUNTS = f"""
    WITH hits AS (
        SELECT unnest(found) AS term, len(found) AS terms, is_bad_review
        FROM (
            SELECT [t FOR t IN [{quote_values(LEXICON.delivery)}] IF contains(body, t)] AS found, is_bad_review
            FROM {_REVIEW_TEXTS}))
    SELECT term, count(terms) AS reviews, {count_where("is_bad_review")} AS bad_reviews,
        {count_where("terms = 1")} AS sole_reviews
    FROM (SELECT unnest([{quote_values(LEXICON.delivery)}]) AS term) LEFT JOIN hits USING (term)
    GROUP BY term"""

FREQUENT_BAD_REVIEW_WORDS = f"""
    WITH bad AS (SELECT words FROM {_REVIEW_TEXTS} WHERE is_bad_review AND len(words) > 0)
    SELECT term, count(*) AS reviews
    FROM (
        SELECT unnest(list_distinct(
            words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS term
        FROM bad)
    GROUP BY term HAVING 100 * count(*) >= (SELECT count(*) FROM bad)"""
