"""Expected results of the KPI queries, expressed in DuckDB SQL."""

from __future__ import annotations

from cartlake.plans import sql
from cartlake.plans.sql import (
    count_where,
    divide_half_even,
    rounded_mean,
    rounded_sum,
    to_fixed_point,
)

_IN_PERIOD = "BETWEEN TIMESTAMP '2017-01-01' AND TIMESTAMP '2018-12-31'"
_DELIVERIES = (
    f"(FROM {sql.silver_orders()} WHERE order_purchase_timestamp {_IN_PERIOD})"
)
_FREIGHT_RATIO = divide_half_even(
    f"100 * {to_fixed_point('avg_freight')}",
    to_fixed_point("avg_price + avg_freight"),
    1,
)


def _label_sql(column: str) -> str:
    tokens = rf"regexp_extract_all(replace({column}, '_', ' '), '\pL+|\PL+')"
    return f"coalesce(array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN {tokens}], ''), '')"


DELIVERY_OVERVIEW = f"""
    WITH totals AS (
        SELECT count(*) AS total_orders, {count_where("is_late")} AS late,
            {rounded_mean("delivery_days", 1)} AS avg_delivery_days,
            {rounded_mean("if(delay_days > 0, delay_days, NULL)", 1)} AS delay
        FROM {_DELIVERIES})
    SELECT total_orders, late, total_orders - late AS on_time,
        {divide_half_even("100 * late", "total_orders", 1)} AS late_pct,
        round(100 - late_pct, 1) AS on_time_pct, avg_delivery_days,
        coalesce(delay, 0) AS avg_delay_days,
        CASE WHEN late_pct > 40 THEN 'danger' WHEN late_pct > 20 THEN 'warning'
            ELSE 'success' END AS late_band
    FROM totals WHERE total_orders > 0"""

LATE_RATE_TREND = f"""
    WITH halves AS (
        SELECT is_late, 2 * moment >= min(moment) OVER () + max(moment) OVER () AS is_later
        FROM (SELECT is_late, epoch_us(order_purchase_timestamp) AS moment FROM {_DELIVERIES})),
    counts AS (
        SELECT {count_where("NOT is_later")} AS n1, {count_where("is_later")} AS n2,
            {count_where("is_late AND NOT is_later")} AS late1,
            {count_where("is_late AND is_later")} AS late2
        FROM halves)
    SELECT n1 AS earlier_orders, n2 AS later_orders,
        coalesce(100 * late1 / nullif(n1, 0), 0) AS earlier_late_pct,
        100 * late2 / n2 AS later_late_pct,
        CASE WHEN n1 + n2 > 1
            THEN coalesce({divide_half_even("100 * (late2 * n1 - late1 * n2)", "late1 * n2", 1)}, 0)
            END AS trend_pct,
        CASE sign(trend_pct) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'no_change'
            END AS direction
    FROM counts WHERE n1 + n2 > 0"""

DISTINCT_STATES = f"""
    SELECT DISTINCT customer_state FROM {_DELIVERIES} WHERE customer_state IS NOT NULL"""

DELAY_HISTOGRAM = f"""
    WITH delays AS (SELECT customer_state, delay_days FROM {_DELIVERIES} WHERE delay_days IS NOT NULL),
    scopes AS (
        SELECT *, min(delay_days) OVER scope AS min_delay, max(delay_days) OVER scope AS max_delay,
            avg(delay_days) FILTER (delay_days > 0) OVER scope AS late_delay
        FROM (FROM delays WHERE customer_state IS NOT NULL UNION ALL SELECT NULL, delay_days FROM delays)
        WINDOW scope AS (PARTITION BY customer_state))
    SELECT customer_state,
        if(min_delay = max_delay, 1, least(40,
            1 + 40 * {to_fixed_point("delay_days - min_delay")} // {to_fixed_point("max_delay - min_delay")}
        ))::INT AS bin,
        count(*) AS orders, min_delay, max_delay, coalesce(max(late_delay), 0) AS avg_late_delay
    FROM scopes GROUP BY customer_state, bin, min_delay, max_delay"""

STATE_PERFORMANCE = f"""
    SELECT customer_state, count(order_id) AS orders, {count_where("is_late")} AS late,
        {divide_half_even("100 * late", "count(order_id)", 1)} AS late_pct,
        {rounded_mean("delivery_days", 1)} AS avg_delivery_days
    FROM {_DELIVERIES} WHERE customer_state IS NOT NULL GROUP BY customer_state"""

TOP_STATES = f"""
    SELECT customer_state, orders_rank, orders, late, late_pct, avg_delivery_days,
        row_number() OVER (ORDER BY late_pct DESC NULLS LAST, orders_rank) = 1 AS is_worst
    FROM (
        SELECT *, row_number() OVER (ORDER BY orders DESC, customer_state)::INT AS orders_rank
        FROM ({STATE_PERFORMANCE}))
    WHERE orders_rank <= 12"""


def _review_overview_sql(condition: str) -> str:
    return f"""
        SELECT count(*) AS total_reviews, {count_where("is_bad_review")} AS bad_reviews,
            {count_where("delivery_complaint_in_bad_review")} AS complaints_in_bad,
            {rounded_mean("review_score", 2)} AS avg_score,
            {divide_half_even("100 * bad_reviews", "total_reviews", 1)} AS bad_pct,
            coalesce({divide_half_even("100 * complaints_in_bad", "bad_reviews", 1)}, 0) AS complaint_pct,
            CASE WHEN complaint_pct >= 60 THEN 'danger' WHEN complaint_pct >= 40 THEN 'warning'
                ELSE 'info' END AS complaint_band,
            CASE WHEN avg_score >= 4 THEN 'green' WHEN avg_score >= 3 THEN 'orange'
                ELSE 'red' END AS score_band
        FROM {sql.silver_reviews()} WHERE {condition} HAVING count(*) > 0"""


REVIEW_OVERVIEW = _review_overview_sql("TRUE")
REVIEW_OVERVIEW_IN_PERIOD = _review_overview_sql(f"review_creation_date {_IN_PERIOD}")

SCORE_DISTRIBUTION = """
    SELECT review_score, count(*) AS reviews
    FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score"""

SENTIMENT_DISTRIBUTION = f"""
    SELECT sentiment, {_label_sql("sentiment")} AS label, reviews,
        row_number() OVER (ORDER BY reviews DESC, sentiment)::INT AS reviews_rank
    FROM (SELECT sentiment, count(*) AS reviews FROM {sql.silver_reviews()} GROUP BY sentiment)"""

COMPLAINT_SIGNALS = f"""
    SELECT signal, reviews
    FROM (
        SELECT {count_where("is_delivery_complaint")} AS delivery_complaint,
            {count_where("review_score <= 3")} AS bad_review,
            {count_where("review_score <= 2")} AS low_score,
            {count_where("review_score = 3")} AS score_3,
            count(review_score) - count(review_comment_message) AS no_comment
        FROM {sql.silver_reviews()})
    UNPIVOT (reviews FOR signal IN (delivery_complaint, bad_review, low_score, score_3, no_comment))"""

PAYMENT_OVERVIEW = f"""
    SELECT count(*) AS transactions, {rounded_sum("payment_value", 0)} AS total_revenue,
        {rounded_mean("payment_value", 0)} AS avg_payment,
        {divide_half_even(f"100 * {count_where('used_installments')}", "count(*)", 1)} AS installment_pct,
        if(installment_pct >= 45, 'success', 'warning') AS installment_band,
        if(installment_pct BETWEEN 40 AND 60, 'green', 'orange') AS target_band
    FROM {sql.silver_payments()} HAVING count(*) > 0"""

PAYMENT_BY_METHOD = f"""
    WITH methods AS (
        SELECT payment_type, count(order_id) AS orders, {rounded_sum("payment_value", 0)} AS revenue,
            {rounded_mean("payment_value", 0)} AS avg_value
        FROM {sql.silver_payments()} WHERE payment_type IS NOT NULL GROUP BY payment_type)
    SELECT payment_type, {_label_sql("payment_type")} AS label, orders,
        100 * orders / nullif(sum(orders) OVER (), 0) AS share_pct, avg_value, revenue,
        row_number() OVER (ORDER BY avg_value DESC NULLS LAST, payment_type) = 1
            AND avg_value IS NOT NULL AS is_top
    FROM methods"""

CATEGORY_OVERVIEW = f"""
    WITH totals AS (
        SELECT count(DISTINCT product_category_name_english) AS categories,
            {rounded_sum("item_total_value", 0)} AS total_revenue,
            {rounded_mean("price", 0)} AS avg_price, {rounded_mean("freight_value", 0)} AS avg_freight
        FROM {sql.silver_items()} WHERE product_category_name_english IS NOT NULL)
    SELECT *, if(avg_price + avg_freight > 0, {_FREIGHT_RATIO}, 0) AS freight_ratio,
        CASE WHEN freight_ratio > 30 THEN 'red' WHEN freight_ratio > 20 THEN 'orange'
            ELSE 'green' END AS freight_band
    FROM totals WHERE EXISTS (FROM order_items)"""

CATEGORY_PERFORMANCE = f"""
    SELECT *, {_FREIGHT_RATIO} AS freight_ratio
    FROM (
        SELECT product_category_name_english AS category, count(order_id) AS orders,
            {rounded_sum("item_total_value", 1)} AS revenue, {rounded_mean("price", 1)} AS avg_price,
            {rounded_mean("freight_value", 1)} AS avg_freight
        FROM {sql.silver_items()} WHERE category IS NOT NULL GROUP BY category)"""


def _top_categories_sql(condition: str, limit: int) -> str:
    return f"""
        SELECT category, {_label_sql("category")} AS label, orders,
            row_number() OVER (ORDER BY orders DESC, category)::INT AS orders_rank, freight_ratio
        FROM ({CATEGORY_PERFORMANCE}) WHERE {condition} QUALIFY orders_rank <= {limit}"""


TOP_CATEGORIES = f"""
    SELECT *, row_number() OVER (ORDER BY freight_ratio NULLS LAST, orders_rank)::INT AS freight_rank,
        CASE WHEN freight_ratio < 20 THEN 'green' WHEN freight_ratio < 30 THEN 'orange'
            ELSE 'red' END AS freight_band
    FROM ({_top_categories_sql("TRUE", 10)})"""

HIGH_FREIGHT_CATEGORIES = _top_categories_sql("freight_ratio > 30", 3)
