"""DuckDB reference queries for the contents of each streaming table after all input is processed."""

from __future__ import annotations

from cartlake.contracts import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SOURCE_NAMES,
    SOURCES,
)
from cartlake.plans import sql
from cartlake.plans.sql import (
    MESSAGES,
    count_where,
    decode_messages,
    latest,
    quote_values,
)

# Omit the partition and offset because deduplication may keep any of the duplicates.
DISTINCT_PAYLOADS = f"""
    SELECT DISTINCT topic, payload
    FROM topic_messages WHERE topic IN ({quote_values(SOURCE_NAMES)}) AND payload IS NOT NULL"""

_REQUIRED_FIELDS = " ".join(
    f"WHEN '{table.name}' THEN [{quote_values(table.required_columns)}]"
    for table in SOURCES
)

DEAD_LETTER_TRIAGE = f"""
    WITH letters AS (
        SELECT sent_at, body ->> '_source_topic' AS source_topic,
            body ->> '_dead_reason' AS dead_reason,
            [f FOR f IN CASE source_topic {_REQUIRED_FIELDS} END IF (body ->> f) IS NULL] AS missing
        FROM {MESSAGES} WHERE topic = 'dead_letter')
    SELECT source_topic, dead_reason,
        if(len(missing) = 0, '', array_to_string(list_sort(missing), ',')) AS missing_fields,
        count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM letters GROUP BY ALL"""

CURRENT_ORDERS = (
    f"SELECT {', '.join(ORDERS.columns)}, sent_at, messages FROM {latest(ORDERS)}"
)

_ATTRIBUTES = ", ".join(PRODUCTS.columns[1:])

PRODUCT_HISTORY = f"""
    WITH statements AS (
        SELECT *, struct_pack({_ATTRIBUTES}) AS content
        FROM {decode_messages(PRODUCTS)} WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY product_id, sent_at ORDER BY partition_no DESC, msg_offset DESC) = 1),
    changes AS (
        FROM statements
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY sent_at))
    SELECT product_id, (row_number() OVER history)::INT AS version_no, {_ATTRIBUTES},
        sent_at AS valid_from, lead(sent_at) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY product_id ORDER BY sent_at)"""

ITEMS_AT_SALE_TIME = f"""
    WITH versions AS ({PRODUCT_HISTORY}),
    sales AS (
        SELECT order_id, order_item_id, product_id, price, sent_at AS sold_at
        FROM {decode_messages(ITEMS)} WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id, order_item_id ORDER BY sent_at, partition_no, msg_offset) = 1)
    SELECT s.*, v.version_no, v.product_category_name, v.product_weight_g,
        c.product_category_name AS current_category_name,
        if(v.version_no IS NULL, NULL, v.product_category_name IS DISTINCT FROM c.product_category_name)
            AS recategorised
    FROM sales s
    LEFT JOIN versions v ON s.product_id = v.product_id AND v.valid_from <= sold_at
        AND sold_at < coalesce(v.valid_to, 'infinity')
    LEFT JOIN (FROM versions WHERE valid_to IS NULL) c ON s.product_id = c.product_id"""

_DECLARED_FIELDS = ", ".join(
    f"('{table.name}', '{column.name}', '{column.dataType.simpleString()}')"
    for table in SOURCES
    for column in table.schema
)

SCHEMA_DRIFT = f"""
    WITH objects AS (FROM {MESSAGES} WHERE topic IN ({quote_values(SOURCE_NAMES)}) AND body IS NOT NULL),
    fields AS (
        FROM (VALUES {_DECLARED_FIELDS}) declared(topic, field_name, declared_type)
        FULL JOIN (SELECT DISTINCT topic, unnest(json_keys(body)) AS field_name FROM objects)
        USING (topic, field_name)),
    judged AS (
        SELECT *, json_type(body, '/' || field_name) AS found,
            CASE WHEN body IS NULL THEN NULL WHEN found IS NULL THEN 'absent' WHEN found = 'NULL' THEN 'null'
                WHEN declared_type = 'string' AND found = 'VARCHAR'
                    OR declared_type = 'double' AND found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR declared_type = 'int' AND found IN ('BIGINT', 'UBIGINT')
                        AND try_cast(body ->> ('/' || field_name) AS INT) IS NOT NULL
                THEN 'valid' ELSE 'drifted' END AS verdict
        FROM fields LEFT JOIN objects USING (topic))
    SELECT topic, field_name, declared_type,
        {count_where("verdict = 'absent'")} AS absent_values, {count_where("verdict = 'null'")} AS null_values,
        {count_where("verdict = 'valid'")} AS valid_values,
        {count_where("verdict = 'drifted'")} AS drifted_values,
        min(sent_at) FILTER (verdict = 'drifted') AS first_drift_at,
        max(sent_at) FILTER (verdict = 'drifted') AS last_drift_at
    FROM judged GROUP BY topic, field_name, declared_type"""

ORDER_CUSTOMERS = f"""
    SELECT order_id, o.customer_id, customer_unique_id, customer_state, customer_city,
        c.first_sent_at > o.first_sent_at AS customer_was_late
    FROM {latest(ORDERS)} o LEFT JOIN {latest(CUSTOMERS)} c ON o.customer_id = c.customer_id"""

UNPAID_ORDERS = f"""
    WITH created AS (
        SELECT order_id, min(sent_at) AS first_seen_at, first_seen_at + INTERVAL 48 HOURS AS deadline
        FROM {decode_messages(ORDERS)} WHERE order_status = 'created' AND order_id IS NOT NULL
        GROUP BY order_id),
    paid AS (
        SELECT order_id, min(sent_at) AS first_payment_at FROM {decode_messages(PAYMENTS)} GROUP BY order_id)
    SELECT * FROM created LEFT JOIN paid USING (order_id)
    WHERE (first_payment_at IS NULL OR first_payment_at > deadline) AND deadline < (
        SELECT max(sent_at) FROM {MESSAGES} WHERE topic IN ('shop_orders', 'order_payments'))"""

LATE_REVIEWS = f"""
    SELECT partition_no, msg_offset, review_id, sent_at, created_at,
        max(created_at) OVER (
            ORDER BY epoch_us(sent_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM (SELECT *, {sql.parse_timestamp("review_creation_date")} AS created_at FROM {decode_messages(REVIEWS)})
    QUALIFY created_at < newest_before - INTERVAL 720 HOURS"""

TOPIC_HEALTH = f"""
    SELECT topic, date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
        count(*) - count(payload) AS null_payloads, count(payload) - count(body) AS malformed_payloads,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM {MESSAGES} GROUP BY topic, hour_start"""

REVIEW_WINDOWS = f"""
    SELECT (review_creation_date::DATE - days_back::INT)::TIMESTAMP AS window_start,
        count(*) AS reviews, {count_where("is_bad_review")} AS bad_reviews,
        {count_where("delivery_complaint_in_bad_review")} AS complaints_in_bad,
        coalesce(100 * complaints_in_bad / nullif(bad_reviews, 0), 0) AS complaint_pct,
        CASE WHEN complaint_pct >= 60 THEN 'danger' WHEN complaint_pct >= 40 THEN 'warning'
            ELSE 'info' END AS complaint_band
    FROM (SELECT *, unnest(range(7)) AS days_back FROM {sql.silver_reviews()})
    WHERE review_creation_date IS NOT NULL GROUP BY window_start"""

DAILY_DELIVERY_KPIS = f"""
    SELECT order_purchase_timestamp::DATE AS purchase_day, customer_state, count(*) AS orders,
        {count_where("is_late")} AS late, 100 * late / count(*) AS late_pct,
        avg(delivery_days) AS avg_delivery_days
    FROM {sql.silver_orders()} GROUP BY purchase_day, customer_state"""
