"""DuckDB SQL equivalents of the lake queries."""

from __future__ import annotations

from cartlake.contracts import CUSTOMERS, ORDERS, SOURCES, Contract
from cartlake.plans import sql
from cartlake.plans.sql import count_where, union

_DELIVERY_COLUMNS = """
    order_id, customer_state, delivery_days, delay_days, is_late, estimated_days,
    order_purchase_timestamp"""


def _required_not_null_sql(contract: Contract) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in contract.required_columns)


def _build_lake_ctes(bronze_queries: dict[Contract, str]) -> str:
    bronze_ctes = ", ".join(
        f"bronze_{table.name} AS ({query})" for table, query in bronze_queries.items()
    )
    return f"""
        WITH {bronze_ctes},
        silver_orders AS {sql.silver_orders("bronze_")},
        silver_items AS {sql.silver_items("bronze_")},
        silver_payments AS {sql.silver_payments("bronze_")},
        silver_reviews AS {sql.silver_reviews("bronze_")}"""


_PUBLISHED_LAKE_CTES = _build_lake_ctes(
    {t: f"FROM {sql.nan_to_null(t)} WHERE {_required_not_null_sql(t)}" for t in SOURCES}
)
_REPLAYED_LAKE_CTES = _build_lake_ctes(
    {table: f"FROM {sql.decode_messages(table)}" for table in SOURCES}
)

_BRONZE_RECONCILIATION = union(f"""
    SELECT 'bronze' AS layer, '{table.name}' AS source_table, count(*) AS row_count,
        NULL::DOUBLE AS control_total
    FROM bronze_{table.name}""" for table in SOURCES)

_SILVER_GOLD_RECONCILIATION = """
    SELECT unnest(['silver', 'gold']) AS layer, source_table, row_count,
        coalesce(total, 0)::DOUBLE AS control_total
    FROM (
        SELECT 'shop_orders', count(*), sum(delivery_days) FROM silver_orders
        UNION ALL SELECT 'order_items', count(*), sum(item_total_value) FROM silver_items
        UNION ALL SELECT 'order_payments', count(*), sum(payment_value) FROM silver_payments
        UNION ALL SELECT 'order_reviews', count(*), sum(review_score) FROM silver_reviews
    ) totals(source_table, row_count, total)"""

# Excludes the payload, whose exact serialization is unspecified.
ROUTED_RECORDS = union(f"""
    SELECT '{table.name}' AS source_topic, {table.columns[0]} AS record_id,
        if({_required_not_null_sql(table)}, source_topic, 'dead_letter') AS topic,
        if(topic = 'dead_letter', 'missing_required_fields', NULL) AS dead_reason
    FROM {sql.nan_to_null(table)}""" for table in SOURCES)

ROUTING_COUNTS = union(f"""
    SELECT '{table.name}' AS source_topic, {count_where(_required_not_null_sql(table))} AS sent, count(*) - sent AS dead
    FROM {sql.nan_to_null(table)}""" for table in SOURCES)

# Excludes the processing timestamp.
BRONZE_ROWS = union(
    f"SELECT '{table.name}' AS _source_topic, {', '.join(table.columns)} FROM {sql.decode_messages(table)}"
    for table in SOURCES
)

PRODUCTS_TRANSLATED = """
    SELECT p.*, product_category_name_english
    FROM shop_products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name"""

SILVER_ORDERS = f"SELECT * FROM {sql.silver_orders()}"
SILVER_ITEMS = f"SELECT * FROM {sql.silver_items()}"
SILVER_PAYMENTS = f"SELECT * FROM {sql.silver_payments()}"
SILVER_REVIEWS = f"SELECT * FROM {sql.silver_reviews()}"

GOLD_DELIVERY = f"SELECT {_DELIVERY_COLUMNS} FROM {sql.silver_orders()}"

GOLD_REVIEWS = f"""
    SELECT order_id, review_score, is_bad_review, is_delivery_complaint,
        delivery_complaint_in_bad_review, sentiment
    FROM {sql.silver_reviews()}"""

GOLD_PAYMENTS = f"""
    SELECT order_id, payment_type, payment_value, payment_installments, used_installments
    FROM {sql.silver_payments()}"""

GOLD_CATEGORIES = f"""
    SELECT order_id, product_category_name_english, price, freight_value, item_total_value
    FROM {sql.silver_items()}"""

FULL_RUN_RECONCILIATION = f"""
    {_PUBLISHED_LAKE_CTES}, landed AS ({_BRONZE_RECONCILIATION})
    SELECT * FROM landed
    UNION ALL ({_SILVER_GOLD_RECONCILIATION})
    UNION ALL
    SELECT 'dead_letter', source_table, coalesce(dead, 0), NULL
    FROM landed LEFT JOIN ({ROUTING_COUNTS}) ON source_table = source_topic"""

REPLAY_RECONCILIATION = f"{_REPLAYED_LAKE_CTES} SELECT * FROM ({_BRONZE_RECONCILIATION}) UNION ALL ({_SILVER_GOLD_RECONCILIATION})"

ERASURE_RECONCILIATION = f"""
    {_PUBLISHED_LAKE_CTES},
    buyers AS (
        SELECT customer_unique_id FROM bronze_shop_customers JOIN bronze_shop_orders USING (customer_id)
        GROUP BY ALL HAVING max({sql.parse_timestamp("order_purchase_timestamp")}) < '2017-01-01'),
    customer_ids AS (SELECT customer_id FROM bronze_shop_customers SEMI JOIN buyers USING (customer_unique_id)),
    order_ids AS (SELECT order_id FROM bronze_shop_orders SEMI JOIN customer_ids USING (customer_id)),
    gone(layers, source_table, removed, total) AS (
        SELECT ['bronze'], 'shop_customers', count(*), NULL::DOUBLE
        FROM bronze_shop_customers SEMI JOIN customer_ids USING (customer_id)
        UNION ALL SELECT layers, source_table, count(*), sum(amount)
        FROM (
            SELECT ['bronze'], 'shop_orders', order_id, NULL::DOUBLE FROM bronze_shop_orders
            UNION ALL SELECT ['bronze'], 'order_items', order_id, NULL FROM bronze_order_items
            UNION ALL SELECT ['bronze'], 'order_payments', order_id, NULL FROM bronze_order_payments
            UNION ALL SELECT ['bronze'], 'order_reviews', order_id, NULL FROM bronze_order_reviews
            UNION ALL SELECT ['silver', 'gold'], 'shop_orders', order_id, delivery_days FROM silver_orders
            UNION ALL SELECT ['silver', 'gold'], 'order_items', order_id, item_total_value FROM silver_items
            UNION ALL SELECT ['silver', 'gold'], 'order_payments', order_id, payment_value FROM silver_payments
            UNION ALL SELECT ['silver', 'gold'], 'order_reviews', order_id, review_score FROM silver_reviews
        ) facts(layers, source_table, order_id, amount) SEMI JOIN order_ids USING (order_id)
        GROUP BY ALL)
    SELECT layer, source_table, coalesce(removed, 0) AS removed_rows, row_count - removed_rows AS row_count,
        control_total - coalesce(total, 0) AS control_total
    FROM (SELECT * FROM ({_BRONZE_RECONCILIATION}) UNION ALL ({_SILVER_GOLD_RECONCILIATION}))
    LEFT JOIN (SELECT unnest(layers) AS layer, * FROM gone) USING (layer, source_table)"""

LAYER_CHECKS = f"""
    {_PUBLISHED_LAKE_CTES},
    measured(check_name, observed, low, high) AS (
        SELECT 'bronze_order_rows', count(*)::DOUBLE, 1, NULL FROM bronze_shop_orders
        UNION ALL SELECT 'bronze_order_id_unique', coalesce(sum(n - 1), 0), 0, 0
        FROM (SELECT count(*) AS n FROM bronze_shop_orders GROUP BY order_id)
        UNION ALL SELECT 'bronze_price_not_negative', count(*), 0, 0
        FROM bronze_order_items WHERE (price >= 0) IS NOT TRUE
        UNION ALL SELECT 'bronze_score_1_to_5', count(*), 0, 0
        FROM bronze_order_reviews WHERE (review_score BETWEEN 1 AND 5) IS NOT TRUE
        UNION ALL SELECT 'silver_only_delivered', count(*), 0, 0
        FROM silver_orders WHERE order_status IS DISTINCT FROM 'delivered'
        UNION ALL SELECT 'silver_delivery_time_present', count(*), 0, 0
        FROM silver_orders WHERE order_delivered_customer_date IS NULL
        UNION ALL SELECT 'silver_delivery_days_not_negative', count(*), 0, 0
        FROM silver_orders WHERE (delivery_days >= 0) IS NOT TRUE
        UNION ALL SELECT 'silver_sentiment_known', count(*), 0, 0
        FROM silver_reviews WHERE (sentiment IN ('positive', 'negative', 'neutral')) IS NOT TRUE
        UNION ALL SELECT 'silver_payment_not_negative', count(*), 0, 0
        FROM silver_payments WHERE (payment_value >= 0) IS NOT TRUE
        UNION ALL SELECT 'gold_credit_card_rows', count(*), 1, NULL
        FROM silver_payments WHERE payment_type = 'credit_card'
        UNION ALL SELECT 'gold_top_category_rows', coalesce(max(n), 0), 1, NULL
        FROM (
            SELECT count(product_category_name_english) AS n
            FROM silver_items GROUP BY product_category_name_english)
        UNION ALL SELECT 'gold_complaint_pct', 100 * avg(is_delivery_complaint::INT), 47, 87
        FROM silver_reviews WHERE is_bad_review
        UNION ALL SELECT 'gold_late_pct', 100 * {count_where("is_late")} / nullif(count(*), 0), 0, NULL
        FROM silver_orders
        UNION ALL SELECT 'gold_avg_score', avg(review_score), 1, 5 FROM silver_reviews
        UNION ALL SELECT 'gold_installment_pct', avg(if(used_installments, 100, 0)), 20, 80
        FROM silver_payments)
    SELECT check_name, observed,
        (observed BETWEEN low AND coalesce(high, observed)) IS TRUE AS passed
    FROM measured"""

# Excludes the file counts, which depend on how the rows were appended.
BRONZE_SIZES = union(f"""
    SELECT '{table.name}' AS source_table, count(*) AS row_count,
        count(DISTINCT {table.columns[0]}) AS distinct_ids
    FROM {sql.decode_messages(table)}""" for table in SOURCES)

BACKFILLED_DELIVERIES = f"""
    WITH corrected AS {sql.latest(ORDERS)},
    places AS (
        SELECT customer_id, min(customer_state) AS customer_state
        FROM (FROM shop_customers UNION ALL BY NAME FROM {sql.decode_messages(CUSTOMERS)})
        GROUP BY customer_id)
    SELECT * FROM ({GOLD_DELIVERY}) ANTI JOIN corrected USING (order_id)
    UNION ALL
    SELECT {_DELIVERY_COLUMNS} FROM {sql.deliveries("corrected")} LEFT JOIN places USING (customer_id)"""
