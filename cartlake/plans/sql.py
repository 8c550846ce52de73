"""DuckDB SQL definitions of the lake's tables, shared by the ``sql`` modules next to the queries.

Those modules are reference implementations of each query and are not designed to scale. Tests run
them over views named after the input tables and compare the results. Rounding uses integer
arithmetic to cross-check the floating-point arithmetic in the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Iterable

from cartlake.contracts import ITEMS, ORDERS, PAYMENTS, Contract
from cartlake.functions.sentiment import PATTERNS

# Multiplier that converts amounts to exact fixed-point integers.
DECIMAL_SCALE_FACTOR = 10**8


def quote_values(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def union(statements: Iterable[str]) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def to_fixed_point(amount: str) -> str:
    return f"(({amount})::DECIMAL(26, 8) * {DECIMAL_SCALE_FACTOR})::HUGEINT"


def divide_half_even(dividend: str, divisor: str, digits: int) -> str:
    """Build SQL that divides two integers with half-even rounding; null if the divisor is 0."""
    numerator = f"abs(({dividend})::HUGEINT * {10**digits})"
    denominator = f"nullif(abs({divisor}), 0)"
    rounds_up = f"2 * ({numerator} % {denominator}) + {numerator} // {denominator} % 2 > {denominator}"
    sign = f"sign({dividend}) * sign({divisor})"
    return (
        f"({sign} * ({numerator} // {denominator} + ({rounds_up})::INT) / {10**digits})"
    )


def rounded_sum(amount: str, digits: int) -> str:
    return divide_half_even(
        f"coalesce(sum({to_fixed_point(amount)}), 0)", str(DECIMAL_SCALE_FACTOR), digits
    )


def rounded_mean(amount: str, digits: int) -> str:
    return divide_half_even(
        f"sum({to_fixed_point(amount)})",
        f"count({amount}) * {DECIMAL_SCALE_FACTOR}",
        digits,
    )


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def contains_any(expr: str, terms: Iterable[str]) -> str:
    return f"regexp_matches({expr}, '{'|'.join(terms)}')"


def nan_to_null(contract: Contract, table: str | None = None) -> str:
    columns = ", ".join(
        (
            f"if(isnan({f.name}), NULL, {f.name}) AS {f.name}"
            if f.kind == "double"
            else f.name
        )
        for f in contract.fields
    )
    return f"(SELECT {columns} FROM {table or contract.name})"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr} END"


MESSAGES = f"""(
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at), {json_object("payload")} AS body
    FROM topic_messages)"""


def decode_messages(contract: Contract) -> str:
    """Build SQL that decodes the messages in a table's topic into typed columns."""
    integer_types = ("BIGINT", "UBIGINT")
    type_mapping = {
        "int": ("INT", integer_types),
        "double": ("DOUBLE", ("DOUBLE", *integer_types)),
    }

    def extract_field(name: str, field_type: str) -> str:
        sql_type, json_types = type_mapping.get(
            field_type, ("VARCHAR", ("VARCHAR", *integer_types))
        )
        return f"""
            CASE WHEN json_type(body, '$.{name}') IN ({quote_values(json_types)})
            THEN try_cast(body ->> '$.{name}' AS {sql_type}) END AS {name}"""

    columns = ", ".join(
        extract_field(field.name, field.kind) for field in contract.fields
    )
    return f"""(
        SELECT {columns}, sent_at, partition_no, msg_offset
        FROM {MESSAGES} WHERE topic = '{contract.name}')"""


def latest(contract: Contract) -> str:
    """Build SQL that selects the latest decoded message per key (the table's first column)."""
    key = contract.columns[0]
    return f"""(
        SELECT *, min(sent_at) OVER same_key AS first_sent_at, count(*) OVER same_key AS messages
        FROM {decode_messages(contract)} WHERE {key} IS NOT NULL
        WINDOW same_key AS (PARTITION BY {key})
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC) = 1)"""


def deliveries(orders_table: str = "shop_orders") -> str:
    def duration_in_hundredths(column: str, unit_seconds: int) -> str:
        seconds = f"date_diff('second', order_purchase_timestamp, {column})"
        return f"sign({seconds}) * ((abs({seconds}) + {unit_seconds // 200}) // {unit_seconds // 100})"

    parsed_columns = ", ".join(
        f"{parse_timestamp(name)} AS {name}" for name in ORDERS.time_columns
    )
    actual_duration = duration_in_hundredths("order_delivered_customer_date", 86400)
    estimated_duration = duration_in_hundredths("order_estimated_delivery_date", 86400)
    return f"""(
        SELECT *, greatest({actual_duration}, 0) / 100 AS delivery_days, {estimated_duration} / 100 AS estimated_days,
            ({actual_duration} - {estimated_duration}) / 100 AS delay_days, delay_days > 0 AS is_late,
            {duration_in_hundredths("order_approved_at", 3600)} / 100 AS approval_hours
        FROM (SELECT order_id, customer_id, order_status, {parsed_columns} FROM {orders_table})
        WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
            AND order_delivered_customer_date IS NOT NULL)"""


def silver_orders(prefix: str = "") -> str:
    return f"""(
        SELECT d.*, customer_unique_id, customer_state, customer_city
        FROM {deliveries(f"{prefix}shop_orders")} d
        LEFT JOIN {prefix}shop_customers c ON d.customer_id = c.customer_id)"""


def silver_items(prefix: str = "") -> str:
    return f"""(
        SELECT i.*, price + freight_value AS item_total_value, p.product_category_name,
            product_category_name_english, seller_state, seller_city
        FROM {nan_to_null(ITEMS, f"{prefix}order_items")} i
        LEFT JOIN {prefix}shop_products p ON i.product_id = p.product_id
        LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
        LEFT JOIN {prefix}shop_sellers s ON i.seller_id = s.seller_id)"""


def silver_payments(prefix: str = "") -> str:
    return f"""(
        SELECT * REPLACE (if(payment_value < 0, 0, payment_value) AS payment_value),
            payment_installments > 1 AS used_installments
        FROM {nan_to_null(PAYMENTS, f"{prefix}order_payments")})"""


def silver_reviews(prefix: str = "") -> str:
    message = "lower(coalesce(review_comment_message, ''))"
    return f"""(
        SELECT * REPLACE ({parse_timestamp("review_creation_date")} AS review_creation_date),
            review_score <= 3 AS is_bad_review,
            {contains_any(message, PATTERNS.delivery)} AS is_delivery_complaint,
            CASE WHEN {contains_any(message, PATTERNS.negative)} THEN 'negative'
                WHEN {contains_any(message, PATTERNS.positive)} THEN 'positive'
                ELSE 'neutral' END AS sentiment,
            is_bad_review AND is_delivery_complaint AS delivery_complaint_in_bad_review
        FROM {prefix}order_reviews)"""
