"""DuckDB SQL reference implementations of the data quality queries."""

from __future__ import annotations

from cartlake.contracts import ITEMS, PAYMENTS, SOURCES, Contract
from cartlake.plans.sql import (
    DECIMAL_SCALE_FACTOR,
    count_where,
    divide_half_even,
    json_object,
    quote_values,
    rounded_mean,
    to_fixed_point,
    parse_timestamp,
    union,
    nan_to_null,
)
from cartlake.quality.keys import FOREIGN_KEYS


def _violation_conditions(table: Contract) -> dict[str, str]:
    conditions = {}
    for field in table.fields:
        name = field.name
        if not field.nullable:
            conditions[f"null_check_{name}"] = f"{name} IS NULL"
        if field.minimum is not None:
            conditions[f"min_value_{name}"] = f"{name} < {field.minimum}"
        if field.maximum is not None:
            conditions[f"max_value_{name}"] = f"{name} > {field.maximum}"
        if field.allowed:
            conditions[f"allowed_values_{name}"] = (
                f"{name} NOT IN ({quote_values(field.allowed)})"
            )
    return conditions


def _duplicate_count(table: Contract, columns: str) -> str:
    return f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {nan_to_null(table)}))"


def _matching_condition_names(conditions: dict[str, str]) -> str:
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"list_sort(list_distinct([{names}]))"


def _findings_query(table: Contract) -> str:
    errors = {
        "required_columns": "0",
        **{
            name: count_where(condition)
            for name, condition in _violation_conditions(table).items()
        },
        "primary_key_uniqueness": _duplicate_count(table, ", ".join(table.key)),
    }
    warnings = {"duplicate_rows": _duplicate_count(table, "*")}
    for name in set(table.columns) - set(table.not_null_columns):
        warnings[f"high_null_{name}"] = (
            f"if(5 * count({name}) < count(*), count(*) - count({name}), 0)"
        )
    checks = ", ".join(
        f"{{'check_name': '{name}', 'level': '{level}', 'affected_rows': ({count})::BIGINT}}"
        for level, counts in (("ERROR", errors), ("WARNING", warnings))
        for name, count in sorted(counts.items())
    )
    return f"""
        SELECT '{table.name}' AS table_name, check_name,
            if(affected_rows > 0, level, 'PASSED') AS severity, affected_rows
        FROM (SELECT unnest([{checks}], recursive := true) FROM {nan_to_null(table)})
        WHERE level = 'ERROR' OR affected_rows > 0"""


VALIDATION_FINDINGS = union(map(_findings_query, SOURCES))

PROFILE_DUPLICATES = union(f"""
    SELECT *, row_count - full_duplicate_rows AS unique_rows,
        {divide_half_even("100 * full_duplicate_rows", "row_count", 2)} AS full_duplicate_pct
    FROM (
        SELECT '{table.name}' AS table_name, count(*) AS row_count,
            {_duplicate_count(table, "*")} AS full_duplicate_rows
        FROM {table.name})""" for table in SOURCES)

# Excludes the run timestamp.
VALIDATION_VERDICTS = f"""
    SELECT *, violations = 0 AS is_valid, (sum(violations) OVER ())::BIGINT AS total_violations
    FROM (
        SELECT table_name, max(row_count) AS total_rows,
            {count_where("severity = 'ERROR'")} AS violations,
            {count_where("severity = 'WARNING'")} AS warnings,
            {count_where("severity = 'PASSED'")} AS passed_checks
        FROM ({VALIDATION_FINDINGS}) JOIN ({PROFILE_DUPLICATES}) USING (table_name)
        GROUP BY table_name)"""

INVALID_VALUE_EXAMPLES = union(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS affected_rows,
        count(DISTINCT {field.name}) AS invalid_values,
        coalesce(list_sort(list(DISTINCT {field.name}))[:5], []) AS examples
    FROM {table.name} WHERE {field.name} NOT IN ({quote_values(field.allowed)})"""
    for table in SOURCES
    for field in table.fields
    if field.allowed
)

PROFILE_COMPLETENESS = union(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS position,
        count(*) - count({name}) AS null_count,
        {divide_half_even("100 * null_count", "count(*)", 2)} AS null_pct,
        {divide_half_even(f"100 * count({name})", "count(*)", 2)} AS completeness_pct
    FROM {nan_to_null(table)}"""
    for table in SOURCES
    for position, name in enumerate(table.columns, 1)
)

NUMERIC_VALUES = union(
    f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, {field.name}::DOUBLE AS number
    FROM {nan_to_null(table)} WHERE number IS NOT NULL"""
    for table in SOURCES
    for field in table.fields
    if field.kind in ("int", "double")
)

PROFILE_NUMERIC = f"""
    SELECT table_name, column_name, {rounded_mean("number", 2)} AS mean_value,
        {divide_half_even(to_fixed_point("median(number)"), str(DECIMAL_SCALE_FACTOR), 2)} AS median_value,
        {divide_half_even(to_fixed_point("stddev_samp(number)"), str(DECIMAL_SCALE_FACTOR), 2)} AS std_value,
        {divide_half_even(to_fixed_point("min(number)"), str(DECIMAL_SCALE_FACTOR), 2)} AS min_value,
        {divide_half_even(to_fixed_point("max(number)"), str(DECIMAL_SCALE_FACTOR), 2)} AS max_value,
        {count_where("number < 0")} AS negative_count, {count_where("number = 0")} AS zero_count
    FROM ({NUMERIC_VALUES}) GROUP BY table_name, column_name"""

QUALITY_SCORES = f"""
    SELECT table_name, row_count, count(*)::INT AS column_count, full_duplicate_rows, unique_rows,
        full_duplicate_pct,
        CASE WHEN row_count > 0
            THEN greatest({rounded_mean("completeness_pct - full_duplicate_pct", 2)}, 0)
            END AS overall_score,
        CASE WHEN overall_score >= 90 THEN 'green' WHEN overall_score >= 70 THEN 'orange'
            WHEN overall_score >= 0 THEN 'red' END AS score_band,
        CASE WHEN row_count > 0 THEN list(column_name ORDER BY completeness_pct, position)[:3]
            END AS worst_columns
    FROM ({PROFILE_COMPLETENESS}) JOIN ({PROFILE_DUPLICATES}) USING (table_name)
    GROUP BY table_name, row_count, full_duplicate_rows, unique_rows, full_duplicate_pct"""

QUARANTINED_ROWS = union(f"""
    SELECT '{table.name}' AS table_name, {table.columns[0]} AS record_id, copies,
        {_matching_condition_names({**_violation_conditions(table), "primary_key_uniqueness": "variants > 1"})} AS reasons
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {", ".join(table.key)}) AS variants
        FROM (SELECT *, count(*) AS copies FROM {nan_to_null(table)} GROUP BY ALL))
    WHERE len(reasons) > 0""" for table in SOURCES)

CONFLICTING_KEYS = union(
    f"""
    SELECT '{table.name}' AS table_name, {table.key[0]} AS key_id,
        {(*table.key, "NULL::INT")[1]} AS key_number, count(*) AS row_count,
        count(DISTINCT whole) AS variants,
        {_matching_condition_names({name: f"count(DISTINCT [{name}]) > 1" for name in table.columns})}
            AS differing_columns
    FROM {nan_to_null(table)} whole GROUP BY {", ".join(table.key)} HAVING count(*) > 1"""
    for table in SOURCES
)

REFERENTIAL_INTEGRITY = union(f"""
    SELECT '{child.name}' AS child_table, '{parent.name}' AS parent_table, count(*) AS child_rows,
        count(*) - count(id) AS null_key_rows, count(id) FILTER (matches = 0) AS orphan_rows,
        count(DISTINCT id) FILTER (matches = 0) AS orphan_keys,
        coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS extra_rows,
        (SELECT count(DISTINCT {column}) FROM {parent.name} ANTI JOIN {child.name} USING ({column}))
            AS unused_parent_keys
    FROM (
        SELECT c.{column} AS id,
            (SELECT count(*) FROM {parent.name} p WHERE p.{column} = c.{column}) AS matches
        FROM {child.name} c)""" for child, parent, column in FOREIGN_KEYS)

BUSINESS_RULE_AUDIT = f"""
    WITH timed AS (
        SELECT order_id, order_status, {parse_timestamp("order_purchase_timestamp")} AS bought,
            {parse_timestamp("order_delivered_customer_date")} AS arrived
        FROM shop_orders),
    verdicts(rule_name, holds) AS (
        SELECT 'delivery_after_purchase', list(arrived > bought) FROM timed
        UNION ALL SELECT 'delivery_only_if_delivered', list(order_status IS NOT DISTINCT FROM 'delivered')
        FROM timed WHERE arrived IS NOT NULL
        UNION ALL SELECT 'price_positive', list(price > 0) FROM order_items WHERE NOT isnan(price)
        UNION ALL SELECT 'payment_positive', list(payment_value > 0)
        FROM order_payments WHERE NOT isnan(payment_value)
        UNION ALL SELECT 'weight_positive', list(product_weight_g > 0)
        FROM shop_products WHERE NOT isnan(product_weight_g)
        UNION ALL SELECT 'item_numbers_sequential', list(numbers = range(1, len(numbers) + 1))
        FROM (
            SELECT list_sort(list(coalesce(order_item_id, 0))) AS numbers
            FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
        UNION ALL SELECT 'one_review_per_order', list(n = 1)
        FROM (SELECT count(*) AS n FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id)
        UNION ALL SELECT 'review_after_delivery', list({parse_timestamp("review_creation_date")} > arrived)
        FROM order_reviews
        JOIN (SELECT order_id, max(arrived) AS arrived FROM timed GROUP BY order_id) USING (order_id))
    SELECT rule_name, coalesce(list_count(holds), 0) AS checked,
        coalesce(len([h FOR h IN holds IF NOT h]), 0) AS failed
    FROM verdicts"""

TIME_TEXT_AUDIT = union(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name,
        count(*) - count({name}) AS null_rows, count(parsed) AS parsed_rows,
        count({name}) - count(parsed) AS unparseable_rows, min(parsed) AS earliest,
        max(parsed) AS latest
    FROM (SELECT {name}, {parse_timestamp(name)} AS parsed FROM {table.name})"""
    for table in SOURCES
    for name in table.time_columns
)


def _to_cents(amount: str) -> str:
    return f"coalesce(100 * try_cast({amount}::VARCHAR AS DECIMAL(30, 2)), 0)"


PAYMENT_RECONCILIATION = f"""
    WITH billed AS (
        SELECT order_id, sum({_to_cents("price")} + {_to_cents("freight_value")})::BIGINT AS item_cents
        FROM (SELECT DISTINCT * FROM {nan_to_null(ITEMS)}) GROUP BY order_id),
    paid AS (
        SELECT order_id, sum({_to_cents("payment_value")})::BIGINT AS paid_cents
        FROM (SELECT DISTINCT * FROM {nan_to_null(PAYMENTS)}) GROUP BY order_id)
    SELECT order_id, item_cents, paid_cents, paid_cents - item_cents AS difference_cents,
        CASE WHEN item_cents IS NULL THEN 'no_items' WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN difference_cents > 100 THEN 'overpaid' WHEN difference_cents < -100 THEN 'underpaid'
            ELSE 'matched' END AS outcome
    FROM billed FULL JOIN paid USING (order_id) WHERE order_id IS NOT NULL"""


def _log_entries(log_relation: str) -> str:
    violations_schema = (
        '[{"check": "VARCHAR", "details": "VARCHAR", "affected_rows": "BIGINT"}]'
    )
    return f"""(
        SELECT line_no, body ->> 'table_name' AS table_name, body ->> 'is_valid' AS is_valid,
            from_json(body -> 'violations', '{violations_schema}') AS violations
        FROM (SELECT line_no, {json_object("line_text")} AS body FROM {log_relation})
        WHERE table_name IS NOT NULL)"""


RECENT_VIOLATIONS = f"""
    SELECT line_no, position::INT AS position, upper(table_name) AS table_name,
        violation."check" AS check_name, violation.details, violation.affected_rows
    FROM (
        SELECT *, unnest(violations) AS violation, generate_subscripts(violations, 1) AS position
        FROM {_log_entries("(FROM validation_log ORDER BY line_no DESC LIMIT 20)")}
        WHERE is_valid IS DISTINCT FROM 'true')"""

VIOLATION_HISTORY = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY line_no) AS run,
            count(*) OVER (PARTITION BY table_name) AS runs
        FROM {_log_entries("validation_log")}),
    failures AS (
        SELECT table_name, v."check" AS check_name, runs, run, sum(coalesce(v.affected_rows, 0)) AS n
        FROM (SELECT *, unnest(violations) AS v FROM numbered)
        WHERE check_name IS NOT NULL GROUP BY ALL),
    islands AS (
        SELECT *, run - row_number() OVER (PARTITION BY table_name, check_name ORDER BY run) AS island
        FROM failures)
    SELECT table_name, check_name, runs, count(*) AS failed_runs, sum(n)::BIGINT AS affected_rows,
        max(streak) AS longest_streak, max(run) = runs AS still_failing
    FROM (
        SELECT *, count(*) OVER (PARTITION BY table_name, check_name, island) AS streak FROM islands)
    GROUP BY table_name, check_name, runs"""
