"""Pin the declared contract rules, foreign keys and sentiment lexicons to catch unintended changes."""

from __future__ import annotations

import json

from cartlake.contracts import SOURCES, Field, declarations
from cartlake.functions.sentiment import LEXICON, PATTERNS
from cartlake.quality.keys import FOREIGN_KEYS

# Each entry lists the table's primary key, then its columns. R = required for publishing, N = not nullable.
EXPECTED_RULES = {
    "shop_orders": """order_id
        order_id text R N
        customer_id text R N
        order_status text R N in approved canceled created delivered invoiced processing shipped unavailable
        order_purchase_timestamp time N
        order_approved_at time
        order_delivered_carrier_date time
        order_delivered_customer_date time
        order_estimated_delivery_date time N""",
    "order_items": """order_id order_item_id
        order_id text R N
        order_item_id int N from 1
        product_id text R N
        seller_id text R N
        shipping_limit_date time
        price double R N from 0.01 to 10000
        freight_value double N from 0""",
    "order_payments": """order_id payment_sequential
        order_id text R N
        payment_sequential int N from 1
        payment_type text R N in boleto credit_card debit_card not_defined voucher
        payment_installments int N from 1 to 24
        payment_value double R N from 0""",
    "order_reviews": """review_id
        review_id text N
        order_id text R N
        review_score int R N from 1 to 5
        review_comment_title text
        review_comment_message text
        review_creation_date time
        review_answer_timestamp time""",
    "shop_customers": """customer_id
        customer_id text R N
        customer_unique_id text R N
        customer_zip_code_prefix text N
        customer_city text
        customer_state text N in AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO""",
    "shop_products": """product_id
        product_id text R N
        product_category_name text R
        product_weight_g double from 0
        product_length_cm double from 0
        product_height_cm double from 0
        product_width_cm double from 0""",
    "shop_sellers": """seller_id
        seller_id text R N
        seller_zip_code_prefix text N
        seller_city text
        seller_state text N""",
}


def described(field: Field) -> str:
    constraints = {
        "R": field.required,
        "N": not field.nullable,
        f"from {field.minimum}": field.minimum is not None,
        f"to {field.maximum}": field.maximum is not None,
        f"in {' '.join(sorted(field.allowed or ()))}": field.allowed is not None,
    }
    return " ".join([field.name, field.kind, *filter(constraints.get, constraints)])


def terms(text: str) -> set[str]:
    return {term.replace("_", " ") for term in text.split()}


def test_keys_types_and_rules():
    declared = {
        table.name: [" ".join(table.key), *map(described, table.fields)]
        for table in SOURCES
    }
    assert declared == {
        name: list(map(str.strip, rules.splitlines()))
        for name, rules in EXPECTED_RULES.items()
    }


def test_every_table_has_business_rules_and_column_descriptions():
    tables = json.loads(declarations())
    assert all(table["business_rules"] for table in tables)
    assert all(field["description"] for table in tables for field in table["fields"])


def test_foreign_keys():
    assert {f"{fk.child.name}.{fk.column} {fk.parent.name}" for fk in FOREIGN_KEYS} == {
        "order_items.order_id shop_orders",
        "order_payments.order_id shop_orders",
        "order_reviews.order_id shop_orders",
        "shop_orders.customer_id shop_customers",
        "order_items.product_id shop_products",
        "order_items.seller_id shop_sellers",
        "shop_products.product_category_name category_translation",
    }


def test_sentiment_lexicons():
    positive = terms("amei excelente otimo perfeito qualidade rapido recomendo")
    negative = terms("cancelado defeito horrivel pessimo problema quebrado ruim")
    delivery = terms(
        "atraso atrasou demora demorou entrega extraviado nao_chegou nao_recebi perdido prazo"
    )
    assert list(
        map(set, (PATTERNS.positive, PATTERNS.negative, PATTERNS.delivery))
    ) == [positive, negative, delivery]
    assert set(LEXICON.positive) == positive | terms(
        """adorei bom certo chegou contente correto entregou feliz funciona gostei lindo maravilhoso parabens
        pontual rapida recomendado satisfeito"""
    )
    assert set(LEXICON.negative) == negative | terms(
        "decepcionante errado estragado falhou fraude insatisfeito lenta lento parou triste"
    )
    assert set(LEXICON.delivery) == delivery | terms(
        "atrasada atrasado correios nao_apareceu sumiu transportadora"
    )
