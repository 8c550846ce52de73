"""Data contracts for the seven source tables.

Each contract defines a table's Spark schema, the fields required to publish a row,
and the constraints checked by validation and quarantine.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Timestamps are ingested as strings and parsed in the silver layer.
SPARK_TYPES = {
    "text": StringType(),
    "time": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
}

# Keyed by column name, since a column has the same meaning in every table.
DESCRIPTIONS = {
    "order_id": "The order.",
    "customer_id": "The buyer and address of one order; new for every order.",
    "order_status": "How far the order has come.",
    "order_purchase_timestamp": "When the order was placed.",
    "order_approved_at": "When its payment was approved.",
    "order_delivered_carrier_date": "When it was handed to the carrier.",
    "order_delivered_customer_date": "When it reached the buyer.",
    "order_estimated_delivery_date": "The delivery date promised at purchase.",
    "order_item_id": "The unit's position in its order, from 1.",
    "product_id": "The catalogue entry.",
    "seller_id": "The merchant.",
    "shipping_limit_date": "The seller's deadline for handing the unit over.",
    "price": "What the unit cost, without freight.",
    "freight_value": "The freight charged for the unit.",
    "payment_sequential": "The payment's position among those of its order, from 1.",
    "payment_type": "The means of payment.",
    "payment_installments": "In how many parts it is paid.",
    "payment_value": "The amount paid.",
    "review_id": "The review.",
    "review_score": "The rating, from 1 (worst) to 5 (best).",
    "review_comment_title": "The buyer's headline, if any.",
    "review_comment_message": "The buyer's comment, if any.",
    "review_creation_date": "When the buyer was asked for a review.",
    "review_answer_timestamp": "When the buyer answered.",
    "customer_unique_id": "The person, the same across their orders.",
    "customer_zip_code_prefix": "The first five digits of the delivery address's postal code.",
    "customer_city": "The city of the delivery address.",
    "customer_state": "The two-letter state of the delivery address.",
    "product_category_name": "The category, in Portuguese.",
    "product_category_name_english": "The category, in English.",
    "product_weight_g": "The weight in grams.",
    "product_length_cm": "The length in centimetres.",
    "product_height_cm": "The height in centimetres.",
    "product_width_cm": "The width in centimetres.",
    "seller_zip_code_prefix": "The first five digits of the seller's postal code.",
    "seller_city": "The city that the seller ships from.",
    "seller_state": "The two-letter state that the seller ships from.",
}


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``required`` is enforced at publish time, while ``nullable`` is only checked by the data quality
    jobs; the two differ intentionally. ``minimum`` and ``maximum`` are inclusive.
    """

    name: str
    kind: str = "text"
    required: bool = False
    nullable: bool = True
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] | None = None

    @property
    def description(self) -> str | None:
        return DESCRIPTIONS.get(self.name)


@dataclass(frozen=True)
class Contract:
    """A table's schema and primary key. The table name is also its topic name.

    ``business_rules`` describes expectations beyond single-value constraints; ``quality.audits`` checks them.
    """

    name: str
    description: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    business_rules: tuple[str, ...] = ()
    version: str = "1.0.0"
    owner: str = "data_engineering"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, SPARK_TYPES[f.kind]) for f in self.fields]
        )

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def not_null_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    @property
    def time_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.kind == "time"]


# The allowed order statuses, payment types and Brazilian state codes.
ORDER_STATUSES = tuple(
    "delivered shipped canceled unavailable created approved processing invoiced".split()
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
STATES = tuple(
    "SP RJ MG RS PR SC BA GO ES PE CE PA MA MT MS PB RN AL PI SE RO AM TO AC AP RR DF".split()
)

ORDERS = Contract(
    name="shop_orders",
    description="An order, with its status and the times of its steps.",
    key=("order_id",),
    fields=(
        Field("order_id", required=True, nullable=False),
        Field("customer_id", required=True, nullable=False),
        Field("order_status", required=True, nullable=False, allowed=ORDER_STATUSES),
        Field("order_purchase_timestamp", "time", nullable=False),
        Field("order_approved_at", "time"),
        Field("order_delivered_carrier_date", "time"),
        Field("order_delivered_customer_date", "time"),
        Field("order_estimated_delivery_date", "time", nullable=False),
    ),
    business_rules=(
        "An order reaches its buyer after it was placed.",
        "An order has a delivery time only if its status is delivered.",
    ),
)

ITEMS = Contract(
    name="order_items",
    description="One unit sold within an order.",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id", required=True, nullable=False),
        Field("order_item_id", "int", nullable=False, minimum=1),
        Field("product_id", required=True, nullable=False),
        Field("seller_id", required=True, nullable=False),
        Field("shipping_limit_date", "time"),
        Field(
            "price",
            "double",
            required=True,
            nullable=False,
            minimum=0.01,
            maximum=10000,
        ),
        Field("freight_value", "double", nullable=False, minimum=0),
    ),
    business_rules=(
        "Every unit has a positive price; freight may be free.",
        "The n units of an order are numbered 1 to n.",
    ),
)

PAYMENTS = Contract(
    name="order_payments",
    description="One payment towards an order.",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id", required=True, nullable=False),
        Field("payment_sequential", "int", nullable=False, minimum=1),
        Field("payment_type", required=True, nullable=False, allowed=PAYMENT_TYPES),
        Field("payment_installments", "int", nullable=False, minimum=1, maximum=24),
        Field("payment_value", "double", required=True, nullable=False, minimum=0),
    ),
    business_rules=(
        "Every payment has a positive amount.",
        "An order's payments add up to about the price and freight of its units.",
    ),
)

REVIEWS = Contract(
    name="order_reviews",
    description="A buyer's rating of an order, with optional text in Portuguese.",
    key=("review_id",),
    fields=(
        Field("review_id", nullable=False),
        Field("order_id", required=True, nullable=False),
        Field(
            "review_score", "int", required=True, nullable=False, minimum=1, maximum=5
        ),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", "time"),
        Field("review_answer_timestamp", "time"),
    ),
    business_rules=(
        "A buyer is asked for a review after the delivery, and once per order.",
        "Most reviews have no text, which is not a fault.",
    ),
)

CUSTOMERS = Contract(
    name="shop_customers",
    description="The buyer and address of one order; customer_unique_id is the person.",
    key=("customer_id",),
    fields=(
        Field("customer_id", required=True, nullable=False),
        Field("customer_unique_id", required=True, nullable=False),
        Field("customer_zip_code_prefix", nullable=False),
        Field("customer_city"),
        Field("customer_state", nullable=False, allowed=STATES),
    ),
    business_rules=(
        "Repeat purchases are counted by customer_unique_id, never by customer_id.",
    ),
)

PRODUCTS = Contract(
    name="shop_products",
    description="A catalogue entry, with its category and measures.",
    key=("product_id",),
    fields=(
        Field("product_id", required=True, nullable=False),
        Field("product_category_name", required=True),
        Field("product_weight_g", "double", minimum=0),
        Field("product_length_cm", "double", minimum=0),
        Field("product_height_cm", "double", minimum=0),
        Field("product_width_cm", "double", minimum=0),
    ),
    business_rules=(
        "A product weighs more than nothing.",
        "A few products have no category; they are not published.",
    ),
)

SELLERS = Contract(
    name="shop_sellers",
    description="A merchant and where it ships from.",
    key=("seller_id",),
    fields=(
        Field("seller_id", required=True, nullable=False),
        Field("seller_zip_code_prefix", nullable=False),
        Field("seller_city"),
        Field("seller_state", nullable=False),
    ),
    business_rules=("A seller has one address, and most are in SP.",),
)

# Manually maintained lookup table with no topic or validation rules.
TRANSLATIONS = Contract(
    name="category_translation",
    description="The English name of a product category.",
    key=(),
    fields=(Field("product_category_name"), Field("product_category_name_english")),
)

FACTS = (ORDERS, ITEMS, PAYMENTS, REVIEWS)
DIMENSIONS = (CUSTOMERS, PRODUCTS, SELLERS)
SOURCES = FACTS + DIMENSIONS
SOURCE_NAMES = tuple(contract.name for contract in SOURCES)

# All source fields, deduplicated by name, in declaration order.
SOURCE_FIELDS = tuple(
    {f.name: f for contract in SOURCES for f in contract.fields}.values()
)


def declarations() -> str:
    """Serialize the source table contracts to JSON, including rules and column descriptions."""
    contract_dicts = [
        {
            **asdict(contract),
            "fields": [
                {**asdict(f), "description": f.description} for f in contract.fields
            ],
        }
        for contract in SOURCES
    ]
    return json.dumps(contract_dicts, indent=2)
