"""The eight tables of the order-to-cash model: schemas and declared keys.

Nothing in Parquet enforces the keys; they are declared here so the audits in
``operators.quality`` can check them.  Every column but a primary key may be
null.  Money is DECIMAL(18,2) in one currency, discount a DECIMAL(5,2)
percentage of the whole order.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "regions": _schema(("region_id", LongType()), ("region_name", StringType())),
    "customers": _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("region_id", LongType()),
        ("join_date", DateType()),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("cost_price", MONEY),
        ("selling_price", MONEY),
    ),
    "customer_orders": _schema(
        ("order_id", LongType()),
        ("customer_id", LongType()),
        ("order_date", DateType()),
        ("discount_percent", PERCENT),
    ),
    "order_items": _schema(
        ("order_item_id", LongType()),
        ("order_id", LongType()),
        ("product_id", LongType()),
        ("quantity", LongType()),
    ),
    "refunds": _schema(
        ("return_id", LongType()),
        ("order_id", LongType()),
        ("return_amount", MONEY),
    ),
    "payments": _schema(
        ("payment_id", LongType()),
        ("order_id", LongType()),
        ("payment_date", DateType()),
        ("amount_paid", MONEY),
    ),
    "support_tickets": _schema(
        ("ticket_id", LongType()),
        ("customer_id", LongType()),
        ("ticket_date", DateType()),
        ("resolution_cost", MONEY),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Primary key column of each table.
PRIMARY_KEYS: dict[str, str] = {
    "regions": "region_id",
    "customers": "customer_id",
    "products": "product_id",
    "customer_orders": "order_id",
    "order_items": "order_item_id",
    "refunds": "return_id",
    "payments": "payment_id",
    "support_tickets": "ticket_id",
}

# Foreign keys as (child table, child column, parent table).  The parent column
# is the parent's primary key.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("customers", "region_id", "regions"),
    ("customer_orders", "customer_id", "customers"),
    ("order_items", "order_id", "customer_orders"),
    ("order_items", "product_id", "products"),
    ("refunds", "order_id", "customer_orders"),
    ("payments", "order_id", "customer_orders"),
    ("support_tickets", "customer_id", "customers"),
)
