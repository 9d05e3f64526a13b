"""Declared column types of the nine raw marketplace tables.

Columns bind by name; extra columns in a source are allowed and ignored, a
missing declared column is an error raised before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SCHEMAS: dict[str, T.StructType] = {
    "store_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        *[(c, _TS) for c in ORDER_TIMESTAMPS],
    ),
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _I),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _TS),
        ("review_answer_timestamp", _TS),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _D),
        ("product_length_cm", _D),
        ("product_height_cm", _D),
        ("product_width_cm", _D),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _I),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _I),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "category_names": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

#: The nine tables in catalog order.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

#: Tables whose first column is a key that the exports never repeat, so they
#: need no de-duplication before joins.
KEYED_TABLES = ("customers", "products", "sellers", "category_names")
