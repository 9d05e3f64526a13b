"""Small hand-made marketplace tables for edge-case tests (all values invented for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from parcelwise.sources.catalog import conform


def ts(s: str | None):
    return None if s is None else datetime.fromisoformat(s)


def edge_tables(spark):
    """Five orders covering floored days, missing dates, payment ties, unknown products and history."""
    orders = [
        ("o1", "c1", "delivered", ts("2018-01-01 10:00:00"), ts("2018-01-01 11:30:00"), None,
         ts("2018-01-11 23:59:59"), ts("2018-01-11 00:00:00")),
        ("o2", "c1", "delivered", ts("2018-01-07 23:00:00"), None, None,
         ts("2018-01-21 00:00:00"), ts("2018-01-20 00:00:00")),
        ("o3", "c2", "delivered", ts("2018-02-01 00:00:00"), ts("2018-02-01 00:15:00"), None,
         ts("2018-02-09 23:59:59"), ts("2018-02-10 00:00:00")),
        ("o4", "c1", "shipped", ts("2018-02-05 12:00:00"), ts("2018-02-05 12:00:00"), None,
         None, ts("2018-02-20 00:00:00")),
        ("o5", "c3", "delivered", ts("2018-03-03 08:00:00"), ts("2018-03-03 08:00:00"), None,
         ts("2018-03-05 08:00:00"), None),
    ]
    orders_schema = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                     "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
                     "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = [("c1", "u1", 1037, "x", "SP"), ("c2", "u2", 99999, "y", "RJ"), ("c3", "u3", 20000, "z", "MG")]
    sellers = [("s1", 20000, "a", "SP"), ("s2", 1037, "b", "SP")]
    geo = [(1037, -23.0, -46.0, "g", "SP"), (1037, -24.0, -47.0, "g", "SP"), (20000, -22.5, -43.5, "h", "RJ")]
    products = [("p1", "beleza_saude", 10, 10, 1, 500.0, 10.0, 10.0, 10.0),
                ("p2", None, None, None, None, None, 20.0, None, 5.0),
                ("p3", "automotivo", 10, 10, 1, 1500.0, 20.0, 10.0, 10.0)]
    t0 = ts("2018-01-02 00:00:00")
    items = [("o1", 1, "p1", "s1", t0, Decimal("1.00"), Decimal("1.00")),
             ("o1", 2, "p1", "s1", t0, Decimal("1.00"), Decimal("1.00")),
             ("o1", 3, "p3", "s2", t0, Decimal("1.00"), Decimal("1.00")),
             ("o2", 1, "p2", "s1", t0, Decimal("1.00"), Decimal("1.00")),
             ("o3", 1, "p9", "s1", t0, Decimal("1.00"), Decimal("1.00")),
             ("o4", 1, "p1", "s1", t0, Decimal("1.00"), Decimal("1.00"))]
    pays = [("o1", 1, "voucher", 1, Decimal("10")), ("o1", 2, "voucher", 1, Decimal("20")),
            ("o1", 3, "credit_card", 1, Decimal("70")), ("o2", 1, "voucher", 1, Decimal("25")),
            ("o2", 2, "boleto", 1, Decimal("25")), ("o3", 1, "credit_card", 1, None),
            ("o4", 1, "boleto", 1, Decimal("999"))]
    frames = {
        "store_orders": spark.createDataFrame(orders, orders_schema),
        "customers": spark.createDataFrame(customers, "customer_id string, customer_unique_id string, "
                                           "customer_zip_code_prefix int, customer_city string, customer_state string"),
        "sellers": spark.createDataFrame(sellers, "seller_id string, seller_zip_code_prefix int, seller_city string, "
                                         "seller_state string"),
        "geolocation": spark.createDataFrame(geo, "geolocation_zip_code_prefix int, geolocation_lat double, "
                                             "geolocation_lng double, geolocation_city string, geolocation_state string"),
        "products": spark.createDataFrame(products, "product_id string, product_category_name string, "
                                          "product_name_length int, product_description_length int, "
                                          "product_photos_qty int, product_weight_g double, product_length_cm double, "
                                          "product_height_cm double, product_width_cm double"),
        "order_items": spark.createDataFrame(items, "order_id string, order_item_id int, product_id string, "
                                             "seller_id string, shipping_limit_date timestamp_ntz, price decimal(18,2), "
                                             "freight_value decimal(18,2)"),
        "order_payments": spark.createDataFrame(pays, "order_id string, payment_sequential int, payment_type string, "
                                                "payment_installments int, payment_value decimal(18,2)"),
    }
    return {name: conform(df, name) for name, df in frames.items()}
