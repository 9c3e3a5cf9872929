"""Table schemas and constraints for the web shop, bookings, catalog offers and wholesale order history."""

from __future__ import annotations

from tallyhouse.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    Check,
    Field,
    ForeignKey,
    OnDelete,
    Table,
    Unique,
)

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

CUSTOMERS = Table(
    "customers_ecom",
    [
        Field("customer_id", BIGINT),
        Field("name", TEXT, required=True),
        Field("email", TEXT, required=True),
        Field("phone", TEXT),
        Field("registration_date", DATE, required=True),
    ],
    primary_key=["customer_id"],
    unique=[Unique("unique_email", ["email"])],
)

PRODUCTS = Table(
    "products_ecom",
    [
        Field("product_id", BIGINT),
        Field("name", TEXT, required=True),
        Field("description", TEXT),
        Field("price", MONEY, required=True),
        Field("stock_quantity", INT, required=True),
    ],
    primary_key=["product_id"],
    checks=[
        Check("price_not_negative", "price >= 0"),
        Check("stock_not_negative", "stock_quantity >= 0"),
    ],
)

ORDERS = Table(
    "orders_ecom",
    [
        Field("order_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("order_date", DATE, required=True),
        Field("total_amount", MONEY, required=True),
        Field("status", TEXT, required=True),
    ],
    primary_key=["order_id"],
    checks=[
        Check("total_not_negative", "total_amount >= 0"),
        Check("known_status", f"status IN {ORDER_STATUSES}"),
    ],
    foreign_keys=[
        ForeignKey("customer_id", CUSTOMERS.name, "customer_id", OnDelete.SET_NULL)
    ],
)

ORDER_DETAILS = Table(
    "order_details",
    [
        Field("order_detail_id", BIGINT),
        Field("order_id", BIGINT),
        Field("product_id", BIGINT),
        Field("quantity", INT, required=True),
        Field("unit_price", MONEY, required=True),
    ],
    primary_key=["order_detail_id"],
    checks=[
        Check("positive_quantity", "quantity > 0"),
        Check("price_not_negative", "unit_price >= 0"),
    ],
    foreign_keys=[
        ForeignKey("order_id", ORDERS.name, "order_id", OnDelete.CASCADE),
        ForeignKey("product_id", PRODUCTS.name, "product_id"),
    ],
)

SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_DETAILS)

BOOKINGS = Table(
    "bookings",
    [
        Field("booking_id", BIGINT),
        Field("check_in_date", DATE),
        Field("check_out_date", DATE),
        Field("num_guests", INT),
    ],
    checks=[
        Check("guest_range", "num_guests BETWEEN 1 AND 10"),
        Check("stay_order", "check_out_date > check_in_date"),
    ],
)

CATALOG = Table(
    "products_catalog",
    [
        Field("product_id", BIGINT),
        Field("product_name", TEXT),
        Field("regular_price", MONEY),
        Field("discount_price", MONEY),
    ],
    checks=[
        Check(
            "valid_discount",
            "regular_price > 0 AND discount_price > 0 AND discount_price < regular_price",
        )
    ],
)

WHOLESALE_CUSTOMERS = Table(
    "customer",
    [
        Field("c_custkey", BIGINT),
        Field("c_name", TEXT),
        Field("c_nationkey", INT),
        Field("c_acctbal", DOUBLE),
        Field("c_mktsegment", TEXT),
    ],
    primary_key=["c_custkey"],
)

PARTS = Table(
    "part",
    [
        Field("p_partkey", BIGINT),
        Field("p_name", TEXT),
        Field("p_brand", TEXT),
        Field("p_type", TEXT),
        Field("p_size", INT),
        Field("p_retailprice", DOUBLE),
    ],
    primary_key=["p_partkey"],
)

WHOLESALE_ORDERS = Table(
    "orders",
    [
        Field("o_orderkey", BIGINT),
        Field("o_custkey", BIGINT),
        Field("o_orderstatus", TEXT),
        Field("o_totalprice", DOUBLE),
        Field("o_orderdate", TIMESTAMP),
        Field("o_orderpriority", TEXT),
    ],
    primary_key=["o_orderkey"],
    foreign_keys=[
        ForeignKey(
            "o_custkey", WHOLESALE_CUSTOMERS.name, "c_custkey", OnDelete.SET_NULL
        )
    ],
)

ORDER_LINES = Table(
    "lineitem",
    [
        Field("l_orderkey", BIGINT, required=True),
        Field("l_partkey", BIGINT),
        Field("l_suppkey", BIGINT),
        Field("l_linenumber", INT),
        Field("l_quantity", DOUBLE),
        Field("l_extendedprice", DOUBLE),
        Field("l_discount", DOUBLE),
        Field("l_tax", DOUBLE),
        Field("l_returnflag", TEXT),
        Field("l_linestatus", TEXT),
        Field("l_shipdate", TIMESTAMP),
    ],
    foreign_keys=[
        ForeignKey("l_orderkey", WHOLESALE_ORDERS.name, "o_orderkey", OnDelete.CASCADE),
        ForeignKey("l_partkey", PARTS.name, "p_partkey"),
    ],
)
