"""Tests for the tables written by the shop and campus jobs. All personal data and malformed payloads are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.operators.constraints import violations
from tallyhouse.plans.campus.loads import (
    campus_table_load,
    student_typed_load,
    type_limit_violations,
)
from tallyhouse.plans.campus.tables import CAMPUS_TABLES
from tallyhouse.plans.shop import wholesale
from tallyhouse.plans.shop.loads import shop_referential_delete, shop_validated_load
from tallyhouse.plans.shop.offers import booking_atomic_append, check_rule_violations
from tallyhouse.plans.shop.tables import (
    ORDER_LINES,
    PARTS,
    SHOP_TABLES,
    WHOLESALE_CUSTOMERS,
    WHOLESALE_ORDERS,
)
from tests.support import (
    collect_multiset,
    collect_dict,
    collect_in_seq_order,
    stopped_after_writing,
    collect_tuples,
)


@pytest.fixture
def shop(inputs):
    customer = {"name": "", "registration_date": "2025-01-01"}
    product = {"name": "lamp", "price": "-0.004", "stock_quantity": 0}
    order = {"order_date": "2025-01-02", "total_amount": 0, "status": "pending"}
    detail = {"quantity": 1, "unit_price": 1}
    keys = [(1, 1, 1), (2, 2, 2), (3, 3, 1), (4, None, None)]
    details = [
        detail | dict(zip(("order_detail_id", "order_id", "product_id"), key))
        for key in keys
    ]
    inputs.stage("order_details", *details)
    emails = [
        (1, "a@x.example"),
        (2, "a@x.example"),
        (1, "b@x.example"),
        (3, "b@x.example"),
    ]
    inputs.stage(
        "customers_ecom",
        *(customer | {"customer_id": key, "email": email} for key, email in emails),
    )
    inputs.stage(
        "products_ecom",
        *(product | {"product_id": key} for key in (1, 2, None)),
        '{"product_id": "3"',
    )
    orders = [
        order | {"order_id": key, "customer_id": customer_id}
        for key, customer_id in [(1, 1), (2, 1), (3, 2), (4, 3)]
    ]
    inputs.stage("orders_ecom", *orders[:3], orders[3] | {"status": "Pending"})
    return inputs


def read_shop_tables(output):
    return {table: output.read(table.name) for table in SHOP_TABLES}


def test_load_writes_valid_rows_and_quarantines_invalid_rows(spark, shop, output):
    assert collect_in_seq_order(shop_validated_load(spark, shop.path, output.path)) == [
        *["accepted", "accepted", "foreign_key", "accepted"],
        *["accepted", "unique", "primary_key", "accepted"],
        *["accepted", "accepted", "not_null", "unreadable"],
        *["accepted", "accepted", "foreign_key", "check"],
    ]
    written_dfs = read_shop_tables(output)
    assert [df.count() for df in written_dfs.values()] == [2, 2, 2, 3]
    assert all(df.schema == table.schema for table, df in written_dfs.items())
    assert violations(written_dfs).isEmpty()
    quarantined = collect_tuples(
        output.read("shop_quarantine"), "target", "payload", "reason"
    )
    assert len(quarantined) == 7
    assert ("products_ecom", '{"product_id": "3"', "unreadable") in quarantined


def test_strict_load_writes_nothing_on_violation(spark, shop, output):
    with pytest.raises(ConstraintViolationError):
        shop_validated_load(spark, shop.path, output.path, strict=True)
    assert not Path(output.path).exists()


def test_deletes_preserve_referential_integrity(spark, shop, output):
    shop.stage(
        "products_ecom",
        {"product_id": 1},
        {"product_id": 2},
        {"product_id": 9},
        op="delete",
    )
    shop.stage(
        "orders_ecom",
        {"order_id": 1},
        {"order_id": 1},
        {"order_id": 2, "order_date": "?"},
        op="delete",
    )
    shop.stage("customers_ecom", {"customer_id": 1}, {}, op="delete")
    assert collect_multiset(
        shop_referential_delete(spark, shop.path, output.path)
    ) == collect_multiset(
        [
            ("customers_ecom", 1, "deleted"),
            ("orders_ecom", 1, "deleted"),
            ("orders_ecom", 2, "set_null"),
            ("order_details", 1, "cascaded"),
            ("products_ecom", 1, "deleted"),
            ("products_ecom", 2, "refused"),
        ]
    )
    assert [df.count() for df in read_shop_tables(output).values()] == [1, 1, 1, 2]
    assert violations(read_shop_tables(output)).isEmpty()


def test_check_constraint_passes_on_null_unless_another_condition_is_false(
    spark, inputs
):
    offers = [
        {"regular_price": 5},
        {"discount_price": 0},
        {"regular_price": 0, "product_id": "x"},
    ]
    inputs.stage("products_catalog", *offers)
    inputs.stage(
        "bookings",
        {},
        {
            "num_guests": 11,
            "check_in_date": "2025-01-01",
            "check_out_date": "2025-01-01",
        },
    )
    assert collect_multiset(
        check_rule_violations(spark, inputs.path), "seq", "rule"
    ) == collect_multiset(
        [
            (2, "valid_discount"),
            (3, "unreadable"),
            (5, "guest_range"),
            (5, "stay_order"),
        ]
    )


def test_statement_append_is_atomic_and_idempotent(spark, inputs, output):
    inputs.stage("bookings", {"booking_id": 1}, {"num_guests": 10, "booking_id": 1})
    inputs.stage("bookings", {"booking_id": 2}, {"booking_id": 3, "num_guests": 0})
    booking_atomic_append(spark, inputs.path, output.path)
    inputs.stage("bookings", {"booking_id": 4})
    outcomes_df = booking_atomic_append(spark, inputs.path, output.path)
    assert collect_dict(outcomes_df, "statement_id", "appended") == {
        1: True,
        3: False,
        5: True,
    }
    assert collect_multiset(
        output.read("bookings"), "booking_id", "num_guests"
    ) == collect_multiset([(1, None), (1, 10), (4, None)])
    assert collect_in_seq_order(output.read("bookings_quarantine"), "reason") == [
        "statement_refused",
        "check",
    ]


def test_delete_restrict_removes_parts_only_if_none_is_referenced(
    spark, inputs, output
):
    inputs.add_values(
        PARTS, "p_partkey p_type", (1, "PROMO"), (2, "PROMO"), (3, "SMALL"), (4, None)
    )
    inputs.add_values(ORDER_LINES, "l_orderkey l_partkey", (1, 1), (1, 1), (1, None))
    assert collect_multiset(
        wholesale.delete_restrict_parts(spark, inputs.path, output.path)
    ) == collect_multiset([(1, 2, False), (2, 0, False)])
    assert "part" not in output.current()
    assert collect_tuples(
        wholesale.delete_restrict_parts(
            spark, inputs.path, output.path, part_type="SMALL"
        )
    ) == [(3, 0, True)]
    assert collect_multiset(output.read("part"), "p_partkey") == collect_multiset(
        [(1,), (2,), (4,)]
    )


def test_delete_cascade_removes_orders_and_lines_atomically(spark, inputs, output):
    orders = [(1, "F", "1996-12-31"), (2, "F", "1997-01-01"), (3, "F", None)]
    inputs.add_values(WHOLESALE_ORDERS, "o_orderkey o_orderstatus o_orderdate", *orders)
    inputs.add_values(ORDER_LINES, "l_orderkey", (1,), (1,), (2,), (9,))
    with stopped_after_writing("lineitem"):
        wholesale.delete_cascade_orders(spark, inputs.path, output.path)
    assert output.current().tables == {}
    wholesale.delete_cascade_orders(spark, inputs.path, output.path)
    assert collect_multiset(output.read("orders"), "o_orderkey") == collect_multiset(
        [(2,), (3,)]
    )
    assert collect_multiset(output.read("lineitem"), "l_orderkey") == collect_multiset(
        [(2,), (9,)]
    )


def test_delete_set_null_keeps_orders_of_deleted_customers(spark, inputs, output):
    inputs.add_values(
        WHOLESALE_CUSTOMERS, "c_custkey c_acctbal", (1, -0.01), (2, 0.0), (3, None)
    )
    inputs.add_values(WHOLESALE_ORDERS, "o_orderkey o_custkey", (1, 1), (2, 3), (3, 9))
    wholesale.delete_set_null_customers(spark, inputs.path, output.path)
    assert collect_multiset(output.read("customer"), "c_custkey") == collect_multiset(
        [(2,), (3,)]
    )
    assert collect_dict(output.read("orders"), "o_orderkey", "o_custkey") == {
        1: None,
        2: 3,
        3: 9,
    }


def test_student_load_applies_defaults_generates_keys_and_honors_keep_existing(
    spark, inputs, output
):
    inputs.stage(
        "students",
        {},
        {"gpa": "99.995"},
        {"gpa": None, "student_status": None},
        "[]",
        {"gpa": "3.145"},
    )
    loaded_df = student_typed_load(spark, inputs.path, output.path)
    assert sorted(
        collect_tuples(loaded_df, "student_id", "seq", "gpa", "student_status")
    ) == [
        (1, 1, 0, "ACTIVE"),
        (2, 3, None, None),
        (3, 5, Decimal("3.15"), "ACTIVE"),
    ]
    assert collect_multiset(
        output.read("students_quarantine"), "seq"
    ) == collect_multiset(type_limit_violations(spark, inputs.path), "seq")

    inputs.stage("students", {})
    assert (
        student_typed_load(spark, inputs.path, output.path, keep_existing=True).count()
        == 3
    )
    assert student_typed_load(spark, inputs.path, output.path).count() == 4


def test_every_campus_table_loads_with_its_declared_schema(spark, inputs, output):
    for table in CAMPUS_TABLES:
        inputs.stage(table.name, {"start_time": "09:30:00", "letter_grade": "A  "})
        assert (
            campus_table_load(spark, inputs.path, output.path, table=table.name)
            .drop("seq")
            .schema
            == table.schema
        )
    assert collect_tuples(
        output.read("courses"), "course_id", "credits", "lab_required"
    ) == [(1, 3, False)]
    assert collect_tuples(output.read("class_schedule"), "start_time") == [
        (34_200_000_000,)
    ]
    assert collect_tuples(output.read("grade_scale"), "letter_grade") == [("A",)]
