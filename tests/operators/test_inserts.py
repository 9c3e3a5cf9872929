import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import VarcharType

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.operators import keys
from tallyhouse.operators.constraints import violations
from tallyhouse.operators.inserts import (
    conform_to_schema,
    prepare_insert,
    judge_inserts,
)
from tallyhouse.schema import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    TEXT,
    Check,
    Field,
    ForeignKey,
    Table,
    Unique,
)
from tests.support import collect_multiset, collect_in_seq_order

CLUBS = Table("clubs", [Field("id", BIGINT)], primary_key=["id"])
MEMBERS = Table(
    "members",
    [
        Field("id", BIGINT),
        Field("login", VarcharType(5)),
        Field("club", BIGINT),
        Field("locker", INT),
        Field("age", INT, required=True),
    ],
    primary_key=["id"],
    unique=[Unique("one_login", ["login"]), Unique("one_locker", ["club", "locker"])],
    checks=[
        Check("working_age", "age BETWEEN 18 AND 65"),
        Check("real_locker", "locker > 0"),
    ],
    foreign_keys=[ForeignKey("club", "clubs", "id")],
)
FEES = Table(
    "fees",
    [
        Field("id", BIGINT),
        Field("amount", MONEY, default="10"),
        Field("state", TEXT, default="'due'"),
        Field("due", DATE),
    ],
    primary_key=["id"],
    serial=True,
    checks=[Check("positive", "amount > 0")],
)


def run_insert_validation(spark, members, existing_rows=(), visible=None):
    incoming_df = spark.createDataFrame(
        [(seq, *member) for seq, member in enumerate(members)],
        "seq long, id long, login string, club long, locker int, age int",
    )
    existing_df = spark.createDataFrame(existing_rows, MEMBERS.schema)
    return collect_in_seq_order(
        judge_inserts(
            conform_to_schema(incoming_df, MEMBERS),
            MEMBERS,
            existing_df,
            {"clubs": spark.range(3)},
            visible,
        )
    )


def reference_insert_outcomes(members, existing_rows):
    table = list(existing_rows)
    for member in members:
        key, login, club, locker, age = member
        violation_flags = {
            "unreadable": len(login or "") > 5,
            "not_null": key is None or age is None,
            "check": age not in range(18, 66) or locker == 0,
            "foreign_key": club not in (None, 0, 1, 2),
            "primary_key": any(row[0] == key for row in table),
            "unique": (login is not None and any(row[1] == login for row in table))
            or (
                None not in (club, locker)
                and any(row[2:4] == (club, locker) for row in table)
            ),
            "check_option": club in (None, 2),
        }
        outcome = next(
            (kind for kind, is_violated in violation_flags.items() if is_violated),
            "accepted",
        )
        if outcome == "accepted":
            table.append(member)
        yield outcome


@pytest.mark.parametrize("chain_rows", [keys.CHAIN_ROWS, 0])
def test_outcomes_match_sequential_inserts(spark, monkeypatch, chain_rows):
    monkeypatch.setattr(keys, "CHAIN_ROWS", chain_rows)
    rng = random.Random(10)
    members = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, "hot", "too long", *[str(rng.randrange(90))] * 7]),
            rng.choice([None, 0, 0, 0, 1, 1, 1, 2, 9]),
            rng.choice([None, rng.randrange(40)]),
            rng.choice([None, 17, 66, *range(18, 66, 2)]),
        )
        for _ in range(600)
    ]
    existing_rows = [(1, "1", 0, 1, 30), (2, None, None, 2, 30)]
    expected = list(reference_insert_outcomes(members, existing_rows))
    assert len(set(expected)) == 8
    assert (
        run_insert_validation(spark, members, existing_rows, visible=col("club") < 2)
        == expected
    )


@pytest.mark.parametrize("chain_rows", [keys.CHAIN_ROWS, 701])
def test_long_key_conflict_chain_accepts_alternate_rows(spark, monkeypatch, chain_rows):
    monkeypatch.setattr(keys, "CHAIN_ROWS", chain_rows)
    members = [(i // 2, str((i + 1) // 2), None, None, 30) for i in range(2_000)]
    assert run_insert_validation(spark, members) == ["accepted", "primary_key"] * 1_000


def test_insert_fills_defaults_and_continues_serial_keys(spark):
    existing_df = spark.createDataFrame([(41, None, None, None)], FEES.schema)
    incoming_df = spark.createDataFrame(
        [(9, None, "2025-01-31"), (3, 5.5, None)], "seq long, amount double, due string"
    )
    assert collect_multiset(
        prepare_insert(incoming_df, FEES, existing_df)
    ) == collect_multiset(
        [(3, 42, Decimal("5.50"), "due", None), (9, 43, None, "due", date(2025, 1, 31))]
    )


@pytest.mark.parametrize(("amount", "reason"), [(0.0, "check"), (1e16, "unreadable")])
def test_insert_fails_if_any_row_is_invalid(spark, amount, reason):
    with pytest.raises(ConstraintViolationError, match=reason):
        prepare_insert(
            spark.createDataFrame([(1, 1.0), (2, amount)], "seq long, amount double"),
            FEES,
        )


def test_violations_reports_every_violated_constraint(spark):
    members = [
        (1, None, 0, None, 18),
        (2, None, 0, None, 65),
        (3, "a", 7, 0, 66),
        (4, "a", None, 1, None),
        (5, "too long", 0, 1, 30),
        (5, None, 0, 1, 30),
        (None, None, None, 1, 30),
    ]
    violations_df = violations(
        {CLUBS: spark.range(1), MEMBERS: spark.createDataFrame(members, MEMBERS.schema)}
    )
    assert collect_multiset(
        violations_df, "row_key", "kind", "rule"
    ) == collect_multiset(
        [
            ("3", "check", "working_age"),
            ("3", "check", "real_locker"),
            ("3", "foreign_key", "club"),
            ("3", "unique", "one_login"),
            ("4", "unique", "one_login"),
            ("4", "not_null", "age"),
            ("5", "too_long", "login"),
            *[("5", "primary_key", "primary_key"), ("5", "unique", "one_locker")] * 2,
            ("", "not_null", "id"),
        ]
    )
