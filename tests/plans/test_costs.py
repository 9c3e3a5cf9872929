"""Check how much data jobs read and shuffle, using Spark task metrics."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, to_date

from tallyhouse.operators.graphs import _join_paths
from tallyhouse.plans.access.privileges import effective_privileges
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.plans.bank.booking import process_salary_batches, process_transfers
from tallyhouse.plans.bank.closing import bank_close_run
from tallyhouse.plans.bank.tables import (
    ACCOUNTS,
    CUSTOMERS,
    EXCHANGE_RATES,
    LEDGER,
    PAYROLL_BATCHES,
    TRANSFER_REQUESTS,
)
from tallyhouse.plans.bank.transfers import transfer_screen
from tallyhouse.plans.staff.views import employee_details
from tallyhouse.schema import Table
from tallyhouse.sources.tables import get_table_path
from tallyhouse.streaming import bank as streams
from tests.plans.bank_fixtures import batch, make_request
from tests.support import collect_dict, get_physical_plan, rows_moved, session_settings

CUSTOMER_COUNT = 40_000
LEDGER_ROW_COUNT = 600_000
CALL_COUNT = 10_000
# Incompressible padding that dominates a request's size, so shuffle bytes show how many times the request is shuffled.
NOTE = "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 512)), '')"
NOTE_BYTES = 2_048


def generated(spark, table: Table, count: int, **exprs: str) -> DataFrame:
    columns = (
        expr(exprs.get(field.name, "NULL")).cast(field.dataType).alias(field.name)
        for field in table.schema
    )
    return spark.range(count, numPartitions=2).select(*columns)


def add_customers(spark, inputs, count: int) -> None:
    customers_df = generated(
        spark, CUSTOMERS, count, customer_id="id", iin="id", daily_limit_kzt="1000"
    )
    accounts_df = generated(
        spark,
        ACCOUNTS,
        count,
        account_id="id",
        customer_id="id",
        account_number="id",
        currency="'KZT'",
        is_active="true",
    )
    customers_df.write.parquet(get_table_path(inputs.path, CUSTOMERS))
    accounts_df.write.parquet(get_table_path(inputs.path, ACCOUNTS))
    for table in (EXCHANGE_RATES, TRANSFER_REQUESTS, PAYROLL_BATCHES):
        inputs.add(table)


def make_month_of_transactions(spark) -> DataFrame:
    """Generate transactions for one sender, spread evenly over 1 to 30 March and totalling 200 KZT per day."""
    day = f"DATE '2025-03-01' + int(id DIV {LEDGER_ROW_COUNT // 30})"
    exprs = {
        "transaction_id": "id",
        "from_account_id": "1",
        "amount_kzt": "0.01",
        "created_at": day,
    }
    return generated(spark, LEDGER, LEDGER_ROW_COUNT, **exprs)


def test_transfer_screen_prunes_ledger_partitions_to_request_dates(spark, inputs):
    add_customers(spark, inputs, 3)
    ledger_df = make_month_of_transactions(spark).withColumn(
        "day", to_date("created_at")
    )
    ledger_df.write.partitionBy("day").parquet(get_table_path(inputs.path, LEDGER))
    inputs.add(
        TRANSFER_REQUESTS,
        [make_request(1, "1", "2", 800), make_request(2, "1", "2", 801)],
    )
    with rows_moved(spark) as metrics:
        assert collect_dict(transfer_screen(spark, inputs.path), "seq", "outcome") == {
            1: "ok",
            2: "daily limit exceeded",
        }
    assert LEDGER_ROW_COUNT / 30 <= metrics["read"] < 1.1 * LEDGER_ROW_COUNT / 30


def test_second_close_skips_historical_partitions(spark, inputs, output):
    add_customers(spark, inputs, 3)
    make_month_of_transactions(spark).write.parquet(get_table_path(inputs.path, LEDGER))
    inputs.add(TRANSFER_REQUESTS, [make_request(1, "1", "2", 5)])
    bank_close_run(spark, inputs.path, output.path)
    inputs.add(TRANSFER_REQUESTS, [make_request(2, "1", "2", 5, day=31)])
    with rows_moved(spark) as metrics:
        assert len(bank_close_run(spark, inputs.path, output.path).collect()) == 2
    assert 0 < metrics["read"] < 1_000
    assert output.read(LEDGER.name).count() == LEDGER_ROW_COUNT + 2


def test_time_ordered_ledger_is_partitioned_by_day_without_shuffle(
    spark, inputs, output
):
    add_customers(spark, inputs, 3)
    make_month_of_transactions(spark).write.parquet(get_table_path(inputs.path, LEDGER))
    inputs.add(TRANSFER_REQUESTS, [make_request(1, "1", "2", 5)])
    with rows_moved(spark) as metrics:
        bank_close_run(spark, inputs.path, output.path)
    assert metrics["shuffled"] < 1_000
    assert output.read(LEDGER.name).count() == LEDGER_ROW_COUNT + 1
    assert len(list(Path(output.current().path_of(LEDGER.name)).glob("day=*"))) == 30


def test_requests_are_shuffled_only_for_account_joins_ordering_and_id_assignment(
    spark, inputs, output
):
    add_customers(spark, inputs, CALL_COUNT)
    day = "DATE '2025-03-30'"
    ledger_exprs = {
        "transaction_id": "id",
        "from_account_id": "id",
        "amount_kzt": "999 + id % 2",
        "created_at": day,
    }
    generated(spark, LEDGER, CALL_COUNT, **ledger_exprs).write.parquet(
        get_table_path(inputs.path, LEDGER)
    )
    requests_df = generated(
        spark,
        TRANSFER_REQUESTS,
        CALL_COUNT,
        seq="id",
        requested_at=day,
        from_account="id",
        to_account="id",
        amount="1",
        currency="'KZT'",
        description=NOTE,
    )
    requests_df.write.parquet(get_table_path(inputs.path, TRANSFER_REQUESTS), "append")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), rows_moved(spark) as metrics:
        outcomes_df = process_transfers(spark, inputs.path, output.path)
    assert collect_dict(outcomes_df, "seq", "outcome") == dict(
        enumerate(["completed", "daily limit exceeded"] * (CALL_COUNT // 2))
    )
    assert metrics["shuffled_bytes"] < 4.6 * CALL_COUNT * NOTE_BYTES


def test_small_payroll_batch_items_are_shuffled_at_most_three_times(
    spark, inputs, output
):
    add_customers(spark, inputs, CALL_COUNT)
    inputs.add(LEDGER)
    items = (
        f"to_json(array(named_struct('iin', string(id), 'amount', 1, 'note', {NOTE})))"
    )
    exprs = {
        "seq": "id",
        "submitted_at": "DATE '2025-03-30'",
        "company_account": "id % 10",
        "items": items,
    }
    generated(spark, PAYROLL_BATCHES, CALL_COUNT, **exprs).write.parquet(
        get_table_path(inputs.path, PAYROLL_BATCHES), "append"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), rows_moved(spark) as metrics:
        outcomes_df = process_salary_batches(spark, inputs.path, output.path)
    assert collect_dict(outcomes_df, "to_account_id", "from_account_id") == {
        payee: payee % 10 for payee in range(CALL_COUNT)
    }
    assert metrics["shuffled_bytes"] < 3.6 * CALL_COUNT * NOTE_BYTES


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_process_transfers,
        streams.stream_salary_balances,
        streams.stream_suspicious_activity,
    ],
)
def test_small_micro_batch_does_not_shuffle_bank_tables_or_state(
    spark, inputs, output, stream
):
    def append_inputs(account_ids: range, first_seq: int) -> None:
        requests = [
            (first_seq + account_id, str(account_id)) for account_id in account_ids
        ]
        inputs.add(
            TRANSFER_REQUESTS,
            [make_request(seq, account, account, 1) for seq, account in requests],
        )
        inputs.add(
            PAYROLL_BATCHES,
            [
                batch(seq, account, f'[{{"iin": "{account}", "amount": 1}}]')
                for seq, account in requests
            ],
        )
        large_transactions = [
            (seq, int(account), 9_000_000) for seq, account in requests
        ]
        inputs.add_values(
            LEDGER, "transaction_id from_account_id amount_kzt", *large_transactions
        )

    add_customers(spark, inputs, CUSTOMER_COUNT)
    append_inputs(range(CUSTOMER_COUNT), first_seq=0)
    stream(spark, inputs.path, output.path)
    append_inputs(range(10), first_seq=CUSTOMER_COUNT)
    # Only the ten new requests fit under the broadcast threshold.
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ), rows_moved(spark) as metrics:
        stream(spark, inputs.path, output.path)
    assert 0 < metrics["shuffled"] < 1_000


def test_employee_details_filter_is_pushed_down_to_both_scans(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            employee_details(spark, str(data_dir / "sf0.001")).filter("dept_id = 101")
        )
    assert len(re.findall(r"PushedFilters: \[[^\]]*EqualTo\(dept_id,101\)", plan)) == 2


def test_superuser_privileges_are_not_shuffled(spark, inputs):
    role_events = ((n, "create_role", f"r{n}", True) for n in range(100))
    inputs.add_values(ACCESS_LOG, "seq action role_name is_superuser", *role_events)
    object_events = ((100 + n, "create_object", "r0", "s", f"o{n}") for n in range(300))
    inputs.add_values(
        ACCESS_LOG, "seq action role_name schema_name object_name", *object_events
    )
    with rows_moved(spark) as metrics:
        privileges_df = effective_privileges(spark, inputs.path)
    assert collect_dict(privileges_df.groupBy("source").count(), "source", "count") == {
        "superuser": 100 * 300 * 7
    }
    assert metrics["shuffled"] < 3_000


def test_path_join_spreads_skewed_key_across_tasks(spark):
    inbound_df = spark.range(1, 6_001, numPartitions=1).selectExpr(
        "id AS source", "0L AS target", "1 AS depth"
    )
    outbound_df = inbound_df.selectExpr(
        "target AS source", "-source AS target", "depth"
    )
    rows_per_task = collect_dict(
        _join_paths(inbound_df, outbound_df)
        .groupBy(spark_partition_id().alias("task"))
        .count(),
        "task",
        "count",
    )
    assert sum(rows_per_task.values()) == 6_000**2
    assert max(rows_per_task.values()) < 0.4 * 6_000**2
