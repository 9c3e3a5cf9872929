"""Streams give the batch answer whatever the batch boundaries, copies and restarts."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import get_reference_sql
from tallyhouse.operators.staging import STAGED_CHANGES
from tallyhouse.plans.access.tables import ACCESS_LOG
from tallyhouse.plans.bank.tables import (
    LEDGER,
    PAYROLL_BATCHES,
    STORED_TABLES,
    TRANSFER_REQUESTS,
)
from tallyhouse.sources import files
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import bank, runner
from tallyhouse.streaming.access import stream_role_memberships
from tallyhouse.streaming.runner import Pace
from tallyhouse.streaming.shop import stream_checked_ingest
from tests.plans.bank_fixtures import add_small_bank, make_request
from tests.support import (
    collect_multiset,
    collect_dict,
    collect_in_seq_order,
    run_sql,
    stopped_after_writing,
    collect_tuples,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_files(rows, in_order, with_copies):
    """Three files of all the rows; with copies, each also repeats some rows that have been delivered by then."""
    rng = random.Random(13)
    rows = (
        sorted(rows, key=lambda row: row["seq"])
        if in_order
        else rng.sample(rows, len(rows))
    )
    for third in range(3):
        start = len(rows) * third // 3
        end = len(rows) * (third + 1) // 3
        yield rows[start:end] + rng.sample(rows[:end], end // 4 * with_copies)


@pytest.mark.parametrize(
    ("stream", "source", "in_order", "with_copies", "last_written"),
    [
        (bank.stream_process_transfers, TRANSFER_REQUESTS, True, True, "sender_use"),
        (bank.stream_salary_balances, PAYROLL_BATCHES, False, True, "salary_balances"),
        (
            bank.stream_daily_transaction_report,
            LEDGER,
            False,
            False,
            "live_daily_report",
        ),
        (bank.stream_suspicious_activity, LEDGER, False, False, None),
        (stream_checked_ingest, STAGED_CHANGES, True, True, "ingest_outcomes"),
        (stream_role_memberships, ACCESS_LOG, False, True, "role_memberships"),
    ],
)
def test_a_stream_that_is_cut_and_stopped_gives_the_batch_answer(
    spark, data_dir, inputs, output, stream, source, in_order, with_copies, last_written
):
    folder = data_dir / "sf0.001"

    def rows(table):
        return pq.read_table(folder / f"{table.name}.parquet").to_pylist()

    def resume():
        return stream(spark, inputs.path, output.path, pace=ONE_FILE_PER_BATCH)

    for table in set(STORED_TABLES) - {source}:
        inputs.add(table, rows(table))
    first, *later = split_into_files(rows(source), in_order, with_copies)
    inputs.add(source, first)
    resume()
    for delivery in later:
        inputs.add(source, delivery)
    if last_written:
        with stopped_after_writing(last_written):
            resume()
        simulate_crash_after_publish(resume)

    result = resume()
    columns, expected = run_sql(get_reference_sql(stream.__name__), folder)
    assert collect_multiset(result, *columns) == collect_multiset(expected)
    assert len(list(Path(output.path).glob("_streams/*/commits/[0-9]*"))) == 3


def simulate_crash_after_publish(run):
    """Stop between publishing a batch and Spark's note that it is done, so that it is delivered again."""
    create = files.create

    def create_then_stop(*arguments):
        create(*arguments)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(files, "create", create_then_stop), pytest.raises(
        Exception, match="stopped by"
    ):
        run()


def test_a_late_request_counts_toward_its_own_day(spark, inputs, output):
    add_small_bank(inputs)
    bank.stream_process_transfers(spark, inputs.path, output.path)
    inputs.add(TRANSFER_REQUESTS, [make_request(1, "BEK", "ARU", 300, day=30)])
    inputs.add(
        TRANSFER_REQUESTS,
        [
            make_request(2, "BEK", "ARU", 501, day=29),
            make_request(3, "BEK", "ARU", 601, day=31),
        ],
    )
    outcomes = collect_in_seq_order(
        bank.stream_process_transfers(
            spark, inputs.path, output.path, pace=ONE_FILE_PER_BATCH
        )
    )
    assert outcomes == ["completed", "daily limit exceeded", "insufficient funds"]


def test_a_late_grant_doesnt_revive_a_membership(spark, inputs, output):
    columns = "seq action role_name granted_role"
    inputs.add_values(
        ACCESS_LOG,
        columns,
        (1, "grant_role", "ana", "team"),
        (2, "grant_role", "bo", "team"),
    )
    inputs.add_values(
        ACCESS_LOG,
        columns,
        (5, "revoke_role", "ana", "team"),
        (6, "revoke_role", "cy", "team"),
    )
    inputs.add_values(
        ACCESS_LOG,
        columns,
        (3, "grant_role", "ana", "team"),
        (4, "grant_role", "cy", "team"),
    )
    assert collect_tuples(
        stream_role_memberships(
            spark, inputs.path, output.path, pace=ONE_FILE_PER_BATCH
        )
    ) == [("bo", "team", 2)]


def test_ingest_keeps_keys_unique_across_batches(spark, inputs, output):
    for key, email in [(1, "a@x.example"), (2, "a@x.example"), (2, "A@x.example")]:
        customer = {
            "customer_id": key,
            "email": email,
            "name": "",
            "registration_date": "2025-01-01",
        }
        inputs.stage("customers_ecom", customer)
    inputs.stage("students", {})
    stream_checked_ingest(spark, inputs.path, output.path, pace=ONE_FILE_PER_BATCH)
    assert collect_dict(output.read("customers_ecom"), "customer_id", "email") == {
        1: "a@x.example",
        2: "A@x.example",
    }
    assert collect_tuples(
        output.read("customers_ecom_quarantine"), "seq", "reason"
    ) == [(2, "unique")]


def test_appended_subfolders_are_merged_in_tiers(spark, inputs, output, monkeypatch):
    monkeypatch.setattr(runner, "MERGE_EVERY", 2)
    for seq in range(7):
        inputs.add(ACCESS_LOG, [{"seq": seq}])
    rows = stream_table(spark, inputs.path, ACCESS_LOG, files_per_batch=1)
    runner.publish_batches(
        rows,
        output,
        "log",
        Pace(),
        lambda batch, draft: draft.append("log", batch),
        ["log"],
    )
    assert collect_multiset(output.read("log"), "seq") == collect_multiset(
        (seq,) for seq in range(7)
    )
    assert len(output.current().tables["log"].parts) == 3
