"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from countinghouse.session import RECOMMENDED_SETTINGS
from countinghouse.sources.schemas import CUSTOMER_TRANSACTIONS, SUBSCRIPTIONS
from countinghouse.streaming import sql
from countinghouse.streaming.balances import Balances
from countinghouse.streaming.hourly_orders import HourlyOrders
from countinghouse.streaming.job import BACKLOG_BATCHES
from countinghouse.streaming.pickup_waits import PickupWaits
from countinghouse.streaming.plan_moves import PlanMoves
from countinghouse.streaming.tables import AppendTable, StateTable, UpsertTable
from countinghouse.subscriptions.sql import PLAN_TRANSITIONS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_date,
    plan_text,
    rows,
    settings,
    fail_after_version_write,
    write_file,
    write_tables,
)

SQL_BY_JOB = {
    Balances: sql.BALANCES,
    HourlyOrders: sql.HOURLY_ORDERS,
    PickupWaits: sql.PICKUP_WAITS,
    PlanMoves: PLAN_TRANSITIONS,
}


@pytest.mark.parametrize(
    ("job", "last_written"),
    [
        (Balances, "balances"),
        (HourlyOrders, "seen_orders"),
        (HourlyOrders, "hourly_counts"),
        (PickupWaits, "pickups"),
        (PickupWaits, "waits"),
        (PlanMoves, "history"),
        (PlanMoves, "move_counts"),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, odd_dir, tmp_path, job, last_written
):
    with fail_after_version_write(f"/{last_written}", number=1), pytest.raises(
        StreamingQueryException
    ):
        job(spark, tmp_path).catch_up(odd_dir)
    assert_matches_sql(job(spark, tmp_path).catch_up(odd_dir), odd_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_new_files_are_processed_regardless_of_modification_time(spark, tmp_path, job):
    data_dir = str(tmp_path / "in")
    tables = generate_edge_case_tables(seed=4)
    for source in job.inputs:
        random.Random(5).shuffle(tables[source])
    for file_index, mtime in enumerate([2 * 10**9, 10**9]):
        for source in job.inputs:
            path = Path(source.path(data_dir)) / f"{file_index}.parquet"
            write_file(path, source, tables[source][file_index::2])
            os.utime(path, (mtime, mtime))
        assert_matches_sql(
            job(spark, tmp_path).catch_up(data_dir), data_dir, SQL_BY_JOB[job]
        )


def test_late_arriving_row_splits_existing_transition(spark, tmp_path):
    input_dir = Path(SUBSCRIPTIONS.path(tmp_path))
    trial_then_churn = [
        (1, 0, parse_date("2020-01-01")),
        (1, 4, parse_date("2020-03-01")),
    ]
    write_file(input_dir / "first.parquet", SUBSCRIPTIONS, trial_then_churn)
    job = PlanMoves(spark, tmp_path)
    query = job.follow(tmp_path, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [(0, 4, 1)]
        write_file(
            tmp_path / "late.parquet", SUBSCRIPTIONS, [(1, 2, parse_date("2020-01-08"))]
        )
        (input_dir / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
        assert rows(job.result()) == [(0, 2, 1), (2, 4, 1)]
    finally:
        query.stop()


def test_balances_job_resumes_with_recommended_state_store(spark, odd_dir, tmp_path):
    with settings(spark, RECOMMENDED_SETTINGS):
        with fail_after_version_write("/balances", number=1), pytest.raises(
            StreamingQueryException
        ):
            Balances(spark, tmp_path).catch_up(odd_dir)
        job = Balances(spark, tmp_path)
        assert_matches_sql(job.catch_up(odd_dir), odd_dir, sql.BALANCES)
    assert len(job.balances.changes.batches()) >= BACKLOG_BATCHES


def test_overwritten_input_file_is_rejected(spark, tmp_path):
    deposit = (1, None, "deposit", 5)
    data_dir = write_tables(tmp_path / "in", {CUSTOMER_TRANSACTIONS: [deposit]})
    Balances(spark, tmp_path).catch_up(data_dir)
    write_tables(tmp_path / "in", {CUSTOMER_TRANSACTIONS: [deposit, deposit]})
    with pytest.raises(RuntimeError, match="was replaced"):
        Balances(spark, tmp_path).catch_up(data_dir)


def test_append_skips_replayed_batch_and_rejects_out_of_order_batches(
    spark, table, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path), "n int")
    assert [append_table.append(table("n int", (n,)), n) for n in (0, 1, 1)] == [
        True,
        True,
        False,
    ]
    for invalid_batch_id in (0, 3):
        with pytest.raises(RuntimeError, match="checkpoint"):
            append_table.append(table("n int"), invalid_batch_id)


def test_compaction_keeps_latest_row_per_key(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "COMPACT_EVERY", 2)
    schema_ddl = "k int, v string"
    upsert_table = UpsertTable(spark, str(tmp_path), schema_ddl, ["k"])
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: "c"}, {3: "d"}, {1: None}, {}]
    ):
        upsert_table.upsert(table(schema_ddl, *changes.items()), batch_id)
        expected |= changes
        assert rows(upsert_table.read()) == sorted(expected.items())


def test_state_is_compacted_and_lookups_push_down_key_ranges(spark, table, tmp_path):
    state = StateTable(spark, str(tmp_path / "state"), "id bigint", key="id")
    for batch_id in range(50):
        state.append(
            spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=1), batch_id
        )
        state.merge(batch_id, lambda df: df)
    reopened = StateTable(spark, str(tmp_path / "state"), "id bigint", key="id")
    assert rows(reopened.earlier(50)) == [(number,) for number in range(5000)]
    assert len({Path(path).parent for path in reopened.earlier(50).inputFiles()}) == 8
    lookup_df = reopened.near(table("id bigint", (3,), (4990,), (4992,)), before=50)
    assert rows(lookup_df) == [(3,), (4990,), (4991,), (4992,)]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id,3)" in plan_text(
        lookup_df, "formatted"
    )


@pytest.mark.parametrize("job", [HourlyOrders, PickupWaits, PlanMoves])
def test_job_recovers_from_failure_during_state_compaction(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(StateTable, "FAN_IN", 2)
    monkeypatch.setattr("countinghouse.streaming.job.BACKLOG_BATCHES", 6)
    tables = {
        source: generate_edge_case_tables(seed=4)[source] for source in job.inputs
    }
    for records in tables.values():
        random.Random(5).shuffle(records)
    data_dir = write_tables(tmp_path / "in", tables)
    with fail_after_version_write("_runs", number=4), pytest.raises(
        StreamingQueryException
    ):
        job(spark, tmp_path).catch_up(data_dir)
    assert_matches_sql(
        job(spark, tmp_path).catch_up(data_dir), data_dir, SQL_BY_JOB[job]
    )


def test_balances_job_defaults_to_rocksdb_state_store(spark, odd_dir, tmp_path):
    Balances(spark.newSession(), tmp_path).catch_up(odd_dir)
    assert list(tmp_path.glob("streams/balances/checkpoint/state/**/*.changelog"))
