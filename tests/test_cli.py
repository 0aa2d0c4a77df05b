"""Tests for the command-line interface."""

import pytest

from countinghouse.bank import sql as bank_sql
from countinghouse.cli import BUSINESSES, main
from countinghouse.session import RECOMMENDED_SETTINGS
from countinghouse.sources.schemas import MEMBERS, SUBSCRIPTIONS
from countinghouse.sources.store import open_store
from countinghouse.streaming import sql as stream_sql
from countinghouse.streaming.balances import Balances
from tests.support import assert_matches_sql, parse_date, write_file, write_tables


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a command in the test session, asserts success and returns stdout."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    yield run_command
    for name in RECOMMENDED_SETTINGS:
        spark.conf.unset(name)


@pytest.mark.parametrize("business", BUSINESSES)
def test_list_describes_each_query_on_one_line(run, business):
    lines = run("list", business).splitlines()
    assert [line.split()[0] for line in lines] == list(BUSINESSES[business].queries)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_all_rows_and_prints_preview(run, spark, odd_dir, tmp_path):
    path_args = "--data", odd_dir, "--output", tmp_path
    assert "only showing top 2" in run(
        "query", "bank", "closing_balance", *path_args, "--rows", 2
    )
    (version_dir,) = run("tables", "bank", "--output", tmp_path).split()
    assert_matches_sql(
        spark.read.parquet(version_dir), odd_dir, bank_sql.CLOSING_BALANCE
    )

    run("query", "bank", "closing_balance", *path_args)
    assert run("tables", "bank", "--output", tmp_path, "--superseded").split() == [
        version_dir
    ]


def test_query_passes_output_dir_to_jobs_that_write_tables(
    run, spark, odd_dir, tmp_path
):
    run("query", "pizza", "store_ratings", "--data", odd_dir, "--output", tmp_path)
    table_names = open_store(spark, tmp_path, "pizza").names()
    assert table_names == ["pizza_ratings", "pizza_ratings_rejected"]


def test_report_publishes_a_database(run, spark, odd_dir, tmp_path):
    stdout = run(
        "report", "bank", "--data", odd_dir, "--output", tmp_path, "--database", "bank"
    )
    assert "bank_total_nodes" in stdout
    assert_matches_sql(
        spark.table("bank.bank_txn_summary"), odd_dir, bank_sql.TXN_SUMMARY
    )
    assert_matches_sql(
        spark.table("bank.customer_nodes"), odd_dir, "FROM customer_nodes"
    )


def test_stream_processes_available_data_and_exits(run, spark, odd_dir, tmp_path):
    run("stream", "balances", "--data", odd_dir, "--output", tmp_path)
    assert_matches_sql(Balances(spark, tmp_path).result(), odd_dir, stream_sql.BALANCES)


@pytest.mark.usefixtures("run")
def test_invalid_input_schema_reports_error_with_nonzero_exit_code(tmp_path, capsys):
    write_file(tmp_path / "diner_sales.parquet", MEMBERS, [])
    assert main(["query", "diner", "visit_days", "--data", str(tmp_path)]) == 1
    assert "order_date is missing" in capsys.readouterr().err


def test_unknown_query_is_a_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "diner", "nonsense", "--data", "anywhere"])
    assert "has no query nonsense" in capsys.readouterr().err


def test_query_accepts_customers_year_and_day_options(run, tmp_path):
    plan_changes = [
        (7001, 2, parse_date("2018-03-01")),
        (7001, 3, parse_date("2019-03-01")),
        (7002, 1, None),
    ]
    data_args = "--data", write_tables(tmp_path, {SUBSCRIPTIONS: plan_changes})
    journeys_output = run(
        "query", "subscriptions", "journeys", *data_args, "--customers", 7001
    )
    assert "7001" in journeys_output and "7002" not in journeys_output
    assert "|3 " in run(
        "query", "subscriptions", "annual_upgrades", *data_args, "--year", 2019
    )
    assert "monthly" in run(
        "query", "subscriptions", "plan_snapshot", *data_args, "--day", "2018-12-31"
    )
    with pytest.raises(SystemExit):
        run("query", "subscriptions", "churn_rate", *data_args, "--year", 2019)
