"""Run the library's queries, reports and streams from the command line."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from countinghouse import bank, diner, pizza, subscriptions
from countinghouse.bank import queries as bank_queries
from countinghouse.diner import queries as diner_queries
from countinghouse.pizza import queries as pizza_queries
from countinghouse.plans.bank import bank_report
from countinghouse.plans.diner import diner_report
from countinghouse.plans.pizza import pizza_report
from countinghouse.plans.subscriptions import subscription_report
from countinghouse.session import build_session
from countinghouse.sources.catalog import publish_inputs, publish_results
from countinghouse.sources.inputs import SchemaError
from countinghouse.sources.schemas import InputTable
from countinghouse.sources.store import open_store
from countinghouse.streaming.balances import Balances
from countinghouse.streaming.hourly_orders import HourlyOrders
from countinghouse.streaming.pickup_waits import PickupWaits
from countinghouse.streaming.plan_moves import PlanMoves
from countinghouse.subscriptions import queries as subs_queries


@dataclass(frozen=True)
class BusinessConfig:
    """The input tables, query module and report job for one business."""

    inputs: Sequence[InputTable]
    module: ModuleType
    report: Callable[[SparkSession, str, str], DataFrame]

    @property
    def queries(self) -> dict[str, Callable[..., DataFrame]]:
        """The public functions defined in the query module, keyed by name."""
        return {
            name: function
            for name, function in inspect.getmembers(self.module, inspect.isfunction)
            if function.__module__ == self.module.__name__ and not name.startswith("_")
        }


BUSINESSES = {
    diner.BUSINESS: BusinessConfig(diner.INPUTS, diner_queries, diner_report),
    pizza.DOMAIN: BusinessConfig(pizza.INPUTS, pizza_queries, pizza_report),
    subscriptions.BUSINESS: BusinessConfig(
        subscriptions.INPUTS, subs_queries, subscription_report
    ),
    bank.BUSINESS: BusinessConfig(bank.INPUTS, bank_queries, bank_report),
}
STREAMING_JOBS = {
    job.name: job for job in (Balances, HourlyOrders, PickupWaits, PlanMoves)
}
# Maps query parameters to CLI flags. A flag is only valid for queries that accept the parameter.
QUERY_OPTIONS = {"customer_ids": "--customers", "year": "--year", "day": "--day"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is run_query:
        _validate_query_options(parser, options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("countinghouse").setLevel(logging.INFO)
    try:
        options.run(options)
    except SchemaError as error:
        print(f"countinghouse: {error}", file=sys.stderr)
        return 1
    return 0


def list_queries(options: argparse.Namespace) -> None:
    """List a business's queries."""
    for name, query in BUSINESSES[options.business].queries.items():
        print(f"{name:28} {inspect.getdoc(query)}")


def run_query(options: argparse.Namespace) -> None:
    """Run a query and show its first rows. With --output, also write the full result."""
    spark = _create_session(options)
    query = BUSINESSES[options.business].queries[options.name]
    query = partial(query, **_get_query_arguments(options))
    if "output_dir" in inspect.signature(query).parameters:
        result_df = query(spark, options.data, output_dir=options.output)
    elif options.output:
        store = open_store(spark, options.output, options.business)
        result_df = store.replace(options.name, query(spark, options.data))
    else:
        result_df = query(spark, options.data)
    result_df.show(options.rows, truncate=False)


def run_report(options: argparse.Namespace) -> None:
    """Write all report tables for a business and show their row counts."""
    spark = _create_session(options)
    business = BUSINESSES[options.business]
    business.report(spark, options.data, options.output).orderBy("result").show(
        100, truncate=False
    )
    if options.database:
        publish_inputs(spark, options.data, business.inputs, options.database)
        publish_results(
            open_store(spark, options.output, options.business), options.database
        )


def run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the available input. With --every, keep polling for new files."""
    job = STREAMING_JOBS[options.name](_create_session(options), options.output)
    if options.every:
        job.follow(options.data, options.every).awaitTermination()
    else:
        job.catch_up(options.data).show(truncate=False)


def list_tables(options: argparse.Namespace) -> None:
    """List the storage location of each of a business's output tables."""
    store = open_store(_create_session(options), options.output, options.business)
    for name in store.names():
        for path in (
            store.superseded(name) if options.superseded else [store.location(name)]
        ):
            print(path)


def _validate_query_options(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    query = BUSINESSES[options.business].queries.get(options.name)
    if query is None:
        parser.error(
            f"{options.business} has no query {options.name}; see the list command"
        )
    for name in (
        _get_query_arguments(options).keys()
        - inspect.signature(query).parameters.keys()
    ):
        parser.error(f"{options.name} takes no {QUERY_OPTIONS[name]}")


def _get_query_arguments(options: argparse.Namespace) -> dict[str, object]:
    query_args = {name: getattr(options, name) for name in QUERY_OPTIONS}
    return {name: value for name, value in query_args.items() if value is not None}


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(options.conf))


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countinghouse", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True)
    data_kwargs = {"required": True, "help": "the folder of input tables"}
    output_kwargs = {"help": "the folder under which results are stored"}

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", list_queries).add_argument("business", choices=BUSINESSES)

    query_parser = add_command("query", run_query)
    query_parser.add_argument("business", choices=BUSINESSES)
    query_parser.add_argument("name", help="the query, as the list command names it")
    query_parser.add_argument("--data", **data_kwargs)
    query_parser.add_argument("--output", **output_kwargs)
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    query_parser.add_argument(
        "--customers", dest="customer_ids", type=int, nargs="+", help="their ids"
    )
    query_parser.add_argument("--year", type=int, help="the year to report on")
    query_parser.add_argument(
        "--day", type=datetime.date.fromisoformat, help="the day, as YYYY-MM-DD"
    )

    report_parser = add_command("report", run_report)
    report_parser.add_argument("business", choices=BUSINESSES)
    report_parser.add_argument("--data", **data_kwargs)
    report_parser.add_argument("--output", required=True, **output_kwargs)
    report_parser.add_argument(
        "--database", help="publish the inputs and results in this SQL database"
    )

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument("--data", **data_kwargs)
    stream_parser.add_argument("--output", required=True, **output_kwargs)
    stream_parser.add_argument(
        "--every", help="how often to look for new files, such as '5 minutes'"
    )

    tables_parser = add_command("tables", list_tables)
    tables_parser.add_argument("business", choices=BUSINESSES)
    tables_parser.add_argument("--output", required=True, **output_kwargs)
    tables_parser.add_argument(
        "--superseded", action="store_true", help="list replaced versions instead"
    )
    return parser
