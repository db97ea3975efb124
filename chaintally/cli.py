"""The command line: index a token, query the published views, or run a named plan."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chaintally.abi import CORE_EVENTS, TOKEN_EVENTS
from chaintally.ingest.indexer import index_token
from chaintally.ingest.runs import RUNS, read_runs
from chaintally.ledger.serving import query_views
from chaintally.plans.catalog import all_plans
from chaintally.plans.defaults import export_source
from chaintally.session import build_session
from chaintally.sources.event_table import EVENTS, is_per_contract, read_events
from chaintally.sources.node import HttpTransport, NodeClient, NodeSource
from chaintally.sources.store import Store
from chaintally.sources.tables import EventsOverride


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (defaulting to the process arguments) and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chaintally").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chaintally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: print"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    index_parser = subparsers.add_parser(
        "index", help="create or update the index of one token"
    )
    index_parser.add_argument("--contract", required=True)
    index_parser.add_argument("--start-block", type=int, required=True)
    index_parser.add_argument(
        "--target", required=True, help="folder of the event table and the views"
    )
    source_group = index_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder with raw_logs.parquet and block_headers.parquet"
    )
    source_group.add_argument("--node", help="URL of a JSON-RPC node")
    index_parser.add_argument(
        "--connections", type=int, default=16, help="requests to the node at a time"
    )
    index_parser.add_argument(
        "--all-events", action="store_true", help="also approvals, claims and others"
    )
    index_parser.set_defaults(command=_run_index)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query an index's events and views"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--target", required=True, help="folder of the index")
    sql_parser.set_defaults(command=_run_sql)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a named plan"
    )
    run_parser.add_argument("plan", choices=all_plans(), metavar="plan")
    run_parser.add_argument("--data", help="folder of the input tables")
    run_parser.add_argument(
        "--index", help="folder of an index to read instead of chain_events"
    )
    run_parser.add_argument(
        "--contract", help="the token to read, if that index holds many"
    )
    run_parser.add_argument(
        "--target", help="folder for the tables that the plan maintains"
    )
    run_parser.set_defaults(command=_run_plan)

    subparsers.add_parser("plans", help="list the named plans").set_defaults(
        command=_list_plans
    )
    return parser


def _run_index(options: argparse.Namespace) -> None:
    spark = build_session()
    if options.node:
        source = NodeSource(
            spark, NodeClient(HttpTransport(options.node)), options.connections
        )
    else:
        source = export_source(spark, options.data)
    events = TOKEN_EVENTS if options.all_events else CORE_EVENTS
    store = Store(spark, options.target)
    print(index_token(options.contract, options.start_block, source, store, events))


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    snapshot = Store(spark, options.target).snapshot()
    for table in snapshot:
        df = read_events(snapshot) if table == EVENTS else snapshot.read(table)
        df.createOrReplaceTempView(table)
    read_runs(snapshot).createOrReplaceTempView(RUNS)
    _output_result(query_views(snapshot, options.statement), options)


def _run_plan(options: argparse.Namespace) -> None:
    plan = all_plans()[options.plan]
    if options.target and "target" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{options.plan} maintains no tables; use --output to keep its result."
        )
    plan_kwargs = {"target": options.target} if options.target else {}
    _output_result(
        plan(build_session(), _resolve_inputs(options), **plan_kwargs), options
    )


def _resolve_inputs(options: argparse.Namespace) -> str | EventsOverride:
    if not options.index:
        if not options.data:
            raise SystemExit("Give the input as --data, as --index, or as both.")
        return options.data
    snapshot = Store(build_session(), options.index).snapshot()
    if EVENTS not in snapshot:
        raise SystemExit(f"{options.index} is not an index.")
    if is_per_contract(snapshot) and not options.contract:
        raise SystemExit(
            f"{options.index} holds many tokens; choose one with --contract."
        )
    return EventsOverride(
        read_events(snapshot, contract=options.contract), options.data
    )


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
