"""Command-line interface for the monthly club mart, with one subcommand per job."""

import argparse
import dataclasses
import inspect
import logging
import sys
import tomllib
import warnings
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from clubmart.catalog import QUERIES
from clubmart.ingest.events import land_events, read_event_extracts
from clubmart.plans.backfill import backfill, fill_gaps
from clubmart.plans.errors import LoadFailedError, LoadRejectedWarning, MartError
from clubmart.plans.load import catch_up, run_load
from clubmart.plans.refresh import refresh_measures, refresh_new_arrivals
from clubmart.plans.restatement import restate
from clubmart.plans.store import MartStore, get_or_create_store
from clubmart.rules import Rules
from clubmart.session import build_session, scratch_space
from clubmart.sources.warehouse import Warehouse
from clubmart.streaming.activities import land_activities
from clubmart.streaming.consultations import (
    announce_conversions,
    update_consultation_counts,
)
from clubmart.streaming.feeds import read_feed
from clubmart.streaming.month_close import close_months
from clubmart.streaming.payments import update_payment_dates
from clubmart.streaming.renewals import update_renewals

# Maps each streaming job name to its function and source tables.
STREAMS = {
    "activities": (land_activities, ["activities"]),
    "payment-dates": (update_payment_dates, ["invoice_details"]),
    "consultation-counts": (update_consultation_counts, ["activities"]),
    "conversions": (announce_conversions, ["activities", "relationships"]),
    "month-close": (close_months, ["activities"]),
    "renewals": (update_renewals, ["relationships"]),
}


def _load_rule_overrides(path: str) -> dict[str, object]:
    try:
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    unknown_keys = set(overrides) - {field.name for field in dataclasses.fields(Rules)}
    if unknown_keys:
        raise argparse.ArgumentTypeError(
            f"unknown rules: {', '.join(sorted(unknown_keys))}"
        )
    return overrides


def _build_rules(args: argparse.Namespace) -> Rules:
    run_date = args.run_date or args.rules.get("run_date") or datetime.now(UTC).date()
    return Rules(**args.rules | {"run_date": run_date})


def _open_warehouse_and_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, MartStore]:
    return Warehouse(spark, args.data, _build_rules(args)), MartStore(
        spark, args.mart, args.table
    )


def _deploy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop and recreate the mart table and its reporting view, leaving both empty."""
    MartStore(spark, args.mart, args.table).deploy()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a new mart from the warehouse's existing mart and run log."""
    get_or_create_store(Warehouse(spark, args.data), args.mart)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically overwrite the latest settled month and refresh all measures."""
    warehouse, store = _open_warehouse_and_store(spark, args)
    run_load(warehouse, store, args.run_key, warehouse.rules.run_date)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay missed loads using the source data as of each run date."""
    rejected_runs = catch_up(*_open_warehouse_and_store(spark, args), dict(args.runs))
    if rejected_runs:
        raise LoadFailedError(f"Runs {rejected_runs} failed; see the error log.")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a range of settled months (all by default) from the source tables."""
    warehouse, store = _open_warehouse_and_store(spark, args)
    month_range = args.first_month, args.last_month
    backfill(warehouse, store, warehouse.rules.run_date, *month_range, args.run_key)


def _fill_gaps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill settled months that are missing after each club's first stored month."""
    fill_gaps(*_open_warehouse_and_store(spark, args), args.run_key)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh all measures, or only the consultation counts affected by new rows."""
    warehouse, store = _open_warehouse_and_store(spark, args)
    if args.new_only:
        refresh_new_arrivals(warehouse, store, warehouse.rules.run_date.replace(day=1))
    else:
        refresh_measures(warehouse, store)


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the full history, reset stale measures and record the changes."""
    print(
        f"{restate(*_open_warehouse_and_store(spark, args)).count()} measures changed"
    )


def _land_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV event extracts into a landing table."""
    land_events(
        Warehouse(spark, args.data), read_event_extracts(spark, args.extracts), args.out
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files added to FEEDS/TABLE since the last run."""
    job, tables = STREAMS[args.job]
    feeds_dir = args.feeds or f"{args.work_dir}/feeds"
    feeds = {name: read_feed(spark, name, f"{feeds_dir}/{name}") for name in tables}
    job(
        Warehouse(spark, args.data, _build_rules(args)).with_tables(**feeds),
        args.work_dir,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and either show its first rows or write the full result."""
    query = QUERIES[args.name]
    accepts_work_dir = "work_dir" in inspect.signature(query).parameters
    query_kwargs = {"work_dir": args.work_dir} if accepts_work_dir else {}
    with scratch_space(spark):
        with warnings.catch_warnings(action="error", category=LoadRejectedWarning):
            result_df = query(spark, args.data, _build_rules(args), **query_kwargs)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show(truncate=40)


def _parse_dated_run(text: str) -> tuple[int, date]:
    run_key, _, run_date = text.partition("=")
    return int(run_key), date.fromisoformat(run_date)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--data",
        required=True,
        action="append",
        help="folder of tables; the first match wins",
    )
    source_parser.add_argument(
        "--run-date", **date_kwargs, help="the day to treat as today"
    )
    source_parser.add_argument(
        "--rules",
        type=_load_rule_overrides,
        default={},
        help="TOML file that overrides business rules",
    )
    mart_parser = argparse.ArgumentParser(add_help=False)
    mart_parser.add_argument(
        "--mart", required=True, help="folder of the mart and its logs"
    )
    mart_parser.add_argument(
        "--table", help="the mart's name in the catalog; later jobs remember it"
    )
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--run-key", type=int, help="the run's key in the log; default the next one"
    )

    parser = argparse.ArgumentParser(prog="clubmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name, job, *parents):
        subparser = subparsers.add_parser(name, parents=parents, help=job.__doc__)
        subparser.set_defaults(run=job)
        return subparser

    subparser = add_command("deploy", _deploy)
    subparser.add_argument("--mart", required=True)
    subparser.add_argument("--table", required=True)
    add_command("adopt", _adopt, source_parser).add_argument("--mart", required=True)
    add_command("load", _load, source_parser, mart_parser).add_argument(
        "--run-key", type=int, required=True
    )
    subparser = add_command("catch-up", _catch_up, source_parser, mart_parser)
    subparser.add_argument(
        "runs", nargs="+", type=_parse_dated_run, metavar="KEY=YYYY-MM-DD"
    )
    subparser = add_command(
        "backfill", _backfill, source_parser, mart_parser, run_parser
    )
    subparser.add_argument("--first-month", **date_kwargs)
    subparser.add_argument("--last-month", **date_kwargs)
    add_command("fill-gaps", _fill_gaps, source_parser, mart_parser, run_parser)
    add_command("refresh", _refresh, source_parser, mart_parser).add_argument(
        "--new-only", action="store_true"
    )
    add_command("restate", _restate, source_parser, mart_parser)
    subparser = add_command("land-events", _land_events, source_parser)
    subparser.add_argument("--extracts", required=True)
    subparser.add_argument("--out", required=True)
    subparser = add_command("stream", _stream, source_parser)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--work-dir", required=True, help="folder of this job's tables and state"
    )
    subparser.add_argument(
        "--feeds", help="folder of feeds that jobs share; default WORK_DIR/feeds"
    )
    subparser = add_command("query", _query, source_parser)
    subparser.add_argument("name", choices=QUERIES, metavar="NAME")
    subparser.add_argument("--out", help="new folder for the result as Parquet")
    subparser.add_argument(
        "--work-dir", help="where a query that writes tables keeps them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        LoadFailedError,
        LoadRejectedWarning,
        MartError,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
