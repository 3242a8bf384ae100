"""Load, maintain and query a flight and airport-weather warehouse."""

from __future__ import annotations

import inspect
import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gatewind.models import queries as models
from gatewind.plans import schemas
from gatewind.plans.fact import backfill_month
from gatewind.plans.refresh import (
    FLOWS,
    register_unknown_airports,
    refresh_layers,
    refresh_warehouse,
)
from gatewind.plans.settings import Settings
from gatewind.plans.views import FLIGHTS_VIEW, publish_flights_view, publish_tables
from gatewind.plans.warehouse import Warehouse
from gatewind.plans.withdrawal import roll_back_loads
from gatewind.quality import queries as audits
from gatewind.reports import queries as reports
from gatewind.session import build_session, run_concurrently
from gatewind.sources.tables import scan_table


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every audit, report and model, by name."""
    return {
        name: query
        for module in (audits, reports, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
    }


def refresh(spark: SparkSession, given: Namespace) -> None:
    """Load new CSV files into every layer, creating the warehouse if it doesn't exist."""
    chosen = {option.name: getattr(given, option.name) for option in fields(Settings)}
    chosen = {name: value for name, value in chosen.items() if value}
    airports = scan_table(spark, schemas.AIRPORTS, given.airports)
    settings = Settings(**chosen) if chosen else None
    refresh_warehouse(
        spark, given.flights, given.weather, airports, given.root, settings
    )


def status(spark: SparkSession, given: Namespace) -> None:
    """Show each flow's marker and backlog, and each table's number of loads and rows."""
    warehouse = Warehouse.open(spark, given.root)
    for flow in FLOWS:
        waiting = flow.pending(warehouse)
        backlog = (
            f"has loads waiting, through {waiting.through}"
            if waiting
            else "is up to date"
        )
        print(
            f"{flow.name:32} {backlog}; marker {warehouse.markers.read(flow.name) or 'not set'}"
        )
    for table in map(warehouse.table, schemas.ALL_TABLES):
        print(
            f"{table.spec.name:32} {len(table.loads())} loads, {table.read().count()} rows"
        )


def backfill(spark: SparkSession, given: Namespace) -> None:
    """Rebuild one month of the fact table, to clear what corrections left stale."""
    backfill_month(Warehouse.open(spark, given.root), given.month)


def admit_airports(spark: SparkSession, given: Namespace) -> None:
    """Give keys to unknown airport codes, and let their flights into the fact table."""
    register_unknown_airports(Warehouse.open(spark, given.root))


def withdraw(spark: SparkSession, given: Namespace) -> None:
    """Take a wrong load of flights, of weather or of both back out of every layer."""
    roll_back_loads(Warehouse.open(spark, given.root), given.flights, given.weather)


def compact(spark: SparkSession, given: Namespace) -> None:
    """Fold each table's loads into one, and print the folders that are then no longer used."""
    warehouse = Warehouse.open(spark, given.root)
    refresh_layers(warehouse)
    tables = [warehouse.table(spec) for spec in schemas.ALL_TABLES]
    run_concurrently(spark, *(table.compact for table in tables))
    publish(spark, given)
    for table in tables:
        for folder in table.retired_folders():
            print(folder)


def publish(spark: SparkSession, given: Namespace) -> None:
    """Put the view, and each table under a name like mart_fact_departure, into the catalog."""
    warehouse = Warehouse.open(spark, given.root)
    publish_tables(warehouse)
    publish_flights_view(warehouse)


def report(spark: SparkSession, given: Namespace) -> None:
    """Run an audit, report or model on a warehouse or on a folder of input tables."""
    _write_or_show(available_reports()[given.name](spark, given.root), given.output)


def sql(spark: SparkSession, given: Namespace) -> None:
    """Run Spark SQL on the view, and on the tables under names like mart_fact_departure."""
    publish(spark, given)
    _write_or_show(spark.sql(given.statement), given.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gatewind", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.add_argument("root", help="the warehouse's folder")
        options.set_defaults(run=run)
        return options

    options = command(refresh)
    options.add_argument(
        "--flights", required=True, help="landing folder of flight files"
    )
    options.add_argument(
        "--weather", required=True, help="landing folder of weather files"
    )
    options.add_argument("--airports", required=True, help="Parquet table of airports")
    settings = options.add_argument_group(
        "settings, fixed when the warehouse is created"
    )
    for option in fields(Settings):
        action = "store_true" if isinstance(option.default, bool) else "store"
        settings.add_argument(f"--{option.name.replace('_', '-')}", action=action)
    command(status)
    command(backfill).add_argument("month", type=_month, help="like 2024-02")
    command(admit_airports)
    options = command(withdraw)
    for feed in ("flights", "weather"):
        options.add_argument(
            f"--{feed}", type=datetime.fromisoformat, help="the load's loaded_ts"
        )
    command(compact)
    command(publish)
    reporting = command(report)
    querying = command(sql)
    reporting.add_argument(
        "name", choices=available_reports(), metavar="name", help="%(choices)s"
    )
    querying.add_argument("statement", help=f"like 'SELECT * FROM {FLIGHTS_VIEW}'")
    for options in (reporting, querying):
        options.add_argument(
            "--output", help="new Parquet folder; without it, 20 rows are shown"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gatewind").setLevel(logging.INFO)
    try:
        given.run(SparkSession.getActiveSession() or build_session(), given)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"gatewind: {error}") from error


def _month(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ArgumentTypeError(f"{text!r} isn't a month like 2024-02")
    return text


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)
