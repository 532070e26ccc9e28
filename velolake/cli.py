"""The command line, for a scheduler to call: ``python -m velolake <command>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from velolake.catalog import get_named_queries
from velolake.plans import gate, gold, landing, loads, silver
from velolake.plans.refresh import refresh_lake
from velolake.session import build_session
from velolake.sources.extract import Extract
from velolake.sources.feeds import BIKE, WEATHER
from velolake.sources.warehouse import Warehouse
from velolake.streaming import layers

_OPTIONS = {
    "data": "folder of input tables",
    "lake": "root folder of the lake",
    "namespace": "namespace of the gold tables",
    "connector": "name of a Spark data source, such as jdbc or orc",
}


def ingest(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Land the polls of both feeds and record which runs are ready."""
    data = Extract(spark, given.data)
    return landing.ingest(data.polls(BIKE), data.polls(WEATHER), given.lake)


def rebuild_silver(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rebuild both silver tables from all of bronze."""
    return silver.rebuild_silver(spark, given.lake, given.clock)


def rebuild_gold(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rebuild and publish the star from all of silver."""
    return gold.compute_control_totals(
        gold.rebuild_gold(spark, given.lake, given.namespace, given.clock)
    )


def refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Land the polls, then rebuild silver and gold."""
    data = Extract(spark, given.data)
    polls = data.polls(BIKE), data.polls(WEATHER)
    return gold.compute_control_totals(
        refresh_lake(*polls, given.lake, given.namespace, given.clock)
    )


def gated_refresh(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Land the polls; rebuild silver and gold only if a run now has both feeds."""
    data = Extract(spark, given.data)
    polls = data.polls(BIKE), data.polls(WEATHER)
    return gate.run_gated_refresh(*polls, given.lake, given.namespace, given.clock)


def load(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rebuild the star over the live one and report what changed."""
    return loads.load_with_report(
        Warehouse(spark, given.lake, given.namespace), given.clock
    )


def catch_up(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Carry only newly landed files through silver into the star."""
    warehouse = Warehouse(spark, given.lake, given.namespace)
    layers.run_incremental_load(warehouse, given.clock)
    return gold.compute_control_totals(warehouse)


def export(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Replace the star's tables in another system, through a Spark connector."""
    warehouse = Warehouse(spark, given.lake, given.namespace)

    def options_of(table: str) -> dict[str, str]:
        return dict(
            option.replace("{table}", table).split("=", 1) for option in given.option
        )

    warehouse.export(given.connector, options_of)
    return gold.compute_control_totals(warehouse)


def query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    return get_named_queries()[given.name](spark, given.data)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, and ``list``."""
    parser = argparse.ArgumentParser(prog="velolake")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(job: Callable, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(f"--{option}", required=True, help=_OPTIONS[option])
        command.add_argument("--output", help="new Parquet folder for the whole result")
        return command

    add(ingest, "data", "lake")
    for stamping in (
        add(rebuild_silver, "lake"),
        add(rebuild_gold, "lake", "namespace"),
        add(refresh, "data", "lake", "namespace"),
        add(gated_refresh, "data", "lake", "namespace"),
        add(load, "lake", "namespace"),
        add(catch_up, "lake", "namespace"),
    ):
        stamping.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="audit time in ISO-8601 (default: now)",
        )
    add(export, "lake", "namespace", "connector").add_argument(
        "--option",
        action="append",
        required=True,
        metavar="KEY=VALUE",
        help="an option of the connector, in which {table} stands for the table's name",
    )
    add(query, "data").add_argument("name", choices=get_named_queries(), metavar="NAME")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with an error."""
    given = build_parser().parse_args(arguments)
    if given.command == "list":
        for name, function in get_named_queries().items():
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
        return
    result = given.job(SparkSession.getActiveSession() or build_session(), given)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(50, truncate=40)
