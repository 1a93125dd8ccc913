"""Run a job over a data directory, or maintain a warehouse."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from ratetide.jobs import Job, all_jobs
from ratetide.plans.loading.upkeep import compact
from ratetide.plans.reporting.deployment import export_from_view, populate_tables
from ratetide.session import build_session
from ratetide.sources import catalog
from ratetide.sources.warehouse import Warehouse


def _get_optional_params(target: Callable) -> dict[str, tuple[type, object]]:
    """The type and the default of each optional parameter of a function or a dataclass."""
    types = typing.get_type_hints(target)
    parameters = inspect.signature(target).parameters
    return {
        name: (types[name], parameter.default)
        for name, parameter in parameters.items()
        if parameter.default is not parameter.empty
    }


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Offer each optional parameter as ``--name``, and a dataclass as one option per field."""
    for name, (hint, default) in _get_optional_params(target).items():
        if dataclasses.is_dataclass(hint):
            _add_options(parser, hint)
            continue
        # A scheduled run reports on the day on which it runs.
        if name == "report_date" and default:
            default = date.today()
        kind = next(iter(typing.get_args(hint)), hint)
        if kind is bool:
            reading = {"action": argparse.BooleanOptionalAction}
        else:
            reading = {
                "type": date.fromisoformat if kind is date else kind,
                "nargs": "+" if typing.get_origin(hint) is Sequence else None,
            }
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **reading
        )


def _get_option_values(
    target: Callable, arguments: argparse.Namespace
) -> dict[str, object]:
    """The values that the command line gives to the options of ``target``."""
    values = {}
    for name, (hint, _) in _get_optional_params(target).items():
        is_group = dataclasses.is_dataclass(hint)
        values[name] = (
            hint(**_get_option_values(hint, arguments))
            if is_group
            else getattr(arguments, name)
        )
    return values


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = arguments.job(
        spark, arguments.data_dir, **_get_option_values(arguments.job, arguments)
    )
    if arguments.output:
        result.write.options(header=True, escape='"').save(
            arguments.output, arguments.format
        )
    else:
        result.show(arguments.show, truncate=False)


def _compact(spark: SparkSession, root: str) -> None:
    """Merge the files of a warehouse's currencies, rates and metrics, where they have piled up."""
    compact(Warehouse(spark, root))


def _deploy(
    spark: SparkSession, root: str, database: str, start_from: str | None = None
) -> None:
    """Offer a warehouse's tables and the report views in a SQL database.

    The tables can first be filled from those of a data directory.
    """
    warehouse = Warehouse(spark, root)
    if start_from:
        populate_tables(warehouse, start_from)
    catalog.deploy(warehouse, database)


def _sql(
    spark: SparkSession,
    root: str,
    database: str,
    statement: str,
    report_date: date | None = None,
    show: int = 20,
) -> None:
    """Attach a deployment, and print the result of a statement about its tables and views."""
    catalog.attach(Warehouse(spark, root), database, report_date)
    spark.sql(statement).show(show, truncate=False)


def _export(
    spark: SparkSession,
    root: str,
    database: str,
    report_date: date | None = None,
    exports: str | None = None,
) -> None:
    """Attach a deployment, and replace the exported report with its report view."""
    export_from_view(Warehouse(spark, root, exports=exports), database, report_date)


def _rollback(spark: SparkSession, root: str, database: str) -> None:
    """Take the tables and views out of a SQL database for good. The data stays."""
    catalog.rollback(Warehouse(spark, root), database)


def _get_required_params(command: Callable) -> list[str]:
    return [
        name
        for name in inspect.signature(command).parameters
        if name not in _get_optional_params(command)
    ]


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    given = (
        getattr(arguments, name) for name in _get_required_params(arguments.command)[1:]
    )
    arguments.command(spark, *given, **_get_option_values(arguments.command, arguments))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratetide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; it takes precedence over the recommended ones",
    )
    commands = parser.add_subparsers(metavar="command", required=True)

    def add_command(name: str, documented: Job) -> argparse.ArgumentParser:
        text = inspect.getdoc(documented)
        return commands.add_parser(name, help=text.partition("\n")[0], description=text)

    for name, job in all_jobs().items():
        command = add_command(name, job)
        command.add_argument(
            "data_dir", help="folder of the input tables, or a warehouse's root"
        )
        command.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        _add_options(command, job)
        command.set_defaults(run=_run_job, job=job)

    for run in (_compact, _deploy, _sql, _export, _rollback):
        command = add_command(run.__name__.removeprefix("_"), run)
        for argument in _get_required_params(run)[1:]:
            command.add_argument(argument)
        _add_options(command, run)
        command.set_defaults(run=_run_command, command=run)
    return parser


def main(command_line: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(command_line)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratetide").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    arguments.run(build_session(arguments.master, settings), arguments)
