"""Command-line interface to list and run jobs, rebuild from CSV, or query the stored tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from statlas.jobs import handover
from statlas.jobs.importing import import_csv
from statlas.jobs.rebuild import rebuild
from statlas.jobs.registry import JOBS
from statlas.operators.profiling import table_shapes
from statlas.session import build_session
from statlas.sources.tables import write_table


def _rebuild(
    spark: SparkSession,
    survey_csv: str,
    indicator_csv: str,
    output_dir: str,
    by_header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Build all tables and analyses from two CSV files or directories, resuming any interrupted run."""
    warehouse = rebuild(
        spark,
        survey_csv,
        indicator_csv,
        output_dir,
        by_header=by_header,
        multi_line=multi_line,
    )
    return table_shapes({name: warehouse.table(name) for name in warehouse.names()})


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "rebuild": _rebuild,
    "import": import_csv,
    "assemble": handover.assemble,
    "load": handover.load,
    "load-csv": handover.load_csv,
    "report": handover.report,
    "sql": handover.sql,
    **JOBS,
}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a required parameter as a positional argument, or an optional one as an option.

    Optional keyword-only parameters are available only from Python, unless they default to False.
    """
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif default is False:
        subparser.add_argument(option, action="store_true")
    elif parameter.kind is not parameter.KEYWORD_ONLY:
        value_type = str if default is None else type(default)
        subparser.add_argument(
            option, type=value_type, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its parameters as arguments."""
    parser = argparse.ArgumentParser(
        prog="statlas", description="Country indicators and poverty surveys on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="also write the whole result to this new Parquet folder",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command_fn in COMMANDS.items():
        description = inspect.getdoc(command_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(command_fn).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command, master, num_rows, save_path = (
        args.pop(name) for name in ("command", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("statlas").setLevel(logging.INFO)
    result_df = COMMANDS[command](build_session(master), **args)
    if save_path:
        result_df = write_table(result_df, save_path, replace=False)
    if num_rows:
        result_df.show(num_rows)
