"""Command-line interface. Run with ``python -m setwright``, or pass ``__main__.py`` to ``spark-submit`` on a cluster."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from setwright import jobs
from setwright.deployment import create_session_builder
from setwright.errors import InputError, VerificationError
from setwright.operators.bloom import DEFAULT_SIZE_BITS
from setwright.operators.cells import (
    bare_names,
    qualified_names,
    shortest_names,
    unpivot_cells,
)
from setwright.plans.bloom import keep_filters
from setwright.plans.profiling import write_inclusion_report
from setwright.plans.uploads import recover_records
from setwright.sources.csv_folder import read_csv_folder
from setwright.sources.uploads import Dialect, read_records
from setwright.storage.workspace import Workspace, logger

NAMING_STRATEGIES = {
    "bare": bare_names,
    "shortest": shortest_names,
    "qualified": qualified_names,
}


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    builder = create_session_builder(arguments.command)
    if arguments.cores:
        builder = builder.master(f"local[{arguments.cores}]")
    if arguments.partitions:
        builder = builder.config("spark.sql.shuffle.partitions", arguments.partitions)
    return builder.getOrCreate()


def _open_workspace(arguments: argparse.Namespace, job_name: str) -> Workspace:
    workspace = Workspace(_create_session(arguments), job_name, arguments.output)
    logger.info("%s writes to %s", job_name, workspace.root)
    return workspace


def _run_profile(arguments: argparse.Namespace) -> None:
    workspace = _open_workspace(arguments, "profile")
    cells = unpivot_cells(
        read_csv_folder(workspace.spark, arguments.folder),
        NAMING_STRATEGIES[arguments.names],
    )
    report_df = write_inclusion_report(
        cells.without_nulls() if arguments.ignore_nulls else cells.nulls_as_text(),
        workspace,
    )
    for row in report_df.orderBy("line_no").toLocalIterator():
        print(row.report_line)


def _run_recover(arguments: argparse.Namespace) -> None:
    dialect = Dialect(
        has_header=arguments.header,
        charset_name=arguments.charset,
        sep_char=arguments.separator,
        quote_char=arguments.quote,
        escape_char=arguments.escape,
        trim_leading=arguments.trim_leading,
        strict_quotes=arguments.strict_quotes,
    )
    workspace = _open_workspace(arguments, "recover")
    results_df = recover_records(
        read_records(workspace.spark, arguments.path, dialect, arguments.multi_line),
        workspace,
    )
    results_df.groupBy("status").count().orderBy("status").show()


def _run_maintain_filters(arguments: argparse.Namespace) -> None:
    workspace = _open_workspace(arguments, "filters")
    stats_df = keep_filters(
        workspace, arguments.data_dir, arguments.size_bits, arguments.start_from
    )
    workspace.write("answer", stats_df).orderBy("feed").show()


def _run_job(arguments: argparse.Namespace) -> None:
    job = jobs.discover_jobs()[arguments.job]
    options = jobs.parse_options(job, arguments.option)
    workspace = _open_workspace(arguments, arguments.job)
    if jobs.takes_output_dir(job):
        options["output_dir"] = workspace.root
    workspace.write(
        "answer", job(workspace.spark, arguments.data_dir, **options)
    ).show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs.discover_jobs().items():
        print(f"{name:28} {jobs.summary(job)}")
        if options := jobs.option_names(job):
            print(f"{'':28} Options: {', '.join(options)}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="output folder (default: a new one under spark.checkpoint.dir)"
    )
    common.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    common.add_argument("--partitions", type=int, help="number of shuffle partitions")

    parser = argparse.ArgumentParser(
        prog="setwright", description="Set-oriented data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    profile_parser = subparsers.add_parser(
        "profile",
        parents=[common],
        help="find the inclusion dependencies in a CSV folder",
    )
    profile_parser.add_argument(
        "folder", help="a folder of semicolon-separated *.csv files with headers"
    )
    profile_parser.add_argument(
        "--names",
        choices=NAMING_STRATEGIES,
        default="bare",
        help="bare names pool columns of the same name",
    )
    profile_parser.add_argument(
        "--ignore-nulls", action="store_true", help="do not count null as a value"
    )
    profile_parser.set_defaults(action=_run_profile)

    recover_parser = subparsers.add_parser(
        "recover", parents=[common], help="solve delimited files of hint puzzles"
    )
    recover_parser.add_argument("path", help="a file, a folder or a glob pattern")
    recover_parser.add_argument(
        "--header", action=argparse.BooleanOptionalAction, default=Dialect.has_header
    )
    recover_parser.add_argument("--charset", default=Dialect.charset_name)
    recover_parser.add_argument("--separator", default=Dialect.sep_char)
    recover_parser.add_argument("--quote", default=Dialect.quote_char)
    recover_parser.add_argument("--escape", default=Dialect.escape_char)
    recover_parser.add_argument(
        "--trim-leading",
        action=argparse.BooleanOptionalAction,
        default=Dialect.trim_leading,
    )
    recover_parser.add_argument(
        "--strict-quotes", action="store_true", help="ignore all text outside quotes"
    )
    recover_parser.add_argument(
        "--multi-line",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether quoted fields may hold line breaks; if not, files of any size are read in parallel",
    )
    recover_parser.set_defaults(action=_run_recover)

    filters_parser = subparsers.add_parser(
        "filters", parents=[common], help="add new bit sets to each feed's Bloom filter"
    )
    filters_parser.add_argument("data_dir", help="the folder of the Parquet tables")
    filters_parser.add_argument(
        "--size-bits", type=int, default=DEFAULT_SIZE_BITS, help="default: %(default)s"
    )
    filters_parser.add_argument(
        "--start-from",
        action="append",
        default=[],
        metavar="FOLDER",
        help="the 'filters' of another run; repeatable",
    )
    filters_parser.set_defaults(action=_run_maintain_filters)

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a job and write what it returns to 'answer'"
    )
    run_parser.add_argument("job", choices=jobs.discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of the Parquet tables")
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="as 'jobs' lists; repeatable",
    )
    run_parser.set_defaults(action=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (InputError, VerificationError, AnalysisException) as error:
        print(f"setwright: {error}", file=sys.stderr)
        return 1
    return 0
