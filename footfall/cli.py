"""Command-line interface. Cluster settings come from ``spark-submit`` or the Spark configuration, never from here."""

import argparse
import inspect
import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import DAY, HOUR
from footfall.jobs.event_logs import LONG_GAP_SECONDS, run_aggregate_sessions
from footfall.jobs.session_report import load_events, run_session_report, session_report
from footfall.operators.gaps import aggregate_sessions
from footfall.plans.catalog import QUERIES
from footfall.schema import DEFAULT_GAP, DEFAULT_TOP_N
from footfall.sources.csv_events import check_exports
from footfall.sources.events import usable_events
from footfall.sources.files import require_disjoint_paths

PREVIEW_ROWS = 50
PREVIEW_WIDTH = 40

_QUERY_OPTIONS = ("folder", "cutoff", "gap", "top_n", "single_file")
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": HOUR, "day": DAY}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def duration(text: str) -> int:
    """Parse a duration such as ``300``, ``5m`` or ``5 minutes`` into seconds."""
    if match := re.fullmatch(r"(\d+) *([a-z]*)", text.strip()):
        for unit, seconds in _UNIT_SECONDS.items():
            if f"{unit}s".startswith(match[2]):
                return int(match[1]) * seconds
    raise argparse.ArgumentTypeError(
        f"expected a duration such as 300, 5m or '2 hours', got {text!r}"
    )


def positive_number(text: str) -> int:
    """Parse a positive integer."""
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number from 1 upwards, got {text!r}"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall",
        description="Clickstream sessions and time-spent reports.",
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_csv_job(name: str, summary: str, gap: int) -> argparse.ArgumentParser:
        job = commands.add_parser(name, help=summary, description=summary)
        job.add_argument("input", help="CSV file, or folder of CSV files, with events")
        job.add_argument(
            "output",
            nargs="?",
            help="folder for the CSV results; without it, a preview is printed",
        )
        job.add_argument(
            "--gap",
            type=duration,
            default=gap,
            help=f"longest pause in a session (default: {gap}s)",
        )
        job.add_argument(
            "--single-file",
            action="store_true",
            help="write one file per result; for small inputs",
        )
        return job

    report = add_csv_job(
        "report",
        "label events with gap and product sessions, and report time spent",
        DEFAULT_GAP,
    )
    report.add_argument(
        "--top-n",
        type=positive_number,
        default=DEFAULT_TOP_N,
        help="product ranks per category",
    )
    report.add_argument(
        "--numbering",
        choices=["keyed", "global"],
        default="keyed",
        help="form of gap session ids",
    )
    report.add_argument(
        "--approximate-median",
        action="store_true",
        help="estimate the median from a bounded summary",
    )
    report.set_defaults(run=_run_report_command)
    add_csv_job(
        "label",
        "label events with opaque session ids and session bounds",
        LONG_GAP_SECONDS,
    ).set_defaults(run=_run_label_command)

    check = commands.add_parser(
        "check", help="count the lines of each CSV file that would be loaded or skipped"
    )
    check.add_argument("input", help="CSV file, or folder of CSV files, with events")
    check.set_defaults(run=_run_check_command)

    query = commands.add_parser(
        "query", help="run a named query over a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    query.add_argument(
        "output",
        nargs="?",
        help="new Parquet folder for the result; without it, a preview is shown",
    )
    query.add_argument(
        "--folder",
        help="where the query keeps its export, tables or progress, if it has any",
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for a model, the first day it may not learn from",
    )
    query.add_argument("--gap", type=duration, help="longest pause in a session")
    query.add_argument(
        "--top-n", type=positive_number, help="product ranks per category"
    )
    query.add_argument(
        "--single-file",
        action="store_const",
        const=True,
        help="write the export as one CSV file",
    )
    query.set_defaults(run=_run_query_command)

    commands.add_parser("list", help="list the named queries").set_defaults(
        run=_run_list_command
    )
    return parser


def _run_report_command(options: argparse.Namespace) -> None:
    settings = (
        options.gap,
        options.top_n,
        options.numbering,
        not options.approximate_median,
    )
    if options.output:
        run_session_report(
            _get_spark_session(),
            options.input,
            options.output,
            *settings,
            options.single_file,
        )
    else:
        _preview_tables(
            session_report(load_events(_get_spark_session(), options.input), *settings)
        )


def _run_label_command(options: argparse.Namespace) -> None:
    if options.output:
        run_aggregate_sessions(
            _get_spark_session(),
            options.input,
            options.output,
            options.gap,
            options.single_file,
        )
    else:
        events = usable_events(load_events(_get_spark_session(), options.input))
        _preview_tables(
            {"labelled events": aggregate_sessions(events, gap=options.gap)}
        )


def _run_check_command(options: argparse.Namespace) -> None:
    file_stats = check_exports(_get_spark_session(), options.input)
    skipped = (
        file_stats.bad_header
        + file_stats.blank
        + file_stats.malformed
        + file_stats.bad_time
    )
    _preview_tables(
        {
            "files with the most skipped lines": file_stats.orderBy(
                skipped.desc()
            ).drop("file_path")
        }
    )


def _run_query_command(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    kwargs = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := sorted(
        kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{options.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    if options.folder:
        require_disjoint_paths(_get_spark_session(), options.data_dir, options.folder)
    result = query(_get_spark_session(), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _preview_tables({options.name: result})


def _run_list_command(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    lines = [
        f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in QUERIES.items()
    ]
    print("".join(lines), end="")


def _preview_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        df.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("footfall").getOrCreate()
