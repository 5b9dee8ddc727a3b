"""Command-line interface. Run ``python -m wardlens --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlens.plans.analysis.report import render_markdown_report
from wardlens.plans.catalog import QUERIES
from wardlens.plans.cohort.exclusions import select_cohort_with_exclusions
from wardlens.plans.cohort.study import Study
from wardlens.plans.ingest.lab_feed import load_lab_feed
from wardlens.plans.ingest.snapshot import run_sql_query
from wardlens.session import build_session
from wardlens.sources.store import Store
from wardlens.sources.tables import read_tables, table_path
from wardlens.streaming import exposure, infection, oxygen, ventilation
from wardlens.streaming.feeds import read_feed

# Job name -> (function that starts the query, streaming source tables, static source tables).
STREAMS = {
    "gas_panels": (oxygen.track_gas_panels, ["labevents"], []),
    "first_day_exposure": (
        exposure.track_first_day_exposure,
        ["labevents"],
        ["icustays"],
    ),
    "daily_po2": (oxygen.track_daily_po2, ["labevents"], []),
    "ventilation_episodes": (
        ventilation.track_ventilation_episodes,
        ["therapyevents"],
        [],
    ),
    "infection_signals": (
        infection.track_infection_signals,
        ["microbiologyevents", "prescriptions"],
        [],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    arguments.action(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlens", description="Cohort selection and outcome analysis on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--out", required=True, help="the folder of the stored tables"
        )
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    run_parser.add_argument(
        "--exclusions",
        help="a text file of patient ids, for the queries that take an exclusion file",
    )
    exclude_parser = add_command("exclude", _exclude)
    exclude_parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet"
    )
    exclude_parser.add_argument("path", help="a text file with one patient id per line")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "data_dir", help="the folder in whose <table>.parquet subfolders files arrive"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    load_parser = add_command("load-labs", _load_labs)
    load_parser.add_argument("path", help="a CSV file, or a folder of them")
    load_parser.add_argument(
        "--crlf", action="store_true", help="records end with CR LF"
    )
    add_command("sql", _sql).add_argument("text")
    add_command("report", _report)
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a query and store its result."""
    query = QUERIES[arguments.query]
    parameters = inspect.signature(query).parameters
    options = {"exclusion_file": arguments.exclusions} if arguments.exclusions else {}
    if not options.keys() <= parameters.keys():
        raise SystemExit(f"{arguments.query} takes no exclusion file")
    if "out_dir" in parameters:
        result_df = query(spark, arguments.data_dir, arguments.out, **options)
    else:
        result_df = Store(spark, arguments.out).replace(
            arguments.query, query(spark, arguments.data_dir)
        )
    result_df.show(arguments.rows, truncate=False)


def _exclude(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Select the shock cohort under a hand-kept exclusion file, and show what each entry did."""
    study = Study.from_folder(spark, arguments.data_dir)
    store = Store(spark, arguments.out)
    select_cohort_with_exclusions(study, store, arguments.path).show(
        arguments.rows, truncate=False
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Bring a streamed table up to date, resuming where the last run stopped."""
    start_query, streaming_tables, static_tables = STREAMS[arguments.job]
    streaming_dfs = [
        read_feed(spark, name, table_path(arguments.data_dir, name))
        for name in streaming_tables
    ]
    static_dfs = read_tables(spark, arguments.data_dir, *static_tables)
    start_query(
        *streaming_dfs, *static_dfs, Store(spark, arguments.out), arguments.every
    ).awaitTermination()


def _load_labs(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load laboratory results from CSV."""
    results_df = load_lab_feed(
        Store(spark, arguments.out), arguments.path, "\r\n" if arguments.crlf else "\n"
    )
    print(f"{results_df.count()} results are stored")


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run SQL on the stored tables, by name."""
    run_sql_query(Store(spark, arguments.out), arguments.text).show(
        arguments.rows, truncate=False
    )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the manuscript tables of a finished study as Markdown."""
    print(render_markdown_report(Store(spark, arguments.out)))
