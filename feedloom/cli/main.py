"""CLI argument parsing and command dispatch."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from feedloom.cli import streams, tables
from feedloom.cli.rules import add_rule_options, rules_from_options
from feedloom.jobs.event_files import read_event_files
from feedloom.jobs.publishing import publish_feed
from feedloom.plans.catalog import AREAS, get_all_queries, get_area_queries
from feedloom.session import build_session, build_local_session
from feedloom.sources.folders import write_table
from feedloom.sources.topics import read_messages
from feedloom.streaming.timeliness import EventTimeTolerance


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n\n".join(
                f"{area}\n{_format_summaries(get_area_queries(area))}" for area in AREAS
            )
        )
        return
    options.run(build_local_session() if options.local else build_session(), options)


def run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the feed from stored messages and write it to a new directory as JSON Lines."""
    messages = read_messages(spark, options.input, options.format)
    publish_feed(messages, options.output, rules_from_options(options))


def run_lines(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert a directory of tab-separated event files into the event_lines input table."""
    write_table(read_event_files(spark, options.input), options.output)


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query against a directory of input tables."""
    query = get_all_queries()[options.name]
    if options.history and "history" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} does not read interactions: leave out --history"
        )
    query_kwargs = {"history": options.history} if options.history else {}
    result = query(spark, options.tables, **query_kwargs)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedloom")
    parser.add_argument(
        "--local", action="store_true", help="use a small session on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, jobs: Mapping[str, Callable] | None = None
    ):
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
            epilog=f"jobs:\n{_format_summaries(jobs)}" if jobs else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if jobs:
            subparser.add_argument("job", choices=list(jobs), metavar="job")
        return subparser

    batch = add_command("batch", run_batch)
    batch.add_argument("input", help="a table of messages, or a folder of text files")
    batch.add_argument("output", help="a folder that does not exist yet")
    batch.add_argument("--format", choices=["parquet", "text"], default="parquet")
    add_rule_options(batch)

    lines = add_command("lines", run_lines)
    lines.add_argument("input", help="a folder of text files")
    lines.add_argument("output", help="a folder that does not exist yet")

    stream = add_command("stream", streams.run_feed)
    live = add_command("live", streams.run_live_job, streams.JOBS)
    for command in (stream, live):
        command.add_argument("properties", help="the feed's properties file")
        command.add_argument(
            "--drain", action="store_true", help="end once the input is used up"
        )
    live.add_argument("output", help="a folder for the job's output/ and checkpoint/")
    live.add_argument(
        "--tables", help="the folder of job_posts and applications, where needed"
    )
    live.add_argument(
        "--disorder",
        type=int,
        default=EventTimeTolerance.disorder,
        help="for jobs with a watermark: the seconds by which a partition may be out of order",
    )

    stop = add_command("stop", streams.run_stop)
    stop.add_argument("checkpoint", help="the checkpoint folder of the running job")

    update = add_command("update", tables.run_update, tables.UPDATES)
    update.add_argument("table", help="the folder of the table to create or update")
    update.add_argument(
        "tables", help="the folder of the input tables with the new rows"
    )
    add_rule_options(update)

    export = add_command("export", tables.run_export)
    export.add_argument("kind", choices=list(tables.EXPORTS))
    export.add_argument("table", help="the folder of the stored table")
    export.add_argument("output", help="a folder that does not exist yet")

    erase = add_command("erase", tables.run_erase)
    erase.add_argument("kind", choices=list(tables.ERASABLE_TABLES))
    erase.add_argument("table", help="the folder of the stored table")
    erase.add_argument("tables", help="the folder of the input table erasure_requests")

    tend = add_command("tend", tables.run_tend)
    tend.add_argument(
        "table", help="the folder of the landing store, whose job must be stopped"
    )
    tend.add_argument("tables", help="the folder of the input table offset_commits")
    tend.add_argument(
        "first_recent", type=date.fromisoformat, help="the first day kept anyway"
    )
    tend.add_argument("group", help="the consumer group whose unread days are kept")

    unused = add_command("unused", tables.run_unused)
    unused.add_argument("table", help="the folder of the stored table")

    query = add_command("query", run_query)
    query.add_argument(
        "name", choices=list(get_all_queries()), metavar="name", help="see: list"
    )
    query.add_argument("tables", help="the folder of the input tables")
    query.add_argument(
        "--history", help="read an exported history instead of the archived feed"
    )
    query.add_argument(
        "--output", help="write a new Parquet table instead of showing some rows"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("``", "")


def _format_summaries(functions: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"  {name:28}{_docstring_summary(func)}" for name, func in functions.items()
    )
