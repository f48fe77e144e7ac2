"""Rebuild tables, histories and ledgers from create/update change logs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chronoledger.catalog import QUERIES, requires_output_dir
from chronoledger.domains import DOMAINS
from chronoledger.incremental.merging import (
    list_merged_tables,
    list_plain_tables,
    read_merged,
)
from chronoledger.incremental.repair import repair_history
from chronoledger.jobs.any_domain import run_any_domain
from chronoledger.jobs.runner import JOBS, WAREHOUSE_MODES, run_job, run_warehouse
from chronoledger.raw.event_files import load_event_files
from chronoledger.raw.typed import with_widened_types
from chronoledger.sources.json_logs import read_json_log, read_raw_files
from chronoledger.sources.scratch import scratch_scope
from chronoledger.sources.store import TableStore
from chronoledger.sources.tables import read_logs, write_table
from chronoledger.streaming.customers import publish_owners
from chronoledger.streaming.streams import STREAMS, build_stream_writer


def _session() -> SparkSession:
    return SparkSession.builder.appName("chronoledger").getOrCreate()


def _preview(store: TableStore, table_names: Sequence[str], num_rows: int = 20) -> None:
    for name in table_names:
        print(name)
        df = (
            read_merged(store, name)
            if name in list_merged_tables(store)
            else store.read(name)
        )
        with_widened_types(df).show(num_rows, truncate=False)


def _run_job(args: argparse.Namespace) -> None:
    options = {"infer_schema": not args.declared_only, "json_lines": args.json_lines}
    store = args.runner(_session(), args.name, args.root, args.output, **options)
    if args.show:
        _preview(store, store.tables)


def _run_folders(args: argparse.Namespace) -> None:
    run_any_domain(_session(), args.root, args.folders, args.output, args.numbered)


def _load_files(args: argparse.Namespace) -> None:
    load_event_files(_session(), args.root, args.output, args.numbered)


def _convert(args: argparse.Namespace) -> None:
    spark = _session()
    if args.raw:
        write_table(read_raw_files(spark, args.root), args.data_dir, "log_files")
        return
    for domain in DOMAINS:
        log = read_json_log(spark, args.root, domain, json_lines=args.json_lines)
        write_table(log.rows, args.data_dir, domain.table)


@scratch_scope()
def _run_query(args: argparse.Namespace) -> None:
    spark, query = _session(), QUERIES[args.name]
    options = {"output_dir": args.output} if requires_output_dir(query) else {}
    result_df = query(spark, args.data_dir, **options)
    if args.output:
        TableStore(spark, f"{args.output}/results").publish({args.name: result_df})
    else:
        result_df.show(truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    store = TableStore(_session(), args.output)
    if args.name == "activities":
        publish_owners(store, read_logs(store.spark, args.data_dir))
    writer = build_stream_writer(args.name, args.data_dir, store, args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _repair(args: argparse.Namespace) -> None:
    corrections_df = repair_history(TableStore(_session(), args.store), args.table)
    print(f"Corrected {corrections_df.count()} versions")


def _show(args: argparse.Namespace) -> None:
    store = TableStore(_session(), args.store)
    _preview(
        store,
        args.tables or list_plain_tables(store) + list_merged_tables(store),
        args.rows,
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(QUERIES.items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chronoledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, runner, choices, help_text in (
        (
            "warehouse",
            run_warehouse,
            WAREHOUSE_MODES,
            "run discovery and a type 1 or 2 rebuild",
        ),
        ("job", run_job, JOBS, "run one job on JSON logs"),
    ):
        job = commands.add_parser(name, help=help_text)
        job.add_argument("name", choices=choices)
        job.add_argument(
            "root", help="the folder with a folder of JSON events for each domain"
        )
        job.add_argument("output", help="where to publish the tables")
        job.add_argument(
            "--declared-only", action="store_true", help="ignore undeclared fields"
        )
        job.add_argument(
            "--json-lines", action="store_true", help="split large files by line"
        )
        job.add_argument(
            "--show", action="store_true", help="print the start of each table"
        )
        job.set_defaults(action=_run_job, runner=runner)

    folders = commands.add_parser(
        "folders", help="rebuild any folders, with nothing declared"
    )
    load = commands.add_parser(
        "load", help="split files of many events into a table of events"
    )
    for command, action in ((folders, _run_folders), (load, _load_files)):
        command.add_argument(
            "root", help="the folder that holds the folders of JSON files"
        )
        command.add_argument("output", help="where to publish the tables")
        command.add_argument(
            "--numbered", action="store_true", help="file names start with a seq"
        )
        command.set_defaults(action=action)
    folders.add_argument("folders", nargs="+", metavar="FOLDER")

    convert = commands.add_parser(
        "convert", help="turn JSON logs into tables for the queries"
    )
    convert.add_argument(
        "root", help="the folder with a folder of JSON events for each domain"
    )
    convert.add_argument("data_dir", help="the folder in which to make the tables")
    convert.add_argument(
        "--json-lines", action="store_true", help="split large files by line"
    )
    convert.add_argument(
        "--raw", action="store_true", help="keep the files unparsed, as log_files"
    )
    convert.set_defaults(action=_convert)

    query = commands.add_parser("query", help="run one query on Parquet tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--output", help="publish here instead of printing the first rows"
    )
    query.set_defaults(action=_run_query)

    stream = commands.add_parser(
        "stream", help="keep tables live as input files arrive"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("data_dir", help="the folder of growing input tables")
    stream.add_argument(
        "output", help="where the tables and the stream's progress are kept"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(action=_run_stream)

    repair = commands.add_parser(
        "repair", help="correct the intervals of a published history"
    )
    repair.add_argument("store")
    repair.add_argument("table")
    repair.set_defaults(action=_repair)

    show = commands.add_parser("show", help="print the start of published tables")
    show.add_argument("store")
    show.add_argument("tables", nargs="*")
    show.add_argument("--rows", type=int, default=20)
    show.set_defaults(action=_show)

    commands.add_parser("list", help="describe the queries").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, validating its arguments before Spark starts."""
    args = _build_parser().parse_args(argv)
    args.action(args)
