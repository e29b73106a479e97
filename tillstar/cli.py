"""Command-line interface. Run `python -m tillstar --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.analysis import jobs as analysis_jobs
from tillstar.plans.loading import jobs as loading_jobs
from tillstar.plans.loading.archive import get_active_lots, reconcile_sales, retract_lot
from tillstar.plans.loading.backlog import load_files
from tillstar.plans.loading.refresh import refresh
from tillstar.plans.loading.resumable import ResumableLoad
from tillstar.plans.loading.strict import load_strict
from tillstar.plans.loading.to_database import load_into_database, migrate
from tillstar.plans.models import jobs as model_jobs
from tillstar.plans.quality import jobs as quality_jobs
from tillstar.plans.quality.tables import describe_tables
from tillstar.plans.reporting import jobs as reporting_jobs
from tillstar.plans.reporting.publishing import (
    create_report_views,
    export_wide_sales,
    publish_reports,
)
from tillstar.schema import SALES, TABLES, TableSpec
from tillstar.session import build_session
from tillstar.sources.csv_feeds import CsvFiles, Source
from tillstar.sources.database import Database
from tillstar.sources.dataset import Dataset, open_star_schema
from tillstar.sources.files import Location
from tillstar.sources.published import PublishedStarSchema
from tillstar.sources.tables import BY_DAY, BY_MONTH
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import jobs as streaming_jobs
from tillstar.streaming.live import read_feed_stream
from tillstar.streaming.upserts import StreamingUpsert

Job = Callable[[SparkSession, str], DataFrame]

_FEEDS = {spec.feed: spec for spec in TABLES}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of every `jobs` module, keyed by name."""
    modules = (
        loading_jobs,
        quality_jobs,
        reporting_jobs,
        analysis_jobs,
        model_jobs,
        streaming_jobs,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _resolve_source(spark: SparkSession, path: str, args: argparse.Namespace) -> Source:
    return (
        spark.read.parquet(path)
        if path.rstrip("/").endswith(".parquet")
        else CsvFiles(path, args.multi_line)
    )


def _resolve_sources(
    spark: SparkSession, args: argparse.Namespace
) -> dict[TableSpec, Source]:
    paths = {spec: getattr(args, feed) for feed, spec in _FEEDS.items()}
    return {
        spec: _resolve_source(spark, path, args) for spec, path in paths.items() if path
    }


def _init(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(
        spark, args.warehouse, BY_MONTH if args.by_month else BY_DAY, args.buckets
    )
    warehouse.create(Dataset(spark, args.extracts) if args.extracts else None)
    return describe_tables(warehouse)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh(Warehouse(spark, args.warehouse), _resolve_sources(spark, args))


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    properties = (
        json.loads(Location(spark, args.properties).read_text())
        if args.properties
        else {}
    )
    database = Database(spark, args.url, properties)
    audit_root = Location(spark, args.audit)
    if args.stored:
        migrate(database, open_star_schema(spark, args.stored), audit_root)
    database.create()
    if sources := _resolve_sources(spark, args):
        load_into_database(database, sources, audit_root)


def _retract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    spec = _FEEDS[args.feed]
    return retract_lot(
        Warehouse(spark, args.warehouse),
        spec,
        open_star_schema(spark, args.opening).read(spec),
        args.lot,
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    opening_star = open_star_schema(spark, args.opening)
    archived_df = warehouse.audit(SALES).read_archived(
        get_active_lots(warehouse, SALES)
    )
    return reconcile_sales(
        opening_star.sales, archived_df, warehouse.sales, Location(spark, args.folder)
    ).months


def _load_strict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_strict(
        Warehouse(spark, args.warehouse),
        _FEEDS[args.feed],
        _resolve_source(spark, args.path, args),
    )


def _load_resumable(spark: SparkSession, args: argparse.Namespace) -> None:
    load = ResumableLoad(
        Warehouse(spark, args.warehouse), _FEEDS[args.feed], args.lots_per_step
    )
    for progress in load.steps(_resolve_source(spark, args.path, args)):
        print(f"lots {progress.lots}: {progress.reached}")


def _load_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_files(
        Warehouse(spark, args.warehouse),
        _FEEDS[args.feed],
        CsvFiles(args.path, args.multi_line),
    ).files


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    spec = _FEEDS[args.feed]
    feed_df = read_feed_stream(spark, args.inbox, spec)
    StreamingUpsert(Warehouse(spark, args.warehouse), spec).start(
        feed_df, every=args.every
    ).awaitTermination()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    star = open_star_schema(spark, args.data).snapshot()
    output_dir = Location(spark, args.folder)
    print(publish_reports(star, output_dir / "reports").uri)
    if args.tables:
        PublishedStarSchema(output_dir / "tables").replace_with(star)
    if args.wide_sales:
        export_wide_sales(star, output_dir / "wide_sales")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_jobs()[args.job](spark, args.data)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    create_report_views(open_star_schema(spark, args.data))
    return spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Load and analyse retail sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows")

    def add_command(
        name: str, handler: Callable, help_text: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        return subparser

    init_parser = add_command(
        "init", _init, "create the tables that are absent", "warehouse"
    )
    init_parser.add_argument(
        "--extracts", help="fill them from this folder of Parquet extracts"
    )
    init_parser.add_argument(
        "--by-month",
        action="store_true",
        help="partition few sales by month instead of by day",
    )
    init_parser.add_argument(
        "--buckets",
        type=int,
        default=16,
        help="split customers and products into so many parts",
    )

    load_parser = add_command(
        "load", _load, "load any of the five feeds, dimensions first", "warehouse"
    )
    database_parser = add_command(
        "load-database",
        _load_database,
        "the same into a SQL database, over JDBC",
        "url",
        "audit",
    )
    database_parser.add_argument(
        "--properties",
        metavar="FILE",
        help="a JSON object with the login and other JDBC settings",
    )
    database_parser.add_argument(
        "--stored",
        metavar="DATA",
        help="fill absent tables from this warehouse or folder",
    )
    for subparser, feed in product((load_parser, database_parser), _FEEDS):
        subparser.add_argument(
            f"--{feed}",
            metavar="PATH",
            help="a CSV file or folder, or a .parquet table",
        )

    strict_parser = add_command(
        "load-strict",
        _load_strict,
        "load each lot whole or not at all",
        "warehouse",
        "path",
    )
    resumable_parser = add_command(
        "load-resumable",
        _load_resumable,
        "load in steps, or resume",
        "warehouse",
        "path",
    )
    resumable_parser.add_argument("--lots-per-step", type=int, default=1)
    files_parser = add_command(
        "load-files",
        _load_files,
        "load CSV files with differing headers",
        "warehouse",
        "path",
    )
    stream_parser = add_command(
        "stream",
        _stream,
        "merge the Parquet files that land in a folder",
        "warehouse",
        "inbox",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 hour'; else catch up and stop",
    )
    retract_parser = add_command(
        "retract",
        _retract,
        "undo a lot, given the tables before any lot",
        "warehouse",
        "opening",
    )
    retract_parser.add_argument("lot", type=int)
    add_command(
        "reconcile",
        _reconcile,
        "check the sales against their archive",
        "warehouse",
        "opening",
        "folder",
    )
    for subparser in (
        strict_parser,
        resumable_parser,
        files_parser,
        stream_parser,
        retract_parser,
    ):
        subparser.add_argument("--feed", choices=_FEEDS, default=SALES.feed)
    for subparser in (
        load_parser,
        database_parser,
        strict_parser,
        resumable_parser,
        files_parser,
    ):
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )

    publish_parser = add_command(
        "publish", _publish, "write the seven standard reports", "data", "folder"
    )
    publish_parser.add_argument(
        "--tables",
        action="store_true",
        help="also publish the five tables as plain Parquet",
    )
    publish_parser.add_argument(
        "--wide-sales",
        action="store_true",
        help="also export the sales with their attributes",
    )

    run_parser = add_command("run", _run, "run one job by name")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data")
    add_command(
        "sql",
        _sql,
        "run a SQL query over the five tables and the seven reports",
        "data",
        "statement",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    result = args.action(build_session(args.cores), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(100, truncate=False)
