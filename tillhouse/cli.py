"""The command line. A command ends with status 1 if a gate fails or a load or write is rejected."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.gold import sales_report
from tillhouse.audits.inventory import inventory
from tillhouse.catalog import parse_job_arguments, discover_jobs
from tillhouse.operators.history import find_invalid_intervals
from tillhouse.operators.join_spec import JoinSpec
from tillhouse.plans.dimensions import DIMENSIONS, history_table
from tillhouse.plans.fact import reload_fact_range, reconcile_fact
from tillhouse.plans.gates import Gates, standard_gates
from tillhouse.plans.initial_load import load_cascading, load_whole_tables, read_export
from tillhouse.plans.refresh import RefreshOptions, refresh
from tillhouse.plans.sampling import write_customer_sample
from tillhouse.plans.wide import ORDER_LINES, wide_table
from tillhouse.session import build_session
from tillhouse.sources import ChangeFeed, Database, Source, open_source
from tillhouse.sources.csv_files import CsvFolder
from tillhouse.streaming.lines import CurrentLines, LineMatches
from tillhouse.streaming.orders import StalledOrders, StoreDailyRevenue
from tillhouse.streaming.products import ProductHistory
from tillhouse.streaming.reviews import LatestReviews, ReviewFiles, WeeklyRatings
from tillhouse.warehouse import Layer, Warehouse
from tillhouse.warehouse.query import run_sql
from tillhouse.warehouse.sandbox import Sandbox

STREAMING_JOBS = {
    job.name: job
    for job in (
        CurrentLines,
        LatestReviews,
        LineMatches,
        ProductHistory,
        StalledOrders,
        StoreDailyRevenue,
        WeeklyRatings,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Bring a warehouse up to date with its source."""
    options = RefreshOptions(
        wide_spec=JoinSpec.from_dict(args.wide_spec) if args.wide_spec else ORDER_LINES,
        gates=Gates.read(args.gates) if args.gates else standard_gates(),
        lookback=timedelta(hours=args.lookback_hours),
        full_refresh=args.full_refresh,
        quarantine=args.quarantine,
    )
    report = refresh(
        _open_source(spark, args),
        Warehouse(spark, args.warehouse),
        args.run_at,
        options,
    )
    for step, result in report.steps.items():
        print(step, result.status, *result.findings, sep="\t")
    return int(report.failed_step is not None)


def _load(spark: SparkSession, args: Namespace) -> int:
    """Load a CSV export into the operational layer, by default each table whole or not at all."""
    records = read_export(spark, args.export, args.terminator)
    warehouse = Warehouse(spark, args.warehouse)
    if args.quarantine:
        for name, judged in load_cascading(records, warehouse, args.run_at).items():
            fates = judged.groupBy("reason").count().collect()
            print(
                name,
                *(f"{reason or 'loaded'}: {count}" for reason, count in fates),
                sep="\t",
            )
        return 0
    loads = load_whole_tables(records, warehouse, args.run_at)
    print(*loads, sep="\n")
    return int(not all(load.loaded for load in loads))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Bring the fact into line with the wide table: all of it, or a range of order dates."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = wide_table(warehouse).read()
    if args.range:
        reload_fact_range(warehouse, lines, args.run_at, *args.range)
    else:
        reconcile_fact(warehouse, lines, args.run_at).groupBy("action").count().show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from arriving files, resuming where the last run stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.name == ReviewFiles.name:
        job = ReviewFiles(CsvFolder(args.folder, args.terminator), warehouse)
    else:
        job = STREAMING_JOBS[args.name](ChangeFeed(spark, args.folder), warehouse)
    job.start(args.every, args.max_bytes_per_batch).awaitTermination()


def _fork(spark: SparkSession, args: Namespace) -> None:
    """Replace a sandbox with a copy of production, or with a consistent sample of its customers."""
    sandbox = Sandbox(spark, args.sandbox)
    if args.sample is None:
        fork = sandbox.fork(Warehouse(spark, args.production))
    else:
        source = open_source(spark, args.production)
        fork = sandbox.replace(
            args.production,
            lambda target: write_customer_sample(source, target, args.sample),
        )
    print(fork.location)


def _drop_fork(spark: SparkSession, args: Namespace) -> None:
    """Drop a sandbox's fork, if it has one."""
    sandbox = Sandbox(spark, args.sandbox)
    sandbox.drop()
    print(*sandbox.obsolete_paths(), sep="\n")


def _sql(spark: SparkSession, args: Namespace) -> int:
    """Answer a query over tables named <layer>_<name>, and in a sandbox perhaps store the result."""
    target = (
        Sandbox(spark, args.location)
        if args.sandbox
        else Warehouse(spark, args.location)
    )
    try:
        _write_or_show(run_sql(target, args.query, args.into), args.output)
    except PermissionError as refusal:
        print(refusal, file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report monthly sales by region and category from a warehouse's fact and histories."""
    _write_or_show(sales_report(Warehouse(spark, args.warehouse)), args.output)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job, audit, report or model on a change feed or a warehouse."""
    job = discover_jobs()[args.name]
    _write_or_show(
        job(spark, args.folder, **parse_job_arguments(job, args.set)), args.output
    )


def _inspect(spark: SparkSession, args: Namespace) -> int:
    """List a warehouse's tables, and check its histories for faulty intervals."""
    warehouse = Warehouse(spark, args.warehouse)
    faulty = 0
    inventory(warehouse).show(len(warehouse.tables()), truncate=False)
    for dimension in DIMENSIONS:
        if (history := history_table(warehouse, dimension.name)).exists:
            keys = find_invalid_intervals(history.read(), dimension.key).count()
            print(f"{dimension.name}: {keys} keys with faulty intervals")
            faulty += keys
    return int(faulty > 0)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of every table, and list the paths that are no longer in use."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables().values():
        table.compact()
    print(*warehouse.obsolete_paths(), sep="\n")


def _open_source(spark: SparkSession, args: Namespace) -> Source:
    if args.database:
        return Database(spark, **args.database)
    source = open_source(spark, args.source, [Layer.OPERATIONAL])
    return source.at(args.run_at) if isinstance(source, ChangeFeed) else source


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    now = datetime.now(UTC).replace(tzinfo=None)
    shared = {
        "--run-at": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "the run's time; now in UTC by default",
        },
        "--terminator": {"help": "what ends a CSV record, if not a line break"},
        "--output": {
            "help": "a new folder for the whole result as Parquet; otherwise the first rows are shown"
        },
    }

    def command(
        run: Callable, *arguments: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(run=run)
        if names:
            sub.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            sub.add_argument(argument, **shared.get(argument, {}))
        return sub

    sub = command(_refresh, "warehouse", "--run-at")
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="a change feed, or a warehouse with an operational layer"
    )
    source.add_argument(
        "--database",
        type=_json_file,
        help="a JSON file with the JDBC url and properties",
    )
    sub.add_argument(
        "--wide-spec",
        type=_json_file,
        help="a JSON file with another join spec for the wide table",
    )
    sub.add_argument(
        "--gates",
        help="a JSON file with the checks and freshness limits, in place of the standard ones",
    )
    sub.add_argument(
        "--lookback-hours",
        type=float,
        default=0,
        help="how far to reach behind each cursor",
    )
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild staging and the fact"
    )
    sub.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty rows aside instead of failing",
    )

    sub = command(_load, "export", "warehouse", "--run-at", "--terminator")
    sub.add_argument(
        "--quarantine",
        action="store_true",
        help="load the sound records and set the others aside",
    )

    sub = command(_repair, "warehouse", "--run-at")
    sub.add_argument(
        "--range", nargs=2, type=datetime.fromisoformat, metavar=("FROM", "BEFORE")
    )

    sub = command(
        _stream,
        "folder",
        "warehouse",
        "--terminator",
        names=[ReviewFiles.name, *STREAMING_JOBS],
    )
    sub.add_argument(
        "--every",
        help='such as "1 minute"; without it the stream ends once it has caught up',
    )
    sub.add_argument("--max-bytes-per-batch", type=int)

    sub = command(_fork, "production", "sandbox")
    sub.add_argument("--sample", type=float, metavar="FRACTION")
    command(_drop_fork, "sandbox")

    sub = command(_sql, "location", "query", "--output")
    sub.add_argument("--sandbox", action="store_true", help="the location is a sandbox")
    sub.add_argument(
        "--into", metavar="TABLE", help="store the result as this table of the sandbox"
    )
    command(_report, "warehouse", "--output")

    sub = command(_run, "folder", "--output", names=sorted(discover_jobs()))
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    command(_inspect, "warehouse")
    command(_compact, "warehouse")
    return parser
